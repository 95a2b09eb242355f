"""Evaluate the threat rules against analyst labels and model scores.

`matches` is always the output of `rules.find_scenario_matches`. Every result includes all scenarios,
even those with no matches.
"""

from pyspark.sql import DataFrame

from daywatch.functions.metrics import precision_recall_f1
from daywatch.functions.numeric import percentage
from daywatch.functions.sql import columns, to_sql_literals, aliased_exprs
from daywatch.functions.text import title_of
from daywatch.operators.profiles import USER_DAY_KEYS
from daywatch.operators.rules import SCENARIOS


def _explode_scenarios_sql(extra_scenario: str) -> str:
    return (
        f"explode(array({to_sql_literals([*SCENARIOS, extra_scenario])})) AS scenario"
    )


def _with_anomalous_total(
    counts: DataFrame, activity: DataFrame, extra_scenario: str
) -> DataFrame:
    """Zero-fill missing scenarios and add `anomalous`, the count of sessions labelled anomalous in the whole log."""
    anomalous_total = activity.filter("is_anomaly = 1").selectExpr(
        "count(*) AS anomalous"
    )
    return (
        anomalous_total.selectExpr(_explode_scenarios_sql(extra_scenario), "anomalous")
        .join(counts, "scenario", "left")
        .fillna(0)
    )


def compute_scenario_breakdown(anomalous_sessions: DataFrame) -> DataFrame:
    """Count anomalous sessions from `rules.with_scenarios` by their most specific scenario, or as `unmatched`."""
    by_scenario = anomalous_sessions.groupBy(
        *aliased_exprs(scenario="coalesce(get(scenarios, 0), 'unmatched')")
    )
    counts = by_scenario.agg(*aliased_exprs(sessions="count(*)"))
    scenarios = anomalous_sessions.sparkSession.sql(
        f"SELECT {_explode_scenarios_sql('unmatched')}"
    )
    # The unpartitioned window is safe because there is only one row per scenario.
    return (
        scenarios.join(counts, "scenario", "left")
        .fillna(0)
        .withColumns(
            columns(
                title=title_of("scenario"),
                share_pct=percentage("sessions", "sum(sessions) OVER ()"),
            )
        )
        .select("scenario", "title", "sessions", "share_pct")
    )


def compute_rule_quality(matches: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 against the session labels, per rule and for all rules combined (`any`)."""
    hits = matches.selectExpr(
        "is_anomaly", "explode(array_append(scenarios, 'any')) AS scenario"
    )
    counts = hits.groupBy("scenario").agg(
        *aliased_exprs(
            hits="count(*)",
            true_positives="count_if(is_anomaly = 1)",
            false_positives="count_if(is_anomaly = 0)",
            unlabelled_hits="count_if(is_anomaly IS NULL)",
        )
    )
    return (
        _with_anomalous_total(counts, activity, "any")
        .withColumns(columns(false_negatives="anomalous - true_positives"))
        .withColumns(precision_recall_f1())
        .drop("anomalous")
    )


def compute_model_coverage(matches: DataFrame, scored_days: DataFrame) -> DataFrame:
    """Compute risk level counts and mean score for the user-days matching each rule, or no rule (`none`)."""
    daily_scenarios = (
        matches.selectExpr(*USER_DAY_KEYS, "explode(scenarios) AS scenario")
        .groupBy(*USER_DAY_KEYS)
        .agg(*aliased_exprs(scenarios="collect_set(scenario)"))
    )
    count_exprs = {
        "user_days": "count(*)",
        "low_days": "count_if(risk_level = 'Low')",
        "medium_days": "count_if(risk_level = 'Medium')",
        "high_days": "count_if(risk_level = 'High')",
    }
    coverage = (
        scored_days.join(daily_scenarios, list(USER_DAY_KEYS), "left")
        .selectExpr(
            "risk_level",
            "risk_score",
            "explode(coalesce(scenarios, array('none'))) AS scenario",
        )
        .groupBy("scenario")
        .agg(*aliased_exprs(**count_exprs, mean_score="avg(risk_score)"))
    )
    scenarios = matches.sparkSession.sql(f"SELECT {_explode_scenarios_sql('none')}")
    return scenarios.join(coverage, "scenario", "left").fillna(0, list(count_exprs))
