"""Single-pass approximations with documented error bounds, using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daywatch.functions.sql import (
    columns,
    literal,
    to_sql_literals,
    aliased_exprs,
    over,
)
from daywatch.operators.features import WEEK_DAYS
from daywatch.operators.summaries import select_session_measures, unpivot_measures

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# HyperLogLog with 2 ** 14 buckets has a standard error of 0.8%, so a 5% tolerance is six standard errors.
DISTINCT_BUCKET_BITS = 14
PERCENTILES = (25, 50, 75, 95, 99)
GRID_POINTS = 1000


def _quantile_grid_sql(column: str) -> str:
    """Build a SQL aggregate that estimates the median of each of `GRID_POINTS` equal-frequency bins."""
    midpoints = ",".join(
        repr((point + 0.5) / GRID_POINTS) for point in range(GRID_POINTS)
    )
    return f"percentile_approx({column}, CAST(split('{midpoints}', ',') AS ARRAY<DOUBLE>), {QUANTILE_ACCURACY})"


def estimate_session_quantiles(
    activity: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of volume and session duration per label, with a rank error of at most 0.001."""
    measures = select_session_measures(activity.filter("is_anomaly IS NOT NULL"))
    probabilities = to_sql_literals(percentile / 100 for percentile in percentiles)
    return (
        unpivot_measures(
            measures, ("data_transferred_mb", "session_duration_mins"), "is_anomaly"
        )
        .groupBy("measure", "is_anomaly")
        .agg(
            *aliased_exprs(
                value_count="count(value)",
                estimates=f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({to_sql_literals(percentiles)}), estimates)) AS (percentile, estimate)",
        )
        .select("measure", "is_anomaly", "percentile", "value_count", "estimate")
    )


def estimate_weekly_distinct_counts(activity: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct users, locations and IP addresses per department and trailing week.

    The log is scanned once to build daily sketches, which are merged over a rolling seven-day window.
    """
    distinct_cols = {
        "users": "user_id",
        "locations": "login_location",
        "addresses": "ip_address",
    }
    # Hash the values first because the sketch ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_BUCKET_BITS})"
        for name, column in distinct_cols.items()
    }
    week_window = over(
        ["department"],
        ["date"],
        f"RANGE BETWEEN {WEEK_DAYS - 1} PRECEDING AND CURRENT ROW",
    )
    return (
        activity.filter("department IS NOT NULL AND date IS NOT NULL")
        .groupBy("department", "date")
        .agg(*aliased_exprs(sessions="count(*)", **sketches))
        .selectExpr(
            "department",
            "date",
            f"sum(sessions) {week_window} AS sessions",
            *(
                f"hll_sketch_estimate(hll_union_agg({name}) {week_window}) AS {name}"
                for name in distinct_cols
            ),
        )
    )


def estimate_score_cutoffs(scores: DataFrame, cap_quantile: float) -> DataFrame:
    """Estimate the `raw_score` cutoffs per `model_type`: the `cap` and the contamination `threshold`.

    The anomaly rate is only known after the scan, so the sketch computes a full quantile grid and the
    nearest point is selected. The combined rank error is at most 0.001.
    """
    cutoffs = f"stack(2, 'cap', {literal(cap_quantile)}, 'threshold', 1 - contamination) AS (cutoff, probability)"
    estimate = (
        f"grid[least(int(probability * {GRID_POINTS}), {GRID_POINTS - 1})] AS estimate"
    )
    return (
        scores.groupBy("model_type")
        .agg(
            *aliased_exprs(
                user_days="count(*)",
                contamination="avg(is_anomaly)",
                grid=_quantile_grid_sql("raw_score"),
            )
        )
        .selectExpr("*", cutoffs)
        .selectExpr("model_type", "cutoff", "probability", "user_days", estimate)
    )


def roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ROC AUC of `raw_score` against `is_anomaly` per group, within 0.002; null if a class is absent.

    Each class's scores are approximated by a quantile grid, and the exact AUC of the two grids is
    computed. The error is at most the sum of the grids' rank errors, regardless of ties.
    """
    points = (
        scores.groupBy(*keys, "is_anomaly")
        .agg(*aliased_exprs(days="count(*)", grid=_quantile_grid_sql("raw_score")))
        .repartition(*keys)
        .selectExpr(*keys, "is_anomaly", "days", "explode(grid) AS score")
    )
    tie_window = over([*keys, "score"])
    cumulative_window = over(keys, ["score"])
    negatives_below = f"sum(1 - is_anomaly) {cumulative_window} - sum(1 - is_anomaly) {tie_window} / 2"
    auc = f"sum(outscored * is_anomaly) / {GRID_POINTS**2}"
    return (
        points.withColumns(columns(outscored=negatives_below))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                anomalous_days="max(days * is_anomaly)",
                normal_days="max(days * (1 - is_anomaly))",
                roc_auc=f"IF(min(is_anomaly) < max(is_anomaly), {auc}, NULL)",
            )
        )
    )
