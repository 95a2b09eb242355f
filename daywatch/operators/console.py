"""Tables for the analyst console: monitored users and their activity."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, when

from daywatch.functions.numeric import finite, percentage
from daywatch.functions.sql import aliased_exprs, over
from daywatch.functions.text import contains_any_case, has_file, initials
from daywatch.operators.ordering import (
    SlicePlan,
    with_running_totals,
    repartition_by_user,
    top_per_user,
    with_position,
)
from daywatch.operators.profiles import REPORTED_IDENTITY_COLUMNS, USER_DAY_KEYS
from daywatch.operators.sessions import (
    filter_attributable_sessions,
    is_live_activity_table,
    filter_by_user,
    time_order,
)
from daywatch.schemas import IDENTITY

RECENT_SESSIONS = 15
WATCHLIST_LOOKBACK_DAYS = 30


def build_user_directory(features: DataFrame) -> DataFrame:
    """Return distinct user identities with initials. A user whose identity changed has multiple rows."""
    return (
        features.select(*IDENTITY).distinct().withColumn("initials", initials("name"))
    )


def search_directory(directory: DataFrame, terms: Sequence[str]) -> DataFrame:
    """For each search term, return the entries whose name, ID or department contains it, ignoring case."""
    name_match, id_match, department_match = (
        contains_any_case(field, "term") for field in ("name", "user_id", "department")
    )
    distinct_terms = lit(list(dict.fromkeys(terms))).cast("array<string>")
    return directory.select(explode(distinct_terms).alias("term"), *IDENTITY).filter(
        name_match | id_match | department_match
    )


def dashboard_counters(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for the dashboard."""
    counts_by_identity = features.groupBy(*IDENTITY).agg(
        *aliased_exprs(
            days="count(*)",
            labelled="count(is_anomaly)",
            anomalous="count_if(is_anomaly = 1)",
        )
    )
    totals = counts_by_identity.agg(
        *aliased_exprs(
            directory_entries="count(*)",
            monitored_users="count(DISTINCT user_id)",
            user_days="coalesce(sum(days), 0)",
            anomalous_days="coalesce(sum(anomalous), 0)",
        ),
        percentage("sum(anomalous)", "sum(labelled)").alias("anomalous_day_pct"),
    )
    alert_count = alerts.selectExpr("count(*)").scalar().alias("alerts")
    return totals.select(
        "directory_entries",
        "monitored_users",
        alert_count,
        "user_days",
        "anomalous_days",
        "anomalous_day_pct",
    )


def recent_sessions(activity: DataFrame, count: int = RECENT_SESSIONS) -> DataFrame:
    """Return each user's latest sessions, ranked newest first and formatted for display."""
    order = time_order(activity)
    latest = top_per_user(
        repartition_by_user(filter_attributable_sessions(activity), order),
        [f"{key} DESC" for key in order],
        count,
    )
    return latest.select(
        "user_id",
        "position",
        "log_id",
        "date",
        "login_time",
        when(has_file("files_accessed"), col("files_accessed"))
        .otherwise("No File Access")
        .alias("file_shown"),
        "application_used",
        finite("data_transferred_mb").alias("data_transferred_mb"),
        "login_location",
        *aliased_exprs(label_shown="IF(is_anomaly = 1, 'Anomaly', 'Normal')"),
    )


def build_user_timeline(
    activity: DataFrame, scored_days: DataFrame, user_id: str
) -> DataFrame:
    """Return one user's sessions, numbered chronologically and joined to their daily risk scores."""
    sessions = with_position(
        filter_attributable_sessions(filter_by_user(activity, user_id)),
        ["user_id"],
        time_order(activity),
    )
    # Safe to broadcast: a single user has at most one row per calendar day.
    daily_risk = broadcast(
        filter_by_user(scored_days, user_id).select("date", "risk_score", "risk_level")
    )
    return sessions.join(daily_risk, "date", "left").select(
        *(["origin", "source_id"] if is_live_activity_table(activity) else ["log_id"]),
        "position",
        "date",
        "login_time",
        "files_accessed",
        "application_used",
        finite("data_transferred_mb").alias("data_transferred_mb"),
        "is_anomaly",
        "risk_score",
        "risk_level",
    )


def build_all_timelines(
    activity: DataFrame, scored_days: DataFrame, slices: SlicePlan | None = None
) -> DataFrame:
    """Number each user's sessions in a live activity table chronologically and add daily identity and risk.

    Each daily row sorts just before its sessions and is forward-filled into them, so the log is shuffled only once.
    Pass `slices` from `payloads.plan_session_slices` to avoid counting and sampling the tables again.
    """
    session_columns = (
        "origin",
        "source_id",
        "user_id",
        "position",
        "date",
        "login_time",
        "is_anomaly",
    )
    daily_columns = (*REPORTED_IDENTITY_COLUMNS, "risk_score", "risk_level")
    days = scored_days.selectExpr(
        *USER_DAY_KEYS,
        f"struct(-unix_date(date) AS age, {', '.join(daily_columns)}) AS day",
    )
    sessions_and_days = filter_attributable_sessions(
        activity.unionByName(days, allowMissingColumns=True)
    )
    date, is_untimed, *intraday_order = time_order(activity)
    # Daily rows have a null time and sort first. Session sort keys are unchanged, so their slice boundaries stay valid.
    order = [date, f"isnull(day) AND {is_untimed}", *intraday_order]
    slices = replace(slices, order=order) if slices else None
    sums = {"position": "bigint(isnull(day))"}
    minima = {"latest": "day"}
    numbered = with_running_totals(
        sessions_and_days, ["user_id"], order, sums, minima, slices
    )
    forward_fill_exprs = {
        name: f"IF(latest.age = -unix_date(date), latest.{name}, NULL)"
        for name in daily_columns
    }
    return numbered.filter("day IS NULL").select(
        *session_columns, *aliased_exprs(**forward_fill_exprs)
    )


def department_daily_risk(scored_days: DataFrame) -> DataFrame:
    """Return user counts by risk level and the mean and maximum score, per department and day."""
    return (
        scored_days.filter("department IS NOT NULL")
        .groupBy("department", "date")
        .agg(
            *aliased_exprs(
                users="count(*)",
                low_users="count_if(risk_level = 'Low')",
                medium_users="count_if(risk_level = 'Medium')",
                high_users="count_if(risk_level = 'High')",
                unscored_users="count_if(risk_score IS NULL)",
                mean_score="avg(risk_score)",
                max_score="max(risk_score)",
            )
        )
    )


def build_watchlist(
    scored_days: DataFrame, alerts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each user's latest day, recent high-risk day count, prior alert count and resignation date, if any."""
    cumulative_window = over(["user_id"], ["date"])
    lookback_window = over(
        ["user_id"],
        ["date"],
        f"RANGE BETWEEN {WATCHLIST_LOOKBACK_DAYS - 1} PRECEDING AND CURRENT ROW",
    )
    days = scored_days.selectExpr(
        "user_id",
        "name",
        "department",
        "date AS last_date",
        "risk_score",
        "risk_level",
        f"count_if(risk_level = 'High') {lookback_window} AS high_days_30",
        f"max(IF(risk_level = 'High', date, NULL)) {cumulative_window} AS last_high_date",
        f"lead(date) {cumulative_window} AS next_date",
    )
    return (
        days.filter("next_date IS NULL")
        .drop("next_date")
        .join(
            alerts.groupBy("user_id").agg(*aliased_exprs(earlier_alerts="count(*)")),
            "user_id",
            "left",
        )
        .join(employees.select("user_id", "resignation_date"), "user_id", "left")
        .fillna(0, ["earlier_alerts"])
    )
