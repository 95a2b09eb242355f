"""Build the data for per-user audit reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from daywatch.functions.numeric import finite
from daywatch.functions.risk import report_level
from daywatch.functions.sql import aliased_exprs
from daywatch.functions.text import shorten
from daywatch.operators.ordering import repartition_by_user, top_per_user
from daywatch.operators.profiles import REPORTED_IDENTITY_COLUMNS
from daywatch.operators.sessions import filter_attributable_sessions, time_order

TOP_DAYS = 8
MAX_LISTED_SESSIONS = 10

# Take each user's identity columns from their earliest day.
EARLIEST_IDENTITY_AGGS = {
    name: f"min_by({name}, date)" for name in REPORTED_IDENTITY_COLUMNS
}

_SUMMARY_AGGS = {
    **EARLIEST_IDENTITY_AGGS,
    "title_name": f"upper({EARLIEST_IDENTITY_AGGS['name']})",
    "active_days": "count(*)",
    "unscored_days": "count_if(risk_score IS NULL)",
    "anomalous_days": "count_if(is_anomaly = 1)",
    "max_score": "coalesce(max(risk_score), 0D)",
    "avg_score": "coalesce(avg(risk_score), 0D)",
}
SUMMARY_COLUMNS = ("user_id", *_SUMMARY_AGGS, "overall_level")


def build_report_summaries(scored_days: DataFrame) -> DataFrame:
    """Summarize each user's identity, maximum and average score, anomalous days, overall risk level and date range."""
    return scored_days.groupBy("user_id").agg(
        *aliased_exprs(**_SUMMARY_AGGS),
        report_level(_SUMMARY_AGGS["max_score"]).alias("overall_level"),
        *aliased_exprs(first_date="min(date)", last_date="max(date)"),
    )


def top_risk_days(scored_days: DataFrame, count: int = TOP_DAYS) -> DataFrame:
    """Return each user's highest-risk days with their indicators. Ties break by earliest date; null scores sort last."""
    return top_per_user(
        scored_days, ["risk_score DESC NULLS LAST", "date"], count
    ).selectExpr(
        "user_id",
        "position",
        "date",
        "risk_score",
        "risk_level",
        "bround(login_hour_deviation, 2) AS login_hour_deviation",
        "bround(data_transfer_zscore, 2) AS data_transfer_zscore",
        "bround(100 * files_outside_role_pct, 1) AS files_outside_percent",
    )


def select_report_sessions(activity: DataFrame) -> DataFrame:
    """Select only the rows and columns of the activity log that `anomalous_sessions` needs."""
    display_cols = (
        "log_id",
        "files_accessed",
        "data_transferred_mb",
        "usb_connected",
        "login_location",
        "ip_address",
    )
    required_cols = {
        "user_id",
        "is_anomaly",
        *time_order(activity),
        *display_cols,
        "application_used",
    }
    return (
        filter_attributable_sessions(activity)
        .filter("is_anomaly = 1")
        .select([name for name in activity.columns if name in required_cols])
    )


def anomalous_sessions(
    activity: DataFrame, count: int = MAX_LISTED_SESSIONS
) -> DataFrame:
    """Return each user's earliest sessions labelled anomalous, with text truncated to the report's column widths."""
    order_exprs = time_order(activity)
    return top_per_user(
        repartition_by_user(
            filter_attributable_sessions(activity).filter("is_anomaly = 1"), order_exprs
        ),
        order_exprs,
        count,
    ).select(
        "user_id",
        "position",
        "log_id",
        *aliased_exprs(session_time="concat_ws(' ', string(date), login_time)"),
        shorten("files_accessed").alias("file_shown"),
        finite("data_transferred_mb").alias("data_transferred_mb"),
        *aliased_exprs(
            usb_shown="IF(usb_connected, 'TRUE', 'FALSE')",
            location_shown="left(login_location, 18)",
            ip_address="ip_address",
            application_shown="left(application_used, 15)",
        ),
    )


def _collect_per_user(ranked_df: DataFrame, name: str) -> DataFrame:
    """Collect top-N rows into one array of structs per user, sorted by `position`."""
    row_struct = struct(*ranked_df.drop("user_id").columns)
    return ranked_df.groupBy("user_id").agg(
        sort_array(collect_list(row_struct)).alias(name)
    )


def incident_reports(scored_days: DataFrame, activity: DataFrame) -> DataFrame:
    """Build one record per user with the summary columns and the `top_risk_days` and `anomalous_sessions` arrays."""
    return (
        build_report_summaries(scored_days)
        .join(_collect_per_user(top_risk_days(scored_days), "top_risk_days"), "user_id")
        .join(
            _collect_per_user(anomalous_sessions(activity), "anomalous_sessions"),
            "user_id",
            "left",
        )
        .withColumn("anomalous_sessions", expr("coalesce(anomalous_sessions, array())"))
    )
