"""Generate alerts from High risk scores and prepare them for serving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from daywatch import schemas
from daywatch.functions.numeric import replace_non_finite_with_null
from daywatch.functions.sql import columns, aliased_exprs
from daywatch.operators.lookups import join_computed_lookup
from daywatch.operators.ordering import with_running_totals
from daywatch.operators.profiles import USER_DAY_KEYS
from daywatch.operators.sessions import append_order, filter_attributable_sessions
from daywatch.workspace import materialize

# Alert columns that describe the event, excluding the time the alert was raised.
EVENT_COLUMNS = tuple(
    name for name in schemas.ALERTS.names if name != "alert_timestamp"
)


def build_alerts(
    scored_df: DataFrame, timestamp_expr: str, *extra_cols: str
) -> DataFrame:
    """Return `extra_cols` followed by the thirteen alert columns for each High risk row. `timestamp_expr` is SQL."""
    alerts_df = scored_df.filter("risk_level = 'High'").withColumns(
        columns(
            alert_timestamp=f"date_trunc('SECOND', {timestamp_expr})",
            login_hour_dev="bround(login_hour_deviation, 3)",
            data_zscore="bround(data_transfer_zscore, 3)",
            files_outside_pct="bround(files_outside_role_pct, 3)",
        )
    )
    return alerts_df.selectExpr(*extra_cols, *schemas.ALERTS.names)


def build_daily_alerts(scored_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Build an alert per High risk user-day, with the current timestamp and the last session's application and file."""
    last_sessions_df = (
        filter_attributable_sessions(activity_df)
        .groupBy(*USER_DAY_KEYS)
        .agg(
            *aliased_exprs(
                last_session=f"max_by(struct(application_used, files_accessed), {append_order(activity_df)})"
            )
        )
        .selectExpr(*USER_DAY_KEYS, "last_session.*")
    )
    return build_alerts(
        scored_df.join(last_sessions_df, list(USER_DAY_KEYS)), "current_timestamp()"
    )


def alert_feed(alerts_df: DataFrame) -> DataFrame:
    """Return all alerts with JSON-safe numbers, newest first. Alerts with the same timestamp share a `feed_rank`."""
    timestamp_counts_df = materialize(
        alerts_df.groupBy("alert_timestamp").agg(*aliased_exprs(tied="count(*)"))
    )
    ranks_df = with_running_totals(
        timestamp_counts_df,
        [],
        ["-unix_micros(alert_timestamp)"],
        sums={"as_new": "tied"},
    )
    return (
        join_computed_lookup(
            replace_non_finite_with_null(alerts_df),
            ranks_df,
            "alert_timestamp",
            "inner",
        )
        .selectExpr(
            "as_new - tied + 1 AS feed_rank",
            *schemas.ALERTS.names,
            "(files_outside_pct > 0) IS TRUE AS outside_files_shown",
        )
        .orderBy(desc("alert_timestamp"))
    )


def aggregate_alert_events(alerts_df: DataFrame) -> DataFrame:
    """Return one row per event with its first and last alert timestamps and alert count. Supports streaming input."""
    return (
        replace_non_finite_with_null(alerts_df)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            *aliased_exprs(
                first_alert_at="min(alert_timestamp)",
                last_alert_at="max(alert_timestamp)",
                alert_count="count(*)",
            )
        )
    )
