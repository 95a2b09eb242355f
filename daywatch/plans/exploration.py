"""Exploratory data analysis job that writes summary tables for a session log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import distributions, summaries
from daywatch.session import run_concurrently
from daywatch.sources.tables import read_activity, write_table
from daywatch.workspace import materialize

TableBuilders = dict[str, Callable[[DataFrame], DataFrame]]

_SESSION_TABLES: TableBuilders = {
    "session_description": distributions.describe_sessions,
    "session_correlations": summaries.session_correlations,
}
_VOLUME_TABLES: TableBuilders = {
    "volume_log_histogram": distributions.volume_log_histogram,
    "volume_box_stats": distributions.volume_box_stats,
}
_LOGIN_TABLES: TableBuilders = {
    "login_hour_histogram": summaries.login_hour_histogram,
    "department_anomaly_rates": summaries.department_anomaly_rates,
}
TABLES = _SESSION_TABLES | _VOLUME_TABLES | _LOGIN_TABLES


def explore(spark: SparkSession, activity: str, output: str) -> DataFrame:
    """Overwrite the exploration tables under `output` and return statistics for login hour and session duration.

    Runs four concurrent scans of the log, each reading two to five columns.
    """
    sessions = read_activity(spark, activity)

    def write_tables(builders: TableBuilders, source: DataFrame) -> None:
        def build_and_write(name: str) -> None:
            write_table(builders[name](source), f"{output}/{name}")

        run_concurrently(spark, *(partial(build_and_write, name) for name in builders))

    def count_sessions(*group_cols: str) -> DataFrame:
        return materialize(
            summaries.count_sessions_by_label(
                summaries.select_labelled_sessions(sessions), *group_cols
            )
        )

    run_concurrently(
        spark,
        lambda: write_tables(_SESSION_TABLES, sessions),
        lambda: write_tables(_VOLUME_TABLES, count_sessions("volume_mb")),
        lambda: write_tables(_LOGIN_TABLES, count_sessions("department", "login_hour")),
    )
    return spark.read.parquet(f"{output}/session_description")
