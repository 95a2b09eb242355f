"""Exploratory data analysis queries for a session log."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import distributions, sketches, summaries
from daywatch.plans.exploration import explore
from daywatch.queries import _inputs
from daywatch.sources.tables import DataFolder
from daywatch.workspace import new_run_folder


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.select_labelled_sessions(_inputs.activity(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration tables and return statistics for login hour and session duration."""
    return explore(
        spark,
        DataFolder(spark, data_dir).path("activity_log"),
        new_run_folder(spark, "exploration"),
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log's row count, label distribution, user count, mean volumes and USB usage."""
    return summaries.summarize_dataset(_inputs.activity(spark, data_dir))


def volume_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous sessions in 50 logarithmic volume bins."""
    return distributions.volume_log_histogram(_load_labelled_sessions(spark, data_dir))


def volume_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of volume per label."""
    return distributions.volume_box_stats(_load_labelled_sessions(spark, data_dir))


def login_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous logins for each hour of the day."""
    return summaries.login_hour_histogram(_load_labelled_sessions(spark, data_dir))


def department_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by session anomaly rate."""
    return summaries.department_anomaly_rates(_load_labelled_sessions(spark, data_dir))


def session_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of volume, USB usage, label, login hour and session duration."""
    return summaries.session_correlations(_inputs.activity(spark, data_dir))


def file_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's owning department and statistics on access from inside and outside it."""
    data = DataFolder(spark, data_dir)
    return summaries.summarize_file_access(data["activity_log"], data["file_catalog"])


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of volume and session duration per label in a single pass."""
    return sketches.estimate_session_quantiles(_inputs.activity(spark, data_dir))


def approx_weekly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, locations and IP addresses per department and trailing week."""
    return sketches.estimate_weekly_distinct_counts(_inputs.activity(spark, data_dir))
