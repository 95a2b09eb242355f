"""Reporting queries for analysts and auditors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import console, reports
from daywatch.plans import reporting
from daywatch.queries import _inputs
from daywatch.sources.tables import DataFolder, read_alerts
from daywatch.workspace import new_run_folder

SEARCH_TERMS = ("VEN", "svc-", "h & d", "É", "")


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_alerts(spark, DataFolder(spark, data_dir).path("alert_log"))


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, purpose: str
) -> dict[str, str]:
    """Write the scored table and return the input and output paths for a reporting job."""
    return {
        "scored": _inputs.write_scored_days_table(spark, data_dir),
        "activity": DataFolder(spark, data_dir).path("activity_log"),
        "output": new_run_folder(spark, purpose),
    }


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored users with name, department, role and initials."""
    return reporting.list_users(spark, _inputs.write_features_table(spark, data_dir))


def directory_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return the directory entries matching each search term."""
    return console.search_directory(
        console.build_user_directory(_inputs.features(spark, data_dir)), terms
    )


def dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for the console dashboard."""
    return console.dashboard_counters(
        _inputs.features(spark, data_dir), _load_alerts(spark, data_dir)
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alerts, newest first, with JSON-safe numbers."""
    alerts_path = DataFolder(spark, data_dir).path("alert_log")
    return reporting.export_alert_feed(
        spark, alerts_path, new_run_folder(spark, "alert-feed")
    )


def export_alert_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts to a new CSV alert log, and read it back."""
    alerts_path = DataFolder(spark, data_dir).path("alert_log")
    return reporting.export_alert_csv(
        spark, alerts_path, new_run_folder(spark, "alert-csv")
    )


def user_timeline(
    spark: SparkSession, data_dir: str, user_id: str = _inputs.SHARED_ACCOUNT
) -> DataFrame:
    """Return a user's sessions in chronological order, each with its daily risk."""
    table_path = DataFolder(spark, data_dir).path
    return reporting.look_up_user(
        spark,
        user_id,
        table_path("activity_log"),
        table_path("file_catalog"),
        data_dir,
        _inputs.SCORING_MODEL,
    )


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recent sessions for each user."""
    return console.recent_sessions(_inputs.activity(spark, data_dir))


def department_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts by risk level and the mean and maximum score, per department and day."""
    return console.department_daily_risk(_inputs.compute_scored_days(spark, data_dir))


def user_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with latest risk, recent High-risk days, prior alerts and any resignation date."""
    employees_df = DataFolder(spark, data_dir)["employees"]
    return console.build_watchlist(
        _inputs.compute_scored_days(spark, data_dir),
        _load_alerts(spark, data_dir),
        employees_df,
    )


def report_top_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's eight highest-risk days with their indicators."""
    return reports.top_risk_days(_inputs.compute_scored_days(spark, data_dir))


def report_anomalous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first ten anomalous sessions, truncated for printing."""
    return reports.anomalous_sessions(_inputs.activity(spark, data_dir))


def incident_reports(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Write audit report records for one user or all users, and return the summaries."""
    reports_df = reporting.write_incident_reports(
        spark, **_prepare_job_paths(spark, data_dir, "reports"), user_id=user_id
    )
    return reports_df.selectExpr(*reports.SUMMARY_COLUMNS)


def render_incident_documents(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Write and return printable audit documents for one user or all users."""
    return reporting.write_incident_documents(
        spark, **_prepare_job_paths(spark, data_dir, "documents"), user_id=user_id
    )


def user_activity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every user's scored days and raw sessions as JSON, and return a summary of each payload."""
    return reporting.export_payloads(
        spark, **_prepare_job_paths(spark, data_dir, "payloads")
    )
