"""Queries that run a streaming job over a data folder until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.models.forest import IsolationForest
from daywatch.operators.payloads import explode_payload_entries
from daywatch.operators.reports import SUMMARY_COLUMNS
from daywatch.plans import review
from daywatch.queries._inputs import SCORING_MODEL, SHARED_ACCOUNT
from daywatch.schemas import FEATURE_NAMES, LIVE_ACTIVITY
from daywatch.sources.tables import DataFolder
from daywatch.streaming.checks import EnrichmentJob, LateRecordsJob, ThreatRulesJob
from daywatch.streaming.intake import ActivityAppendJob, RequestValidationJob
from daywatch.streaming.scoring import (
    BaselineUpdateJob,
    FeatureUpdateJob,
    LiveAlertsJob,
    LiveScoringJob,
    RequestScoringJob,
)
from daywatch.streaming.windows import (
    AlertDeduplicationJob,
    DailyProfilesJob,
    WeeklyWindowsJob,
)
from daywatch.workspace import new_run_folder

# Maps each job argument to its table in the data folder.
_TABLES = {
    "history": "activity_log",
    "catalog": "file_catalog",
    "employees": "employees",
    "earlier_alerts": "alert_log",
}
_SCORE_COLUMNS = (
    "record_id",
    "user_id",
    "date",
    *FEATURE_NAMES,
    "risk_score",
    "risk_level",
    "alert_triggered",
)


def _build_job_kwargs(
    spark: SparkSession, data_dir: str, *inputs: str, source: str = "live_activity"
) -> dict:
    data = DataFolder(spark, data_dir)
    paths = {name: data.path(_TABLES[name]) for name in inputs}
    return {
        "spark": spark,
        "source": data.path(source),
        "output": new_run_folder(spark, "stream"),
        **paths,
    }


def validate_activity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each posted JSON record as accepted, invalid or malformed, and list its invalid fields."""
    results_df = RequestValidationJob(
        **_build_job_kwargs(spark, data_dir, source="activity_requests")
    ).run()
    return results_df.selectExpr(
        "request_id",
        "status",
        "bad_fields",
        "user_id",
        "date",
        "data_transferred_mb",
        "usb_connected",
    )


def append_live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all accepted live records to the log and return the resulting activity table."""
    return (
        ActivityAppendJob(**_build_job_kwargs(spark, data_dir, "history"))
        .run()
        .drop("received_at")
    )


def score_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live scoring job and return each record's features and risk as of its arrival."""
    job = LiveScoringJob(
        **_build_job_kwargs(spark, data_dir, "history", "catalog"),
        model=data_dir,
        model_type=SCORING_MODEL,
    )
    return job.run().selectExpr(*_SCORE_COLUMNS)


def score_posted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posted JSON requests and score the accepted ones in a single streaming job."""
    job_kwargs = _build_job_kwargs(
        spark, data_dir, "history", "catalog", source="activity_requests"
    )
    return (
        RequestScoringJob(**job_kwargs, model=data_dir, model_type=SCORING_MODEL)
        .run()
        .selectExpr(*_SCORE_COLUMNS)
    )


def ingest_and_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live records, write all payloads and reports, and return every session with its daily risk."""
    job_kwargs = _build_job_kwargs(spark, data_dir, "history", "catalog")
    return review.ingest_and_review(
        **job_kwargs, model=data_dir, model_type=SCORING_MODEL
    )


def _prepare_live_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Run the live scoring job and return the input and output paths for a single-user job."""
    job = LiveScoringJob(
        **_build_job_kwargs(spark, data_dir, "history", "catalog"),
        model=data_dir,
        model_type=SCORING_MODEL,
    )
    job.run()
    table_paths = {"activity": job.activity.path, "features": job.features.path}
    return {**table_paths, "model": data_dir, "output": new_run_folder(spark, "user")}


def fetch_user_payload(
    spark: SparkSession, data_dir: str, user_id: str = SHARED_ACCOUNT
) -> DataFrame:
    """Return a user's JSON payload entries, scored on demand including live records. Empty for an unknown user."""
    paths = _prepare_live_tables(spark, data_dir)
    return explode_payload_entries(
        review.fresh_payload(
            spark, user_id, **paths, model_type=SCORING_MODEL, unknown_ok=True
        )
    )


def fresh_user_report(
    spark: SparkSession,
    data_dir: str,
    user_id: str = SHARED_ACCOUNT,
    model_type: str = IsolationForest.model_type,
) -> DataFrame:
    """Return a user's audit report, scored on demand including live records. Empty for an unknown user."""
    paths = _prepare_live_tables(spark, data_dir)
    report_df = review.fresh_report(
        spark, user_id, **paths, model_type=model_type, unknown_ok=True
    )
    day_struct_sql = "struct(day.date AS date, day.risk_score AS risk_score, day.risk_level AS risk_level)"
    return report_df.selectExpr(
        "user_id",
        "model_type",
        *(name for name in SUMMARY_COLUMNS if name not in ("user_id", "title_name")),
        f"transform(top_risk_days, day -> {day_struct_sql}) AS top_days",
        "anomalous_sessions.log_id AS anomalous_log_ids",
    )


def raise_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an alert to the alert table for each live record that scores High, and return the new alerts."""
    job_kwargs = _build_job_kwargs(
        spark, data_dir, "history", "catalog", "earlier_alerts"
    )
    return LiveAlertsJob(**job_kwargs, model=data_dir, model_type=SCORING_MODEL).run()


def upsert_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features for the live records and return the updated features table."""
    return FeatureUpdateJob(
        **_build_job_kwargs(spark, data_dir, "history", "catalog")
    ).run()


def stream_user_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current baseline for each user with at least one live record."""
    return BaselineUpdateJob(**_build_job_kwargs(spark, data_dir, "history")).run()


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live user-day's profile, emitted once when the day closes or the input ends."""
    return DailyProfilesJob(
        **_build_job_kwargs(spark, data_dir, "catalog"), input_ends=True
    ).run()


def stream_sliding_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's live transfer volume, USB usage and locations over sliding seven-day windows."""
    return WeeklyWindowsJob(**_build_job_kwargs(spark, data_dir)).run()


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live records that arrived after their day closed, flagging those that reopen a logged day."""
    late_df = LateRecordsJob(**_build_job_kwargs(spark, data_dir, "history")).run()
    return late_df.selectExpr(
        "record_id", "user_id", "date", "received_at", "days_late", "reopens_logged_day"
    )


def stream_dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts to one row per event, with alert timestamps and an alert count."""
    return AlertDeduplicationJob(
        **_build_job_kwargs(spark, data_dir, source="alert_log")
    ).run()


def stream_enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live record with file ownership and employee registry details."""
    enriched_df = EnrichmentJob(
        **_build_job_kwargs(spark, data_dir, "catalog", "employees")
    ).run()
    added_columns = (
        name for name in enriched_df.columns if name not in LIVE_ACTIVITY.names
    )
    return enriched_df.selectExpr("record_id", "user_id", "date", *added_columns)


def stream_threat_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live record and matching threat scenario."""
    return ThreatRulesJob(
        **_build_job_kwargs(spark, data_dir, "history", "catalog", "employees")
    ).run()
