"""Queries that build behaviour features from raw sessions."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import profiles, summaries
from daywatch.operators.features import WindowFrames, build_features_from_profiles
from daywatch.operators.sessions import with_durations
from daywatch.plans.features import build_features
from daywatch.plans.ingestion import LoadedLog, load_lines
from daywatch.queries import _inputs
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import DataFolder
from daywatch.workspace import new_run_folder


def _load_csv_log(spark: SparkSession, data_dir: str) -> LoadedLog:
    return load_lines(
        DataFolder(spark, data_dir)["activity_csv_lines"],
        new_run_folder(spark, "csv-load"),
    )


def load_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines into a typed activity table, quarantining malformed lines."""
    return _load_csv_log(spark, data_dir).activity


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined CSV lines with their rejection reasons."""
    return _load_csv_log(spark, data_dir).quarantine


def session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's login hour and its weekend, file, ownership and USB flags."""
    return _inputs.load_flagged_sessions(spark, data_dir).selectExpr(
        "log_id",
        "user_id",
        "date",
        "login_hour",
        "is_weekend_access",
        "file_accessed",
        "owner_department",
        "confidential",
        "outside_access",
        "usb",
    )


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's login and logout timestamps and duration, handling overnight sessions."""
    return with_durations(_inputs.activity(spark, data_dir)).selectExpr(
        "log_id", "login_at", "logout_at", "overnight", "session_duration_mins"
    )


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, earliest login hour and locations for each user-day."""
    return profiles.build_daily_profiles(_inputs.load_flagged_sessions(spark, data_dir))


def running_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running daily totals as of each logged session."""
    return profiles.compute_running_day_totals(
        _inputs.load_flagged_sessions(spark, data_dir)
    )


def user_transfer_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily transfer volume baseline: mean, standard deviation, maximum and day count."""
    return profiles.compute_transfer_baselines(_inputs.activity(spark, data_dir))


def build_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features table (six behaviour features per user-day) and read it back."""
    data = DataFolder(spark, data_dir)
    output_dir = new_run_folder(spark, "features")
    build_features(
        spark, data.path("activity_log"), data.path("file_catalog"), output_dir
    )
    return read_features(spark, output_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over calendar-day window frames, matching live scoring."""
    return build_features_from_profiles(
        daily_profile(spark, data_dir), WindowFrames.CALENDAR_DAYS
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features without look-ahead: each day's volume baseline excludes later days."""
    return build_features_from_profiles(
        daily_profile(spark, data_dir), look_ahead=False
    )


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each feature for normal and anomalous days."""
    return summaries.feature_means_by_label(_inputs.features(spark, data_dir))
