"""Queries that score activity with a data folder's saved models."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.models import level_changes
from daywatch.models.forest import IsolationForest
from daywatch.models.store import load_model
from daywatch.operators.profiles import build_daily_profiles
from daywatch.operators.replay import compute_features_as_of_arrival
from daywatch.plans import scoring
from daywatch.queries import _inputs
from daywatch.queries._inputs import SCORING_MODEL
from daywatch.sources.tables import DataFolder, read_alerts
from daywatch.workspace import new_run_folder


def score_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored table: each user-day's features with the saved autoencoder's 0-100 risk score and level."""
    features_path = _inputs.write_features_table(spark, data_dir)
    return scoring.score_features(
        spark, features_path, data_dir, new_run_folder(spark, "scored"), SCORING_MODEL
    )


def score_with_stored_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user-day with the saved isolation forest."""
    scored_df = load_model(spark, data_dir, IsolationForest.model_type).score(
        _inputs.features(spark, data_dir)
    )
    return scored_df.selectExpr(
        "user_id", "date", "raw_score", "risk_score", "risk_level"
    )


def calibrate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate and save the risk scale so that the most anomalous 5% of current user-days score 100."""
    features_path = _inputs.write_features_table(spark, data_dir)
    return scoring.recalibrate(
        spark, features_path, data_dir, new_run_folder(spark, "model"), SCORING_MODEL
    )


def risk_score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the reconstruction error of every High-risk day."""
    model = _inputs.load_scoring_model(spark, data_dir)
    scored_df = model.score(_inputs.features(spark, data_dir))
    return model.detector.contributions(
        scored_df.filter("risk_level = 'High' AND risk_score IS NOT NULL")
    )


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for every High-risk day in the stored log."""
    alerts_path = new_run_folder(spark, "alerts")
    log_path = DataFolder(spark, data_dir).path("activity_log")
    scoring.backfill_alerts(
        spark, _inputs.write_scored_days_table(spark, data_dir), log_path, alerts_path
    )
    return read_alerts(spark, alerts_path).drop("alert_timestamp")


def evaluate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live record as if it were the only one appended to the log."""
    table_path = DataFolder(spark, data_dir).path
    return scoring.evaluate_records(
        spark,
        table_path("live_activity"),
        table_path("activity_log"),
        table_path("file_catalog"),
        data_dir,
        SCORING_MODEL,
    )


def replay_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest live scoring by scoring each logged session as of the time it was appended."""
    features_df = compute_features_as_of_arrival(
        _inputs.load_flagged_sessions(spark, data_dir), ["log_id"]
    )
    return (
        _inputs.load_scoring_model(spark, data_dir).score(features_df).drop("raw_score")
    )


def rescore_after_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged days whose risk level changes after live records update their baselines."""
    data = DataFolder(spark, data_dir)
    model = _inputs.load_scoring_model(spark, data_dir)
    return level_changes.find_level_changes_after_append(
        data["activity_log"], data["live_activity"], data["file_catalog"], model
    )


def batch_live_level_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-days whose risk level differs between batch and live features."""
    profiles_df = build_daily_profiles(_inputs.load_flagged_sessions(spark, data_dir))
    return level_changes.find_batch_live_level_mismatches(
        profiles_df, _inputs.load_scoring_model(spark, data_dir)
    )
