"""Queries that train models on features from an activity log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daywatch.functions.sql import aliased_exprs
from daywatch.models import splitting
from daywatch.models.autoencoder_training import HISTORY_SCHEMA
from daywatch.models.pca import fit_principal_plane
from daywatch.models.scaling import Scaler
from daywatch.models.scoring import RiskModel
from daywatch.models.store import load_model, save_model, save_scaler
from daywatch.plans import training
from daywatch.plans.rebuild import rebuild
from daywatch.queries import _inputs
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import DataFolder, create_small_table
from daywatch.workspace import new_run_folder


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_features(spark, _inputs.write_features_table(spark, data_dir))


def _split_features(spark: SparkSession, data_dir: str) -> splitting.Split:
    return splitting.stratified_split(_materialize_features(spark, data_dir))


def _store_and_score(
    spark: SparkSession, model: RiskModel, split: splitting.Split
) -> DataFrame:
    model_dir = new_run_folder(spark, "model")
    save_model(spark, model, model_dir)
    scored_df = load_model(spark, model_dir).score(split.days, rounded=False)
    return scored_df.selectExpr(
        "user_id", "date", "is_anomaly", "split", "raw_score", "risk_score"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled, complete user-days 80/20 into training and test sets, stratified by label."""
    return (
        _split_features(spark, data_dir)
        .days.filter("split IS NOT NULL")
        .selectExpr("user_id", "date", "is_anomaly", "split")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and anomaly rate of the training and test sets."""
    return (
        stratified_split(spark, data_dir)
        .groupBy("split")
        .agg(
            *aliased_exprs(
                user_days="count(*)",
                anomalous_days="sum(is_anomaly)",
                anomaly_rate_pct="100 * avg(is_anomaly)",
            )
        )
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler, and return the features scaled to zero mean and unit variance."""
    features_df = _materialize_features(spark, data_dir)
    scaler = Scaler.fit(features_df)
    save_scaler(spark, scaler, new_run_folder(spark, "scaler"))
    return scaler.transform(features_df).selectExpr(
        "user_id", "date", *scaler.feature_cols
    )


def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an isolation forest, and score every user-day with it."""
    split = _split_features(spark, data_dir)
    return _store_and_score(spark, training.train_forest(split), split)


def train_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder on normal days, save it, and score every user-day with it."""
    split = _split_features(spark, data_dir)
    model, _ = training.train_autoencoder(split)
    return _store_and_score(spark, model, split)


def autoencoder_training_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the autoencoder and return its per-epoch losses. Pass an interrupted run's `folder` to resume it."""
    folder = folder or new_run_folder(spark, "model")
    model, history = training.train_autoencoder(
        _split_features(spark, data_dir), progress_folder=f"{folder}/progress"
    )
    save_model(spark, model, folder)
    return create_small_table(spark, history, HISTORY_SCHEMA)


def pca_reconstruction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-day's reconstruction error under a two-component PCA fitted on normal days."""
    features_df = _materialize_features(spark, data_dir)
    scored_df = fit_principal_plane(features_df).with_raw_score(features_df)
    return scored_df.selectExpr("user_id", "date", "is_anomaly", "raw_score")


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models, compare them on held-out days and save the better one."""
    return training.train_and_select(
        spark,
        _inputs.write_features_table(spark, data_dir),
        new_run_folder(spark, "model"),
    )


def rebuild_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild features from the raw log, train and select a model, and score every user-day."""
    data = DataFolder(spark, data_dir)
    output_dir = new_run_folder(spark, "rebuild")
    scored_df = rebuild(
        spark, data.path("activity_log"), data.path("file_catalog"), output_dir
    )
    model_type_col = lit(load_model(spark, f"{output_dir}/model").model_type).alias(
        "model_type"
    )
    return scored_df.select(
        "user_id", "date", "is_anomaly", model_type_col, "risk_score", "risk_level"
    )


def find_anomalous_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every session with an isolation forest trained on the sessions' odd-hour flag, volume and duration."""
    log_path = DataFolder(spark, data_dir).path("activity_log")
    output_dir = new_run_folder(spark, "sessions")
    return training.find_anomalous_sessions(
        spark, log_path, f"{output_dir}/model", f"{output_dir}/scored"
    )
