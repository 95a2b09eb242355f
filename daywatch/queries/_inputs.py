"""Intermediate tables shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.models.autoencoder import Autoencoder
from daywatch.models.scoring import RiskModel
from daywatch.models.store import load_model
from daywatch.operators.features import build_daily_features
from daywatch.operators.ordering import scoped_partition_sizing
from daywatch.operators.sessions import flag_sessions
from daywatch.sources.tables import DataFolder, write_table
from daywatch.workspace import new_run_folder

# Model type loaded from the data folder to score user-days and records.
SCORING_MODEL = Autoencoder.model_type
# Default account for single-user queries.
SHARED_ACCOUNT = "SVC-SYNC"


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["activity_log"]


def load_flagged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return flag_sessions(data["activity_log"], data["file_catalog"])


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return build_daily_features(data["activity_log"], data["file_catalog"])


def load_scoring_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return load_model(spark, data_dir, SCORING_MODEL)


def compute_scored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scoring_model(spark, data_dir).score(features(spark, data_dir))


def write_features_table(spark: SparkSession, data_dir: str) -> str:
    """Write the features table for a downstream job and return its path."""
    path = new_run_folder(spark, "features")
    write_table(features(spark, data_dir), path)
    return path


def write_scored_days_table(spark: SparkSession, data_dir: str) -> str:
    """Write the scored table for a downstream job and return its path."""
    path = new_run_folder(spark, "scored")
    with scoped_partition_sizing(spark, activity(spark, data_dir).count()):
        write_table(compute_scored_days(spark, data_dir), path)
    return path
