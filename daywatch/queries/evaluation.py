"""Queries that evaluate a data folder's two saved models on labelled user-days."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daywatch.functions.clock import week_start
from daywatch.models import evaluation
from daywatch.models.autoencoder import Autoencoder
from daywatch.models.forest import IsolationForest
from daywatch.models.scoring import CAP_QUANTILE, score_with_models
from daywatch.models.splitting import IS_USABLE
from daywatch.models.store import load_model
from daywatch.operators import sketches
from daywatch.queries import _inputs
from daywatch.session import run_concurrently


def _score_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    model_classes = (Autoencoder, IsolationForest)
    models = run_concurrently(
        spark,
        *(partial(load_model, spark, data_dir, cls.model_type) for cls in model_classes)
    )
    return score_with_models(
        _inputs.features(spark, data_dir).filter(IS_USABLE), models
    )


def flag_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's binary predictions, flagging about as many days as are labelled anomalous."""
    scores = _score_labelled_days(spark, data_dir).selectExpr(
        "model_type", "user_id", "date", "is_anomaly", "risk_score"
    )
    return evaluation.flag_by_contamination(scores)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and ROC AUC, and mark the better model."""
    return evaluation.compare_models(_score_labelled_days(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positives at every possible alert threshold."""
    return evaluation.roc_curve(_inputs.compute_scored_days(spark, data_dir))


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's 95th-percentile cap and contamination threshold in a single pass."""
    return sketches.estimate_score_cutoffs(
        _score_labelled_days(spark, data_dir), CAP_QUANTILE
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC per week."""
    scores = _score_labelled_days(spark, data_dir).withColumn(
        "week_start", week_start("date")
    )
    return sketches.roc_auc(scores, ["model_type", "week_start"])
