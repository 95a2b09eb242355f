"""Jobs that apply a saved model. `model` is the model folder; `model_type` selects one if it contains several."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from daywatch import schemas
from daywatch.functions.sql import columns, literal
from daywatch.models.scoring import Calibration, RiskModel
from daywatch.models.store import load_model, save_model
from daywatch.operators.alerts import build_daily_alerts
from daywatch.operators.features import with_candidate_features
from daywatch.operators.profiles import USER_DAY_KEYS
from daywatch.operators.sessions import filter_valid_records
from daywatch.sources.features_table import read_features
from daywatch.sources.incremental import AppendTable
from daywatch.sources.json_requests import validate_requests
from daywatch.sources.storage import glob_exists
from daywatch.sources.tables import (
    read_activity,
    read_catalog,
    read_table,
    create_small_table,
    write_table,
)
from daywatch.workspace import materialize


def score_features(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    model_type: str | None = None,
) -> DataFrame:
    """Score every user-day in the features table and overwrite the scored table."""
    write_table(
        load_model(spark, model, model_type).score(read_features(spark, features)),
        output,
    )
    return read_table(spark, output, schemas.SCORED_DAYS)


def recalibrate(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    model_type: str | None = None,
) -> DataFrame:
    """Refit a model's calibration on the current features and save the result as a separate model.

    Returns each user-day's raw score, the new calibration bounds and the recalibrated risk score.
    """
    detector = load_model(spark, model, model_type).detector
    raw_scores = materialize(
        detector.with_raw_score(read_features(spark, features)).select(
            *USER_DAY_KEYS, "raw_score"
        )
    )
    calibration = Calibration.fit(raw_scores)
    save_model(spark, RiskModel(detector, calibration), output)
    bounds = columns(
        new_min=f"double({literal(calibration.score_min)})",
        new_max=f"double({literal(calibration.score_max)})",
    )
    return calibration.grade(raw_scores.withColumns(bounds))


def _score_independently(
    records: DataFrame, activity: str, catalog: str, model: RiskModel
) -> DataFrame:
    spark = records.sparkSession
    features = with_candidate_features(
        records, read_activity(spark, activity), read_catalog(spark, catalog)
    )
    deduplicated = features.selectExpr(
        "record_id", *USER_DAY_KEYS, *schemas.FEATURE_NAMES
    ).distinct()
    return model.score(deduplicated).drop("raw_score")


def evaluate_records(
    spark: SparkSession,
    records: str,
    activity: str,
    catalog: str,
    model: str,
    model_type: str | None = None,
) -> DataFrame:
    """Score each candidate record independently against the stored log. Nothing is written."""
    candidates = filter_valid_records(read_table(spark, records, schemas.LIVE_ACTIVITY))
    return _score_independently(
        candidates, activity, catalog, load_model(spark, model, model_type)
    )


def evaluate_request(
    spark: SparkSession,
    body: str,
    activity: str,
    catalog: str,
    model: str,
    model_type: str | None = None,
) -> DataFrame:
    """Score a single JSON activity record against the stored log. Nothing is written."""
    request = create_small_table(
        spark, [{"request_id": 0, "body": body}], schemas.ACTIVITY_REQUESTS
    )
    validated = (
        validate_requests(request).withColumnRenamed("request_id", "record_id").first()
    )
    if validated.status != "accepted":
        raise ValueError(
            f"The record is {validated.status}: {', '.join(validated.bad_fields) or 'not one JSON object'}"
        )
    record = create_small_table(spark, [validated.asDict()], schemas.LIVE_ACTIVITY)
    return _score_independently(
        record, activity, catalog, load_model(spark, model, model_type)
    )


def backfill_alerts(
    spark: SparkSession, scored: str, activity: str, alerts: str
) -> None:
    """Append an alert for each High-risk user-day in the scored table that is not already in the alert table."""
    table = AppendTable(spark, alerts, schemas.ALERTS)
    existing = table.read()
    candidate_alerts = build_daily_alerts(
        read_table(spark, scored, schemas.SCORED_DAYS), read_activity(spark, activity)
    )
    new_alerts = candidate_alerts.join(
        existing.select(*USER_DAY_KEYS).distinct(), list(USER_DAY_KEYS), "left_anti"
    ).selectExpr(*schemas.ALERTS.names)
    # Streaming jobs partition the table by batch, and Parquet tables can't mix top-level files with partition folders.
    if glob_exists(spark, f"{alerts}/batch=*"):
        table.append(new_alerts, f"backfill-{uuid.uuid4().hex}")
    else:
        new_alerts.write.mode("append").parquet(alerts)
