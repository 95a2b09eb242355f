"""Jobs that train, calibrate and save a model from a features table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from daywatch.functions.sql import literal
from daywatch.models.autoencoder_training import TrainingSettings, fit_autoencoder
from daywatch.models.evaluation import compare_models
from daywatch.models.forest import fit_isolation_forest
from daywatch.models.scoring import (
    Calibration,
    RiskModel,
    calibrate_detectors,
    score_with_models,
)
from daywatch.models.splitting import SEED, Split, stratified_split
from daywatch.models.store import save_model
from daywatch.operators.sessions import (
    SESSION_FEATURES,
    is_live_activity_table,
    with_session_features,
)
from daywatch.session import run_concurrently
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import (
    read_activity,
    read_table,
    create_small_table,
    write_table,
)
from daywatch.workspace import materialize

log = logging.getLogger(__name__)


def train_forest(split: Split, seed: int = SEED) -> RiskModel:
    return calibrate_detectors(
        [fit_isolation_forest(split.train, split.train_counts.rows, seed=seed)],
        split.train,
    )[0]


def train_autoencoder(
    split: Split, seed: int = SEED, progress_folder: str | None = None
) -> tuple[RiskModel, list[dict]]:
    """Train and calibrate an autoencoder, and return it with its per-epoch loss history."""
    trained = fit_autoencoder(split.train, TrainingSettings(seed=seed), progress_folder)
    return calibrate_detectors([trained.autoencoder], split.train)[0], trained.history


def train_and_select(
    spark: SparkSession,
    features: str,
    model: str,
    seed: int = SEED,
    progress: str | None = None,
) -> DataFrame:
    """Train both model types, compare them on the held-out test set and save the better one.

    The scaler, models and calibrations are fitted on the training set only. Returns one row per model
    with the split sizes and test metrics. With a `progress` folder, an interrupted run
    resumes autoencoder training from the last checkpointed epoch.
    """
    split = stratified_split(read_features(spark, features), seed=seed)
    train = split.train_counts
    test = split.test_counts
    for name, counts in (("Training", train), ("Test", test)):
        log.info(
            "%s set: %d days, %.2f%% anomalous",
            name,
            counts.rows,
            100 * counts.anomaly_rate,
        )
    if not test.rows:
        raise ValueError(f"Too few labelled days in {features} to hold any out")
    if not train.normal:
        raise ValueError(
            f"An autoencoder needs days labelled 0, and {features} has none"
        )

    detectors = run_concurrently(
        spark,
        lambda: fit_isolation_forest(split.train, train.rows, seed=seed),
        lambda: fit_autoencoder(
            split.train, TrainingSettings(seed=seed), progress
        ).autoencoder,
    )
    candidates = {
        candidate.model_type: candidate
        for candidate in calibrate_detectors(detectors, split.train)
    }
    scores = score_with_models(split.test, list(candidates.values()), rounded=False)
    comparison = compare_models(scores, train.anomaly_rate).selectExpr(
        "model_type",
        f"{train.rows}L AS train_rows",
        f"{test.rows}L AS test_rows",
        f"{literal(train.anomaly_rate)} AS contamination",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "selected",
    )
    results = [row.asDict() for row in comparison.collect()]
    best_result = next(result for result in results if result["selected"])
    save_model(spark, candidates[best_result["model_type"]], model)
    log.info(
        "Stored the %s (F1 %.4f) in %s",
        best_result["model_type"],
        best_result["f1"],
        model,
    )
    return create_small_table(spark, results, comparison.schema)


def find_anomalous_sessions(
    spark: SparkSession, activity: str, model: str, output: str, seed: int = SEED
) -> DataFrame:
    """Train and save a session-level isolation forest, and write every session with its score.

    The forest is trained on all sessions with a login hour, volume and duration; the rest get a null
    score. Labels are not used. Save this model to a separate folder, as it cannot score user-days.
    """
    activity_log = read_activity(spark, activity)
    keys = (
        ["origin", "source_id"] if is_live_activity_table(activity_log) else ["log_id"]
    )
    sessions = with_session_features(activity_log).select(
        *keys, "user_id", "date", "is_anomaly", *SESSION_FEATURES
    )
    complete_sessions = sessions.dropna(subset=list(SESSION_FEATURES))
    if row_count := complete_sessions.count():
        forest = fit_isolation_forest(
            complete_sessions,
            row_count,
            seed=seed,
            features=SESSION_FEATURES,
            keys=keys,
        )
        raw_scores = materialize(forest.with_raw_score(sessions))
        calibration = Calibration.fit(raw_scores)
        save_model(spark, RiskModel(forest, calibration), model)
        scored = calibration.grade(raw_scores, rounded=False).drop("risk_level")
    else:
        scored = sessions.selectExpr(
            "*", "double(NULL) AS raw_score", "double(NULL) AS risk_score"
        )
    write_table(scored, output)
    return read_table(spark, output, scored.schema)
