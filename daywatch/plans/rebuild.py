"""End-to-end pipeline that rebuilds the features, model and scores from a raw log."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daywatch import schemas
from daywatch.models.store import list_model_versions
from daywatch.plans.features import build_features
from daywatch.plans.scoring import score_features
from daywatch.plans.training import train_and_select
from daywatch.sources.storage import is_complete
from daywatch.sources.tables import read_table

log = logging.getLogger(__name__)


def rebuild(spark: SparkSession, activity: str, catalog: str, output: str) -> DataFrame:
    """Build features, train and select a model, then score every user-day with the saved model.

    The stages write `features`, `model` and `scored` under `output`. A rerun on the same folder
    resumes from the first incomplete stage, and training resumes from its last checkpointed epoch. To
    start from a newer log, use a new folder.
    """
    features, model, progress, scored = (
        f"{output}/{name}" for name in ("features", "model", "progress", "scored")
    )
    train = partial(train_and_select, spark, features, model)
    stages = [
        (
            "features",
            is_complete(spark, features),
            lambda: build_features(spark, activity, catalog, features),
        ),
        (
            "training",
            bool(list_model_versions(spark, model)),
            lambda: train(progress=progress),
        ),
        (
            "scoring",
            is_complete(spark, scored),
            lambda: score_features(spark, features, model, scored),
        ),
    ]
    up_to_date = True
    for name, finished, run in stages:
        up_to_date = up_to_date and finished
        if up_to_date:
            log.info("Skipping the finished %s stage", name)
        else:
            run()
    return read_table(spark, scored, schemas.SCORED_DAYS)
