"""Main batch job that builds the features table from the session log."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession

from daywatch.functions.sql import aliased_exprs
from daywatch.operators.features import build_daily_features
from daywatch.operators.summaries import COMPARED_FEATURES
from daywatch.sources.tables import read_activity, read_catalog, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSummary:
    """Statistics for the written features, used as a sanity check that they separate the classes."""

    user_days: int
    anomalous_days: int
    normal_means: dict[str, float | None]
    anomalous_means: dict[str, float | None]


def build_features(
    spark: SparkSession, activity: str, catalog: str, output: str
) -> FeatureSummary:
    """Build daily features from a session log and overwrite the features table.

    Summary metrics are observed during the write to avoid a second pass.
    """
    features = build_daily_features(
        read_activity(spark, activity), read_catalog(spark, catalog)
    )
    means = {
        f"{name}_{label}": f"bround(avg(IF(is_anomaly = {label}, {name}, NULL)), 3)"
        for name in COMPARED_FEATURES
        for label in (0, 1)
    }
    observation = Observation()
    metric_exprs = aliased_exprs(
        user_days="count(*)", anomalous_days="count_if(is_anomaly = 1)", **means
    )
    write_table(features.observe(observation, *metric_exprs), output)

    metrics = observation.get
    normal, anomalous = (
        {name: metrics[f"{name}_{label}"] for name in COMPARED_FEATURES}
        for label in (0, 1)
    )
    summary = FeatureSummary(
        metrics["user_days"], metrics["anomalous_days"], normal, anomalous
    )
    log.info("Wrote %s to %s", summary, output)
    return summary
