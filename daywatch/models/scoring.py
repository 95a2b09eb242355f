"""Convert raw model scores to 0-100 risk scores and risk levels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from daywatch.functions.numeric import clip
from daywatch.functions.risk import risk_level
from daywatch.functions.sql import columns, literal
from daywatch.models.autoencoder import Autoencoder
from daywatch.models.forest import IsolationForest
from daywatch.operators.quantiles import exact_quantiles
from daywatch.workspace import materialize

# The highest-scoring 5% of the calibration rows get a risk score of 100.
CAP_QUANTILE = 0.95

Detector = Autoencoder | IsolationForest


@dataclass(frozen=True)
class Calibration:
    """The raw scores that map to risk scores of 0 and 100; both are None if fitted on no scores."""

    score_min: float | None
    score_max: float | None

    @classmethod
    def fit(
        cls, scored_df: DataFrame, cap_quantile: float = CAP_QUANTILE
    ) -> "Calibration":
        """Use the minimum and exact `cap_quantile` of `raw_score` as bounds. Scans the input more than once."""
        return cls(
            *exact_quantiles(scored_df, "raw_score", [0.0, cap_quantile]).get(
                None, [None, None]
            )
        )

    def _risk(self) -> Column:
        if self.score_min == self.score_max:
            return expr("IF(raw_score IS NULL, NULL, 0D)")
        score_range = self.score_max - self.score_min
        return clip(
            f"100 * ((raw_score - {literal(self.score_min)}) / {literal(score_range)})",
            0,
            100,
        )

    def grade(self, scored_df: DataFrame, rounded: bool = True) -> DataFrame:
        """Add `risk_score`, rounded to two decimals by default, and `risk_level`, based on the unrounded score."""
        risk_df = scored_df.withColumn("risk_score", self._risk()).withColumn(
            "risk_level", risk_level("risk_score")
        )
        return (
            risk_df.withColumns(columns(risk_score="bround(risk_score, 2)"))
            if rounded
            else risk_df
        )


@dataclass(frozen=True)
class RiskModel:
    """An anomaly detector paired with its score calibration."""

    detector: Detector
    calibration: Calibration

    @property
    def model_type(self) -> str:
        return self.detector.model_type

    def score(self, df: DataFrame, rounded: bool = True) -> DataFrame:
        """Add `raw_score`, `risk_score` and `risk_level` without a shuffle. Null features give null scores, level High."""
        return self.calibration.grade(self.detector.with_raw_score(df), rounded)


def calibrate_detectors(
    detectors: Sequence[Detector], train_df: DataFrame
) -> list[RiskModel]:
    """Return a calibrated `RiskModel` for each detector, using a single pass over the training rows."""
    for i, detector in enumerate(detectors):
        train_df = detector.with_raw_score(train_df).withColumnRenamed(
            "raw_score", f"raw_{i}"
        )
    score_cols = ", ".join(f"raw_{i}" for i in range(len(detectors)))
    scores_df = materialize(
        train_df.selectExpr(f"array({score_cols}) AS raw")
    ).selectExpr("posexplode(raw) AS (place, raw_score)")
    bounds = exact_quantiles(scores_df, "raw_score", [0.0, CAP_QUANTILE], by="place")
    return [
        RiskModel(detector, Calibration(*bounds.get(i, [None, None])))
        for i, detector in enumerate(detectors)
    ]


def score_with_models(
    df: DataFrame, models: Sequence[RiskModel], rounded: bool = True
) -> DataFrame:
    """Return one row per user-day and `model_type`, with `raw_score` and `risk_score`, in a single pass."""
    input_cols = df.columns
    for model in models:
        df = model.score(df, rounded).withColumnsRenamed(
            {
                "raw_score": f"{model.model_type}_raw",
                "risk_score": f"{model.model_type}_risk",
            }
        )
    stack_args = ", ".join(
        f"'{model.model_type}', {model.model_type}_raw, {model.model_type}_risk"
        for model in models
    )
    return df.selectExpr(
        *input_cols,
        f"stack({len(models)}, {stack_args}) AS (model_type, raw_score, risk_score)",
    )
