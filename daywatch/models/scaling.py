"""Feature standardization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daywatch.functions.sql import columns, literal
from daywatch.schemas import FEATURE_NAMES


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as `(value - mean) / scale`."""

    feature_cols: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str] = FEATURE_NAMES
    ) -> "Scaler":
        """Compute each feature's mean and population standard deviation, ignoring nulls. Constants get scale 1."""
        mean_exprs = [
            f"coalesce(IF(min({name}) < max({name}), avg({name}), min({name})), 0D)"
            for name in feature_cols
        ]
        scale_exprs = [
            f"IF(min({name}) < max({name}), stddev_pop({name}), 1D)"
            for name in feature_cols
        ]
        stats = df.selectExpr(*mean_exprs, *scale_exprs).first()
        return cls(
            tuple(feature_cols), stats[: len(mean_exprs)], stats[len(mean_exprs) :]
        )

    def expressions(self) -> list[str]:
        """Return SQL expressions for the scaled features, in feature order."""
        parameters = zip(self.feature_cols, self.mean, self.scale, strict=True)
        return [
            f"((`{name}` - {literal(mean)}) / {literal(scale)})"
            for name, mean, scale in parameters
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return df.withColumns(
            columns(**dict(zip(self.feature_cols, self.expressions())))
        )
