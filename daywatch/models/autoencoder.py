"""Scoring with a small dense autoencoder, written out as native column arithmetic."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daywatch.functions.sql import to_sql_literals, weighted_sum
from daywatch.models.scaling import Scaler

_ACTIVATIONS = {"relu": "greatest({}, 0D)", "linear": "{}"}


@dataclass(frozen=True)
class Layer:
    """`weights[i][j]` leads from input i to output j."""

    weights: list[list[float]]
    bias: list[float]
    activation: str

    def outputs(self, inputs: list[str]) -> list[str]:
        sums = (
            weighted_sum(inputs, weights, bias)
            for weights, bias in zip(zip(*self.weights), self.bias)
        )
        return [_ACTIVATIONS[self.activation].format(total) for total in sums]


def _with_layer_columns(
    days: DataFrame, level: int, values: list[str]
) -> tuple[DataFrame, list[str]]:
    """Add one column per unit of a level of the network, and name them."""
    names = [f"_unit_{level}_{unit}" for unit in range(len(values))]
    return (
        days.selectExpr(
            "*", *(f"{value} AS {name}" for value, name in zip(values, names))
        ),
        names,
    )


@dataclass(frozen=True)
class Autoencoder:
    """A day is as strange as the network, which has learnt normal days, is bad at reproducing it."""

    model_type: ClassVar[str] = "autoencoder"

    scaler: Scaler
    layers: tuple[Layer, ...]

    @property
    def feature_cols(self) -> tuple[str, ...]:
        return self.scaler.feature_cols

    def _with_squared_errors(self, days: DataFrame) -> DataFrame:
        """Add `squared_errors`, an array in feature order."""
        network, inputs = _with_layer_columns(days, 0, self.scaler.expressions())
        outputs = inputs
        for level, layer in enumerate(self.layers, start=1):
            network, outputs = _with_layer_columns(
                network, level, layer.outputs(outputs)
            )
        errors = ", ".join(
            f"({x} - {y}) * ({x} - {y})" for x, y in zip(inputs, outputs, strict=True)
        )
        kept = (f"`{name}`" for name in days.columns)
        # Without the generator, a filter on the score would be pushed down as one exponentially long formula.
        return network.selectExpr(
            *kept, f"explode(array(array({errors}))) AS squared_errors"
        )

    def _error_sum(self) -> str:
        return f"({' + '.join(f'squared_errors[{place}]' for place in range(len(self.feature_cols)))})"

    def with_raw_score(self, days: DataFrame) -> DataFrame:
        """Add `raw_score`, the mean squared reconstruction error; null if a feature is."""
        mean_error = expr(f"{self._error_sum()} / {len(self.feature_cols)}")
        return (
            self._with_squared_errors(days)
            .withColumn("raw_score", mean_error)
            .drop("squared_errors")
        )

    def contributions(self, days: DataFrame) -> DataFrame:
        """One row per day and feature: its part in the reconstruction error, and its rank among the day's features."""
        values = ", ".join(f"double(`{name}`)" for name in self.feature_cols)
        ahead = " + ".join(
            f"int(squared_errors[{other}] > squared_error"
            f" OR squared_errors[{other}] = squared_error AND {other} < place)"
            for other in range(len(self.feature_cols))
        )
        return (
            self._with_squared_errors(days)
            .selectExpr("*", "posexplode(squared_errors) AS (place, squared_error)")
            .selectExpr(
                "user_id",
                "date",
                f"array({to_sql_literals(self.feature_cols)})[place] AS feature",
                f"array({values})[place] AS feature_value",
                "squared_error",
                f"try_divide(squared_error, {self._error_sum()}) AS share",
                f"1 + {ahead} AS error_rank",
            )
        )
