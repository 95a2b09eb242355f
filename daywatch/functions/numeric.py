"""Numeric functions that safely handle nulls, non-finite values and division by zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from daywatch.functions.sql import literal

# Added to the standard deviation, so that a user with constant volumes has z-score 0.
ZSCORE_EPSILON = 1e-5


def finite(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite. (Spark sorts NaN above infinity.)"""
    return expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return df.withColumns(
        {
            name: finite(f"`{name}`")
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def percentage(part: str, whole: str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return expr(f"try_divide(100D * ({part}), {whole})")


def zscore(
    value: str, mean: str, deviation: str, epsilon: float = ZSCORE_EPSILON
) -> Column:
    """Return the z-score, or null if the standard deviation is null."""
    return expr(f"(({value}) - ({mean})) / (({deviation}) + {literal(epsilon)})")


def clip(value: str, low: float, high: float) -> Column:
    """Clip the value to [`low`, `high`]. Null and NaN yield null, whereas `least` alone would return `high`."""
    clipped = f"greatest({literal(float(low))}, least({literal(float(high))}, {value}))"
    return expr(f"IF(({value}) <= double('inf'), {clipped}, NULL)")
