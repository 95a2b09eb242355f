"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `aliased_exprs(sessions="count(*)")`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str | Column) -> dict[str, Column]:
    """Build a `withColumns` mapping from SQL strings or `Column` objects."""
    return {
        name: expr(value) if isinstance(value, str) else value
        for name, value in expressions.items()
    }


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build an `OVER (...)` window clause."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def literal(value: str | int | float | None) -> str:
    """Format a value as a SQL literal that round-trips exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def to_sql_literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals, for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def weighted_sum(
    terms: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Build the SQL expression `intercept + weight * term + ...`."""
    products = (
        f"{term} * {literal(float(weight))}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return f"({' + '.join([literal(float(intercept)), *products])})"
