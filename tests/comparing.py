"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-nested columns, with floats last so rounding errors do not affect the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(actual.type):
        return np.array(
            [
                left == right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ],
            dtype=bool,
        )
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-7, equal_nan=True
        )
    return (
        nulls_match
        & pc.equal(actual, expected.cast(actual.type)).fill_null(True).to_numpy()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first:\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def exact_auc(labels, scores) -> float | None:
    """Compute exact ROC AUC: the fraction of (anomalous, normal) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    normal = np.sort(scores[labels == 0])
    anomalous = scores[labels == 1]
    if not len(normal) or not len(anomalous):
        return None
    doubled_concordant_counts = np.searchsorted(
        normal, anomalous, "left"
    ) + np.searchsorted(normal, anomalous, "right")
    return doubled_concordant_counts.sum() / (2 * len(normal) * len(anomalous))
