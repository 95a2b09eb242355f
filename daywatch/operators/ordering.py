"""Skew-tolerant running totals and row numbers over groups of any size.

A window function processes each group in a single task, which does not scale to a shared service account
or a global ordering. This module splits large groups into contiguous slices at sampled range boundaries,
processes each slice independently, and then adds the totals of the preceding slices. Sampling
only affects load balancing: results are exact for any choice of boundaries.

Sorts hold decoded rows in memory, at many times the size Spark reports for files and shuffles, so
partition counts are based on row counts.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from daywatch.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    columns,
    aliased_exprs,
    over,
)
from daywatch.session import default_settings
from daywatch.workspace import materialize

MIN_SLICE_ROWS_CONF = "spark.daywatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
TASK_ROWS_CONF = "spark.daywatch.taskRows"
DEFAULT_TASK_ROWS = 250_000
# A scan task holds at most one copy of its rows, so it can handle as many rows as several sort tasks.
_SORTS_PER_SCAN = 4


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort `row_count` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * _get_rows_per_task(spark))), 1)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, sized for about `row_count` rows. If they fit in one task, Spark picks the partition count."""
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_partitions(spark, row_count), *keys)
        if row_count > _get_rows_per_task(spark)
        else df.repartition(*keys)
    )


def scoped_partition_sizing(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Size partitions for about `row_count` rows in scans and aggregations built and run within the context.

    By default, an aggregation has a fixed partition count, and a scan feeding a wide shuffle buffers its whole
    decoded split. Both spill on large tables. Settings explicitly configured on the session are preserved.
    """
    if row_count <= _get_rows_per_task(spark):
        return nullcontext()
    shuffle_partitions = max(
        estimate_num_partitions(spark, row_count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(
            estimate_num_partitions(spark, row_count // _SORTS_PER_SCAN)
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return default_settings(spark, settings)


def _as_struct(expressions: Sequence[str]) -> str:
    fields = (
        f"'field_{index}', {expression}"
        for index, expression in enumerate(expressions or ["0"])
    )
    return f"named_struct({', '.join(fields)})"


@dataclass(frozen=True)
class SlicePlan:
    """Range boundaries that split a table's groups into slices, numbered from 0 in sort order within each group.

    `cuts` has one row per boundary: its group and sort key, its `_cut_number` within the group, and its
    `_cut_index` among all boundaries in sorted order. `rows` is the table's row count.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rows: int
    cut_count: int = 0
    cuts: DataFrame | None = None
    may_be_cut: Column | None = None

    @property
    def partitioning(self) -> list[str]:
        """The shuffle keys. A constant `slice` is omitted because Spark also drops it from window partitioning."""
        return [*self.keys, "slice"] if self.cut_count else [*self.keys]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `slice` column with each row's slice number."""
        row_key = f"struct({_as_struct(self.keys)} AS group, {_as_struct(self.order)} AS place)"
        return self._with_latest_cut(df, "slice", "_cut", row_key)

    def with_last_slice(self, df: DataFrame) -> DataFrame:
        """Add `last_slice`, the highest slice number in each row's group."""
        return self._with_latest_cut(
            df, "last_slice", "_cut.group", _as_struct(self.keys)
        )

    def _with_latest_cut(
        self, df: DataFrame, name: str, boundary_key: str, search_key: str
    ) -> DataFrame:
        """Add the number of the group's last boundary where `boundary_key <= search_key`, or 0 if there is none.

        This is a binary search. Each step looks up one boundary in the same broadcast table, so it runs
        in generated code and the query plan grows only logarithmically with the number of boundaries.
        """
        if not self.cut_count:
            return df.withColumn(name, lit(0))
        input_columns = [f"`{column}`" for column in df.columns]
        boundaries = broadcast(self.cuts)
        search_df = df.withColumns(
            columns(_sought=search_key, _passed=when(self.may_be_cut, 0))
        )
        for bit in reversed(range(self.cut_count.bit_length())):
            search_df = search_df.join(
                boundaries, F.expr(f"_cut_index = _passed + {1 << bit}"), "left"
            )
            search_df = search_df.selectExpr(
                *input_columns,
                "_sought",
                f"IF({boundary_key} <= _sought, _cut_index, _passed) AS _passed",
            )
        slice_expr = (
            f"IF(_cut.group = {_as_struct(self.keys)}, _cut_number, 0) AS {name}"
        )
        return search_df.join(
            boundaries, F.expr("_cut_index = _passed"), "left"
        ).selectExpr(*input_columns, slice_expr)


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> SlicePlan:
    """Choose range boundaries so that no slice of a group is much larger than a quarter of a partition.

    `order` lists ascending SQL sort expressions. There are at most a few boundaries per partition. The input should
    be cheap to scan: it is sampled, and also counted unless `row_count` estimates the number of rows to sort.
    """
    conf = df.sparkSession.conf
    row_count = df.count() if row_count is None else row_count
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        row_count // _get_rows_per_task(df.sparkSession),
    )
    max_slices = SLICES_PER_PARTITION * num_partitions
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))),
        row_count // max_slices,
        1,
    )
    if row_count <= rows_per_slice:
        return SlicePlan(keys, order, row_count)

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    # The unpartitioned window only processes one row per boundary.
    boundaries = materialize(
        df.select(*aliased_exprs(group=_as_struct(keys), place=_as_struct(order)))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("seen", F.expr(f"row_number() {over(['group'], ['place'])}"))
        .filter(f"seen % {samples_per_slice} = 0")
        .selectExpr(
            "struct(group, place) AS _cut",
            f"int(seen DIV {samples_per_slice}) AS _cut_number",
            "row_number() OVER (ORDER BY group, seen) AS _cut_index",
        )
    )
    leading_keys = [
        key for (key,) in boundaries.selectExpr("_cut.group.field_0").collect()
    ]
    may_be_split = lit(True)
    if keys:
        may_be_split = (
            col(keys[0]).isin(list(set(leading_keys) - {None})) | col(keys[0]).isNull()
        )
    return SlicePlan(
        keys, order, row_count, len(leading_keys), boundaries, may_be_split
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    minima: Mapping[str, str] | None = None,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Add cumulative sums and minima within each group, including the current row.

    `sums` and `minima` map new column names to SQL expressions. Nulls are ignored, and an all-null sum
    is 0. `order` must be unique within each group. Pass `slices` planned for the same
    keys and order to avoid counting and sampling the input.
    """
    minima = minima or {}
    aggregates = {name: f"sum(coalesce({expr}, 0))" for name, expr in sums.items()}
    aggregates |= {name: f"min({expr})" for name, expr in minima.items()}
    slices = slices or plan_slices(df, keys, order)
    sliced = slices.assign(df)
    slice_window = over(slices.partitioning, order, CUMULATIVE_FRAME)
    repartitioned = (
        repartition_by_keys(sliced, slices.partitioning, slices.rows)
        if slices.partitioning
        else sliced
    )
    totals = repartitioned.withColumns(
        columns(**{name: f"{expr} {slice_window}" for name, expr in aggregates.items()})
    )
    if not slices.cut_count:
        return totals.drop("slice")

    slice_key = _as_struct([*keys, "slice"])
    prior_window = over(keys, ["slice"], PRECEDING_FRAME)
    prior_totals = (
        sliced.filter(slices.may_be_cut)
        .groupBy(*keys, "slice")
        .agg(*aliased_exprs(**aggregates))
        .select(
            *aliased_exprs(
                _carried_to=slice_key, _follows=f"count(*) {prior_window} > 0"
            ),
            *aliased_exprs(
                **{f"_carried_{name}": f"sum({name}) {prior_window}" for name in sums}
            ),
            *aliased_exprs(
                **{f"_carried_{name}": f"min({name}) {prior_window}" for name in minima}
            ),
        )
        .filter("_follows")
    )
    merge_exprs = {name: f"{name} + coalesce(_carried_{name}, 0)" for name in sums}
    merge_exprs |= {name: f"least({name}, _carried_{name})" for name in minima}
    # Safe to broadcast: `prior_totals` has at most one row per boundary.
    return (
        totals.join(
            broadcast(prior_totals), F.expr(f"_carried_to = {slice_key}"), "left"
        )
        .withColumns(columns(**merge_exprs))
        .drop("slice", *prior_totals.columns)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group when sorted by `order`."""
    return with_running_totals(df, keys, order, sums={"position": "1L"})


def repartition_by_user(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition by user if needed to keep partitions small enough to sort, splitting high-volume users into slices."""
    row_count = df.count()
    if row_count <= _get_rows_per_task(df.sparkSession):
        return df
    slices = plan_slices(df, ["user_id"], order, row_count)
    return repartition_by_keys(
        slices.assign(df), slices.partitioning, slices.rows
    ).drop("slice")


def top_per_user(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows per user, with their `position`.

    Spark applies the limit to each input partition before the shuffle, so a high-volume user's task
    receives at most `n` of that user's rows per partition.
    """
    ranked = df.withColumn(
        "position", F.expr(f"row_number() {over(['user_id'], order)}")
    )
    return ranked.filter(f"position <= {n:d}")
