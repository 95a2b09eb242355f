"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema

from daywatch import schemas
from daywatch.models.kernels import (
    expected_depth,
    grow_tree,
    mean_path_lengths,
    tree_to_arrays,
)
from daywatch.models.splitting import SEED, random_hash_sql

NUM_TREES = 100
SAMPLE_SIZE = 256
MAX_TREES = 10_000


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Each tree is a list of `schemas.FOREST_TREES` nodes; a leaf has only `n_samples`."""

    model_type: ClassVar[str] = "isolation_forest"

    feature_cols: tuple[str, ...]
    trees: tuple[list[dict], ...]

    @classmethod
    def from_table(
        cls, feature_cols: Sequence[str], trees: DataFrame
    ) -> "IsolationForest":
        rows = (
            trees.orderBy("tree_id").limit(MAX_TREES + 1).toArrow()["nodes"].to_pylist()
        )
        if not 0 < len(rows) <= MAX_TREES:
            raise ValueError(f"A forest must have 1 to {MAX_TREES} trees")
        nodes = (
            [
                {name: value for name, value in node.items() if value is not None}
                for node in row
            ]
            for row in rows
        )
        return cls(tuple(feature_cols), tuple(nodes))

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        """Add `raw_score` between 0 and 1, where higher is more anomalous, or null if any feature is null.

        Trees are traversed in NumPy on Arrow batches because native expressions would need many
        thousands of branches, too many for Spark to compile efficiently.
        """
        trees = [tree_to_arrays(nodes) for nodes in self.trees]
        expected_length = expected_depth(self.trees[0][0]["n_samples"]) or 1.0

        @arrow_udf(schemas.DOUBLE)
        def isolation_score(*features: pa.Array) -> pa.Array:
            rows = np.column_stack(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            ).astype(float)
            return pa.array(
                np.exp2(-mean_path_lengths(trees, rows) / expected_length),
                mask=np.isnan(rows).any(axis=1),
            )

        # `explode` blocks predicate pushdown, so a filter on the score does not evaluate the UDF twice.
        scored_df = df.withColumn("raw_score", isolation_score(*self.feature_cols))
        return scored_df.withColumn("raw_score", expr("explode(array(raw_score))"))


def _bernoulli_sample_sql(hash_expr: str, fraction: float) -> str:
    return (
        "true"
        if fraction >= 1
        else f"shiftrightunsigned({hash_expr}, 1) < {int(fraction * 2**63)}L"
    )


def fit_isolation_forest(
    train_df: DataFrame,
    num_rows: int | None = None,
    trees: int = NUM_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    features: Sequence[str] = schemas.FEATURE_NAMES,
    keys: Sequence[str] = ("user_id", "date"),
) -> IsolationForest:
    """Fit the trees in parallel, each on its own random sample of the `num_rows` complete training rows.

    A single scan downsamples the input to a pool of bounded size. Each tree oversamples candidates
    from the pool and keeps those with the smallest hashes, so group size does not grow with the input.
    For rows other than user-days, pass their `features` and the `keys` that uniquely identify them.
    """
    num_rows = train_df.count() if num_rows is None else num_rows
    if not num_rows:
        raise ValueError("An isolation forest needs training days")
    candidates_per_tree = 2 * sample_size + 100
    pool_size = min(num_rows, trees * candidates_per_tree)
    max_depth = math.ceil(math.log2(sample_size))
    tree_schema = to_arrow_schema(schemas.FOREST_TREES)

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_id"][0].as_py()
        sample = candidates.sort_by("drawn").slice(0, sample_size)
        # Round so that values differing only by floating-point summation error compare equal.
        values = (
            np.column_stack([sample[name].to_numpy() for name in features])
            .astype(float)
            .round(9)
        )
        nodes = grow_tree(values, max_depth, np.random.default_rng([seed, tree_id]))
        return pa.Table.from_pylist([{"tree_id": tree_id, "nodes": nodes}], tree_schema)

    candidates_df = (
        train_df.where(
            _bernoulli_sample_sql(
                random_hash_sql("pool", seed, keys=keys), pool_size / num_rows
            )
        )
        .selectExpr("*", f"explode(sequence(0L, {trees - 1}L)) AS tree_id")
        .selectExpr(
            "tree_id",
            f"{random_hash_sql('tree', seed, 'tree_id', keys=keys)} AS drawn",
            *features,
        )
        .where(_bernoulli_sample_sql("drawn", candidates_per_tree / pool_size))
    )
    num_partitions = min(trees, train_df.sparkSession.sparkContext.defaultParallelism)
    trees_df = (
        candidates_df.repartition(num_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(fit_tree, schemas.FOREST_TREES)
    )
    return IsolationForest.from_table(features, trees_df)
