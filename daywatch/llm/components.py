"""Distributed connected components for graphs of any size.

Rounds of large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn each component into a star centred on its smallest node. Before every round, the edges
in each partition are contracted locally, which eliminates most rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from daywatch.workspace import materialize


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each non-root node to the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _with_min_root(edges_df: DataFrame, join_key: str) -> DataFrame:
    # Rebalance to discard the groupBy partitioning, so AQE can split partitions skewed by high-degree nodes.
    min_root_df = (
        edges_df.groupBy(col("node").alias(join_key))
        .agg(F.min("root").alias("smallest"))
        .hint("rebalance")
    )
    return edges_df.join(min_root_df, join_key, "left")


def _run_star_contraction_round(edges_df: DataFrame) -> DataFrame:
    large_star_df = (
        _with_min_root(edges_df, "root")
        .select("node", coalesce("smallest", "root").alias("root"))
        .distinct()
    )
    small_star_df = _with_min_root(large_star_df, "node").select(
        explode(array("node", "root")), "smallest"
    )
    return small_star_df.toDF("node", "root").filter("node != root").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root points to another node."""
    occurrences_df = edges_df.select("node").union(edges_df.select("root").distinct())
    return occurrences_df.groupBy("node").count().filter("count > 1").isEmpty()


def find_component_roots(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    `edges_df` must have two non-null long columns. Edges are undirected, and duplicates are allowed.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    while True:
        num_partitions = edges_df.count() // links_per_task + 1
        edges_df = materialize(
            edges_df.repartition(num_partitions).mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = materialize(_run_star_contraction_round(edges_df))
