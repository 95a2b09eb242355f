"""Helpers shared by both vector searches: validation, matrix conversion, tiling and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, pmod, row_number, xxhash64

from daywatch.llm.arrays import flatten_lists, get_lengths, positions_in_runs
from daywatch.llm.tables import map_cogroups


def is_valid_vector(embedding: Column | str = "embedding") -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return forall(
        embedding, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop null ids and invalid vectors, then deduplicate by `vec_id`, keeping the embedding that sorts first."""
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_valid_vector())
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's `embedding` column to an int64 or float64 matrix, zero-padded to a common width."""
    lengths_by_table = [get_lengths(table["embedding"]) for table in tables]
    width = max(lengths.max(initial=1) for lengths in lengths_by_table)
    matrices = []
    for table, lengths in zip(tables, lengths_by_table):
        components = flatten_lists(table["embedding"])
        matrices.append(
            np.zeros(
                (len(lengths), width),
                np.int64 if components.dtype.kind == "i" else np.float64,
            )
        )
        matrices[-1][np.arange(width) < lengths[:, None]] = components
    return matrices


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the inner product of each row pair, summed in dimension order so that equal vectors tie exactly."""
    return sum(
        left[left_rows, dim] * right[right_rows, dim] for dim in range(left.shape[1])
    )


def top_k_per_group(
    group_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top `k` scores, ordered by group and rank. Ties go to the smaller candidate id."""
    order = np.lexsort((candidate_ids, -scores, group_ids))
    return order[positions_in_runs(group_ids[order]) < k]


def assign_query_blocks(queries: DataFrame, block_rows: int) -> DataFrame:
    """Hash each query to a `block` of about `block_rows` rows. Triggers a count, so pass a materialized DataFrame."""
    return queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(queries.count() // block_rows + 1))
    )


def search_tiles(
    queries: DataFrame,
    index: DataFrame,
    tiles: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Run `search_fn` on the query block and index shard of each (block, shard) row in `tiles`."""
    blocks = queries.join(tiles, "block")
    shards = index.join(tiles, "shard")
    return map_cogroups(
        blocks,
        shards,
        ["block", "shard"],
        search_fn,
        f"query_id long, vec_id long, score {score_type}",
    )


def rank_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches (query_id, rank, vec_id, score) per query. Ties go to the smaller `vec_id`."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
