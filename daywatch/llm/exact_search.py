"""Exact top-k inner product search with norm-based pruning (Teflioudi et al., "LEMP", 2015).

Vectors are bucketed by descending norm. A query's current k-th best score, divided by its own norm
and the bucket's maximum norm, gives a local cosine threshold. If it exceeds 1, that bucket and all
later ones are skipped. Otherwise the bucket is pruned by coordinates when the thresholds are high,
or by norm when they are low, and the remaining candidates are scored exactly.

The shard with the largest norms is searched first. Its scores determine which other shards each
query block needs to search.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    sqrt,
    try_divide,
)
from pyspark.sql.types import IntegralType

from daywatch.llm.arrays import positions_in_runs
from daywatch.llm.tables import broadcast_if_small
from daywatch.llm.vectors import (
    to_matrices,
    top_k_per_group,
    assign_query_blocks,
    inner_products,
    rank_top_matches,
    search_tiles,
    clean_embeddings,
)
from daywatch.workspace import materialize

_BUCKET_ROWS, _BATCH_QUERIES = 1024, 512
_FOCUS_COORDINATES = 4
# Below this cosine, nearly every coordinate value is feasible, so coordinate pruning is not worth the cost.
_HIGH_COSINE_THRESHOLD = 0.75
# Bounds are relaxed by this tolerance, which far exceeds rounding error, so pruning never drops a match.
_TOLERANCE = 1e-7


def _normalize_rows(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _coordinate_pruning_mask(
    queries: np.ndarray, bucket: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of unit vectors that may meet each query's cosine threshold, based on its largest coordinates.

    By the triangle inequality, two vectors' angles to any axis differ by at most the angle between them.
    """
    max_angles = np.arccos(cosines.clip(-1, 1))
    feasible = np.ones((len(queries), len(bucket)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        angles = np.arccos(queries[np.arange(len(queries)), axes].clip(-1, 1))
        values = bucket.T[axes]
        feasible &= (
            values
            >= np.cos(np.minimum(angles + max_angles, np.pi))[:, None] - _TOLERANCE
        )
        feasible &= (
            values <= np.cos(np.maximum(angles - max_angles, 0))[:, None] + _TOLERANCE
        )
    return feasible


def find_bucket_candidates(
    queries: np.ndarray, bucket: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of bucket vectors that may meet each query's score threshold, pruning by coordinates or norm."""
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(bucket, axis=1)
    upper_bounds = query_norms * norms.max() * (1 + _TOLERANCE)
    cosines = np.divide(
        thresholds,
        upper_bounds,
        out=np.full(len(thresholds), -1.0),
        where=(thresholds > 0) & (upper_bounds > 0),
    )
    if np.median(cosines) >= _HIGH_COSINE_THRESHOLD:
        return _coordinate_pruning_mask(
            _normalize_rows(queries, query_norms),
            _normalize_rows(bucket, norms),
            cosines,
        )
    return np.outer(query_norms, norms * (1 + _TOLERANCE)) >= thresholds[:, None]


def _prefilter_candidates(
    queries: np.ndarray,
    bucket: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    count: int,
) -> np.ndarray:
    """Prefilter dense candidates with one floating-point matrix product; sparse ones are cheaper to score directly."""
    if candidates.mean() < 1 / 64:
        return candidates
    estimates = np.where(
        candidates, queries.astype(float) @ bucket.T.astype(float), -np.inf
    )
    if count <= len(bucket):
        thresholds = np.maximum(
            thresholds, np.partition(estimates, -count, axis=1)[:, -count]
        )
    error_bounds = (
        _TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(bucket, axis=1).max()
    )
    return candidates & (estimates >= (thresholds - error_bounds)[:, None])


def _search_batch(queries: pa.Table, shard: pa.Table, count: int) -> pa.Table:
    """Return each query's top matches that meet its `bar` threshold. The shard must be sorted by descending norm."""
    query_vectors, vectors = to_matrices(queries, shard)
    query_ids = queries["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    thresholds = queries["bar"].to_numpy().copy()
    matches = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, np.result_type(query_vectors, vectors)),
    )
    for start in range(0, len(ids), _BUCKET_ROWS):
        upper_bounds = (
            queries["length"].to_numpy()
            * shard["length"][start].as_py()
            * (1 + _TOLERANCE)
        )
        if not len(active := np.flatnonzero(thresholds <= upper_bounds)):
            break
        bucket = vectors[start : start + _BUCKET_ROWS]
        candidates = find_bucket_candidates(
            query_vectors[active], bucket, thresholds[active]
        )
        candidates &= query_ids[active, None] != ids[start : start + _BUCKET_ROWS]
        rows, columns = np.nonzero(
            _prefilter_candidates(
                query_vectors[active], bucket, candidates, thresholds[active], count
            )
        )
        scores = inner_products(query_vectors, active[rows], bucket, columns)
        if scores.dtype.kind == "i" and upper_bounds.max() >= 2.0**63:
            if (
                np.abs(
                    inner_products(
                        query_vectors.astype(float), active[rows], bucket, columns
                    )
                    - scores
                )
                > 2.0**63
            ).any():
                raise OverflowError(
                    "An inner product does not fit in a long; search the vectors as doubles"
                )

        matches = tuple(
            map(
                np.concatenate,
                zip(matches, (active[rows], ids[start + columns], scores)),
            )
        )
        best = top_k_per_group(*matches, count)
        query_idx, _, scores = matches = tuple(column[best] for column in matches)
        is_kth = positions_in_runs(query_idx) == count - 1
        thresholds[query_idx[is_kth]] = np.maximum(
            thresholds[query_idx[is_kth]], scores[is_kth]
        )
    return pa.table(
        {"query_id": query_ids[matches[0]], "vec_id": matches[1], "score": matches[2]}
    )


def _with_norms(embeddings: DataFrame) -> DataFrame:
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return materialize(
        clean_embeddings(embeddings).withColumn("length", sqrt(squared_norm))
    )


def _assign_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Add `shard`, grouping about `shard_rows` vectors per shard by descending norm without a global sort.

    Norms are counted in bands about 1% wide, and a hash positions each vector within its band. The range
    of a double spans fewer than 140,000 bands, which bounds the size of the window and the broadcast.
    """
    banded = vectors.withColumn(
        "band", floor(64 * log2(greatest("length", lit(1e-300))))
    )
    band_offset = F.sum("count").over(Window.orderBy(desc("band"))) - col("count")
    bands = banded.groupBy("band").count().withColumn("longer", band_offset)
    shard = expr(f"(longer + pmod(xxhash64(vec_id), count)) DIV {shard_rows:d}")
    return banded.join(broadcast(bands), "band").select(
        *vectors.columns, shard.alias("shard")
    )


def exact_top_k(
    queries: DataFrame,
    embeddings: DataFrame,
    count: int,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `count` inner products (query_id, rank, vec_id, score), or all if there are fewer.

    Both inputs need vec_id and embedding; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. Scores are exact longs if both inputs hold integers (overflow raises an
    error), and doubles otherwise. Rows with a null id, a null vector or a null or non-finite component
    are dropped. Ids are deduplicated, keeping the vector that sorts first. Shorter vectors are
    zero-padded, so zero and empty vectors score 0. If either input is empty, the result is empty.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, embeddings)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    index = materialize(_assign_shards(_with_norms(embeddings), shard_rows))
    last_shard = index.select(F.max("shard")).first()[0] or 0
    max_norms = index.groupBy("shard").agg(F.max("length").alias("longest"))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard, starts = shard.sort_by([("length", "descending")]), range(
            0, len(block), _BATCH_QUERIES
        )
        return pa.concat_tables(
            _search_batch(block.slice(start, _BATCH_QUERIES), shard, count)
            for start in starts
        )

    def search_shard_range(
        query_blocks: DataFrame, min_shard: int, max_shard: int
    ) -> DataFrame:
        required_norm = coalesce(
            try_divide("bar", col("length") * (1 + _TOLERANCE)), lit(0.0)
        )
        block_bounds = query_blocks.groupBy("block").agg(
            F.min(required_norm).alias("needed")
        )
        tiles = block_bounds.withColumn(
            "shard", explode(sequence(lit(min_shard).cast("long"), lit(max_shard)))
        )
        tiles = broadcast_if_small(
            tiles.join(max_norms, "shard")
            .filter("longest >= needed")
            .select("block", "shard")
        )
        return search_tiles(
            query_blocks,
            index,
            tiles,
            search_shard,
            "long" if is_integral else "double",
        )

    query_blocks = assign_query_blocks(_with_norms(queries), block_rows)
    seed_matches = search_shard_range(
        query_blocks.withColumn("bar", lit(-np.inf)), 0, 0
    )
    if not last_shard:
        return rank_top_matches(seed_matches, count)
    seed_matches = materialize(seed_matches)
    thresholds = (
        rank_top_matches(seed_matches, count)
        .filter(col("rank") == count)
        .selectExpr("query_id AS vec_id", "double(score) AS bar")
    )
    queries_with_thresholds = materialize(
        query_blocks.join(thresholds, "vec_id", "left").fillna(-np.inf, "bar")
    )
    return rank_top_matches(
        seed_matches.union(search_shard_range(queries_with_thresholds, 1, last_shard)),
        count,
    )
