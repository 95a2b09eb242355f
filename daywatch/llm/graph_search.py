"""Approximate nearest-neighbour search using greedy beam search on a neighbour graph.

Each query keeps a beam of the best nodes visited so far and expands the best unexpanded ones until
none remain. Every query block is searched against every shard, and the results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from daywatch.llm.arrays import (
    flatten_lists,
    get_lengths,
    positions_in_runs,
    find_run_starts,
    splitmix64,
)
from daywatch.llm.neighbour_graph import (
    NeighbourGraph,
    top_k_distinct_edges,
    filter_searchable_vectors,
)
from daywatch.llm.tables import broadcast_if_small
from daywatch.llm.vectors import (
    to_matrices,
    top_k_per_group,
    assign_query_blocks,
    inner_products,
    rank_top_matches,
    search_tiles,
)
from daywatch.workspace import materialize

_NODES_PER_STEP = 8
_BATCH_COMPONENTS = 4096


def _build_adjacency(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacency lists of forward and reverse edges, padded with the node count, and the entry points.

    An entry point is a node whose id hashes lower than those of all its neighbours. This samples the
    shard evenly and covers every part of the graph, including dense, isolated clusters.
    """
    ids = shard["vec_id"].to_numpy()
    degrees = get_lengths(shard["neighbours"])
    src = np.repeat(np.arange(len(ids)), degrees)
    dst = np.searchsorted(ids, flatten_lists(shard["neighbours"]))
    hashes = splitmix64(ids.view(np.uint64))
    entry_points = np.flatnonzero(
        np.bincount(src[hashes[dst] < hashes[src]], minlength=len(ids)) == 0
    )

    scores = flatten_lists(shard["scores"])
    src, dst = np.concatenate((src, dst)), np.concatenate((dst, src))
    top_edges = top_k_distinct_edges(
        src,
        dst,
        np.concatenate((np.full(len(scores), np.inf), scores)),
        2 * degrees.max(),
    )
    adjacency = np.full((len(ids), 2 * degrees.max()), len(ids), np.int32)
    adjacency[src[top_edges], positions_in_runs(src[top_edges])] = dst[top_edges]
    return adjacency, entry_points


def _beam_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's final beam, padded with the node count. Each step is vectorized across queries."""
    sentinel = len(vectors)
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, entry_points] = visited[:, sentinel] = True
    nodes, scores = (
        np.tile(entry_points, (len(queries), 1)),
        queries @ vectors[entry_points].T,
    )
    unexpanded = np.ones(nodes.shape, bool)
    while True:
        order = np.argsort(-scores, axis=1)[:, :beam]
        nodes, scores, unexpanded = (
            np.take_along_axis(array, order, axis=1)
            for array in (nodes, scores, unexpanded)
        )
        query_idx, positions = np.nonzero(
            unexpanded & (np.cumsum(unexpanded, axis=1) <= _NODES_PER_STEP)
        )
        if not len(query_idx):
            return nodes
        unexpanded[query_idx, positions] = False

        flat_idx = (
            query_idx[:, None] * (sentinel + 1) + adjacency[nodes[query_idx, positions]]
        ).ravel()
        flat_idx = np.sort(flat_idx[~visited.ravel()[flat_idx]])
        query_idx, node_idx = np.divmod(
            flat_idx[find_run_starts(flat_idx)], sentinel + 1
        )
        visited[query_idx, node_idx] = True

        positions = positions_in_runs(query_idx)
        shape = (len(queries), positions.max(initial=0) + 1)
        candidates = np.full(shape, sentinel)
        candidate_scores = np.full(shape, -np.inf)
        candidates[query_idx, positions] = node_idx
        candidate_scores[query_idx, positions] = np.einsum(
            "ij,ij->i", queries[query_idx], vectors[node_idx]
        )
        nodes, scores = np.hstack((nodes, candidates)), np.hstack(
            (scores, candidate_scores)
        )
        unexpanded = np.hstack((unexpanded, candidates != sentinel))


def _search_shard(block: pa.Table, shard: pa.Table, count: int, beam: int) -> pa.Table:
    block = block.sort_by("vec_id")
    shard = shard.sort_by("vec_id")
    (queries, vectors), (adjacency, entry_points) = to_matrices(
        block, shard
    ), _build_adjacency(shard)
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    matches = []
    batch_size = max(1, _BATCH_COMPONENTS // max(vectors.shape[1], 32))
    for start in range(0, len(queries), batch_size):
        beams = _beam_search(
            queries[start : start + batch_size], vectors, adjacency, entry_points, beam
        )
        is_match = (beams < len(ids)) & (
            ids.take(beams, mode="clip") != query_ids[start : start + batch_size, None]
        )
        query_idx = start + np.nonzero(is_match)[0]
        node_idx = beams[is_match]
        scores = inner_products(queries, query_idx, vectors, node_idx)
        best = top_k_per_group(query_idx, node_idx, scores, count)
        matches.append(
            pa.table(
                {
                    "query_id": query_ids[query_idx[best]],
                    "vec_id": ids[node_idx[best]],
                    "score": scores[best],
                }
            )
        )
    return pa.concat_tables(matches)


def search_graph(
    queries: DataFrame,
    graph: NeighbourGraph,
    count: int,
    beam: int = 256,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours (query_id, rank, vec_id, score) for each query.

    `queries` (vec_id, embedding) is cleaned the same way as the graph's rows; other columns are ignored.
    A query never matches its own id. Scores are double-precision inner products of the original
    vectors, and ties among the retrieved rows go to the smaller id. A wider `beam` improves recall.
    The result is empty if there are no queries or no nodes.
    """
    vectors = filter_searchable_vectors(queries).withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    query_blocks = assign_query_blocks(materialize(vectors), block_rows)
    all_shards = explode(sequence(lit(0).cast("long"), lit(graph.shards - 1)))
    tiles = query_blocks.select("block").distinct().withColumn("shard", all_shards)
    tiles = broadcast_if_small(
        tiles.join(graph.nodes.select("shard").distinct(), "shard")
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, count, max(beam, count + 1))

    return rank_top_matches(
        search_tiles(query_blocks, graph.nodes, tiles, search, "double"), count
    )
