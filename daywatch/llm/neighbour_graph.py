"""Build a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round joins every node's forward and
reverse edges with the neighbours' vectors. Candidates that share a pivot node (the `host` column) are
compared pairwise, and any that outscore a node's worst neighbour are merged into its neighbour list.
Similarity is the inner product.

Nodes are hash-partitioned into shards by id, and no edge crosses shards. All shards are built by the
same joins, in blocks of nodes. Bounding the shard size lets a single task traverse a shard at search
time, and keeps recall from falling as the table grows.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from daywatch.llm.arrays import (
    to_list_array,
    flatten_lists,
    get_lengths,
    positions_in_runs,
)
from daywatch.llm.tables import map_cogroups
from daywatch.llm.vectors import to_matrices, top_k_per_group, clean_embeddings
from daywatch.workspace import materialize

_BLOCK_NODES = 4096
_STEP_CELLS = 1 << 20
_CONVERGENCE_THRESHOLD = 0.05


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded k-NN graph.

    `nodes` has shard, vec_id, embedding, and the arrays `neighbours` and `scores`, sorted nearest first.
    """

    nodes: DataFrame
    shards: int


def filter_searchable_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid, non-zero vectors."""
    return clean_embeddings(embeddings.where(exists("embedding", lambda x: x != 0)))


def top_k_distinct_edges(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Like `top_k_per_group`, but deduplicate the edges, keeping the first occurrence of each."""
    first_idx = np.flatnonzero(
        ~pd.DataFrame({"owner": sources, "end": targets}).duplicated()
    )
    return first_idx[
        top_k_per_group(sources[first_idx], targets[first_idx], scores[first_idx], k)
    ]


def _propose_neighbours(
    candidates: pa.Table, nodes: pa.Table, degree: int, max_candidates: int
) -> pa.Table:
    """Compare each pivot's candidates pairwise, and return every node's top matches scoring at least its `floor`.

    A pair is compared only if at least one side comes from a new edge; other pairs were already compared.
    """
    nodes = nodes.sort_by("vec_id")
    (vectors,), ids, min_scores = (
        to_matrices(nodes),
        nodes["vec_id"].to_numpy(),
        nodes["floor"].to_numpy(),
    )
    pivots = candidates["host"].to_numpy()
    candidate_idx = np.searchsorted(ids, candidates["vec_id"].to_numpy())
    selected = top_k_distinct_edges(
        pivots, candidate_idx, candidates["score"].to_numpy(), max_candidates
    )
    cols = positions_in_runs(pivots[selected])
    rows = np.cumsum(cols == 0) - 1
    width = cols.max() + 1
    candidate_matrix = np.full((rows[-1] + 1, width), -1, np.int32)
    is_new = np.zeros((rows[-1] + 1, width), bool)
    candidate_matrix[rows, cols], is_new[rows, cols] = (
        candidate_idx[selected],
        candidates["is_new"].to_numpy()[selected],
    )

    edge_batches, batch_size = [], max(
        1, _STEP_CELLS // (width * max(width, vectors.shape[1]))
    )
    for start in range(0, len(candidate_matrix), batch_size):
        batch = candidate_matrix[start : start + batch_size]
        batch_is_new = is_new[start : start + batch_size]
        pair_mask = (
            (batch[:, :, None] >= 0)
            & (batch[:, None, :] >= 0)
            & (batch_is_new[:, :, None] | batch_is_new[:, None, :])
        )
        pair_mask &= ~np.eye(width, dtype=bool)
        scores = np.where(
            pair_mask, vectors[batch] @ vectors[batch].transpose(0, 2, 1), -np.inf
        )
        thresholds = np.maximum(
            min_scores[batch], np.sort(scores, axis=2)[:, :, -min(degree, width)]
        )
        pivot_idx, source_idx, target_idx = np.nonzero(
            pair_mask & (scores >= thresholds[:, :, None])
        )
        edge_batches.append(
            (
                batch[pivot_idx, source_idx],
                batch[pivot_idx, target_idx],
                scores[pivot_idx, source_idx, target_idx],
            )
        )
        if (
            start + batch_size >= len(candidate_matrix)
            or sum(len(edges[0]) for edges in edge_batches[1:]) > _STEP_CELLS
        ):
            edges = tuple(map(np.concatenate, zip(*edge_batches)))
            top_idx = top_k_distinct_edges(*edges, degree)
            edge_batches = [tuple(column[top_idx] for column in edges)]

    ((sources, targets, scores),) = edge_batches
    unique_sources, sizes = np.unique(sources, return_counts=True)
    neighbour_lists = {
        "neighbours": to_list_array(ids[targets], sizes),
        "scores": to_list_array(scores, sizes),
    }
    return pa.table({"vec_id": ids[unique_sources]} | neighbour_lists)


def _merge_proposals(nodes: pa.Table, proposals: pa.Table, degree: int) -> pa.Table:
    """Merge proposals into the nodes' neighbour lists, and flag the new edges."""
    nodes = nodes.sort_by("vec_id")
    neighbour_lists = pa.concat_tables(
        (
            table.select(["vec_id", "neighbours", "scores"])
            for table in (nodes, proposals)
        ),
        promote_options="default",
    )
    node_idx = np.searchsorted(
        nodes["vec_id"].to_numpy(), neighbour_lists["vec_id"].to_numpy()
    )
    sources = np.repeat(node_idx, get_lengths(neighbour_lists["neighbours"]))
    targets = flatten_lists(neighbour_lists["neighbours"])
    scores = flatten_lists(neighbour_lists["scores"])
    top_idx = top_k_distinct_edges(sources, targets, scores, degree)
    sizes = np.bincount(sources[top_idx], minlength=len(nodes))
    is_new = top_idx >= get_lengths(nodes["neighbours"]).sum()
    merged = {
        "neighbours": targets[top_idx],
        "scores": scores[top_idx],
        "is_new": is_new,
    }
    columns = {name: nodes[name] for name in ("vec_id", "embedding")}
    return pa.table(
        columns
        | {name: to_list_array(values, sizes) for name, values in merged.items()}
    )


def _hash_bucket(vec_id: Column | str, num_buckets: int) -> Column:
    """Hash an id to a block or shard. The block count is a multiple of the shard count, so no block spans shards."""
    return pmod(xxhash64(vec_id), lit(num_buckets))


def _generate_random_candidates(
    nodes: DataFrame, num_shards: int, pivots_per_shard: int, num_blocks: int
) -> DataFrame:
    """Assign each node to two random pivots in its shard, so that the initial graph is well connected."""
    assignments = nodes.select("vec_id", explode(lit([0, 1])).alias("visit"))
    local_pivot = pmod(xxhash64("vec_id", "visit"), lit(pivots_per_shard)) * 2 + col(
        "visit"
    )
    pivot = local_pivot * num_shards + _hash_bucket("vec_id", num_shards)
    candidates = assignments.select(
        pivot % num_blocks, pivot, "vec_id", lit(0.0), lit(True)
    )
    return candidates.toDF("block", "host", "vec_id", "score", "is_new")


def _generate_neighbour_candidates(nodes: DataFrame, num_blocks: int) -> DataFrame:
    """Emit each node's forward and reverse neighbours as candidates, with the node as their pivot."""
    edges = nodes.select("vec_id", inline(arrays_zip("neighbours", "scores", "is_new")))
    bidirectional_edges = edges.selectExpr(
        "*", "stack(2, vec_id, neighbours, neighbours, vec_id) AS (host, guest)"
    )
    candidates = bidirectional_edges.select(
        _hash_bucket("host", num_blocks), "host", "guest", "scores", "is_new"
    )
    return candidates.toDF("block", "host", "vec_id", "score", "is_new")


def _run_nn_descent_round(
    nodes: DataFrame,
    candidates: DataFrame,
    degree: int,
    max_candidates: int,
    num_blocks: int,
) -> DataFrame:
    """Run one round. A vector is shuffled once to each block that needs it, however many pivots use it there."""
    min_score = coalesce(get("scores", degree - 1), lit(-np.inf)).alias("floor")
    blocks_by_vector = candidates.groupBy("vec_id").agg(
        collect_set("block").alias("blocks")
    )
    vectors = nodes.join(blocks_by_vector, "vec_id").select(
        explode("blocks").alias("block"), "vec_id", "embedding", min_score
    )
    proposal_schema = "vec_id long, neighbours array<long>, scores array<double>"
    proposals = map_cogroups(
        candidates,
        vectors,
        ["block"],
        lambda left, right: _propose_neighbours(left, right, degree, max_candidates),
        proposal_schema,
    )
    keyed_nodes, keyed_proposals = (
        df.withColumn("block", _hash_bucket("vec_id", num_blocks))
        for df in (nodes, proposals)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return materialize(
        map_cogroups(
            keyed_nodes,
            keyed_proposals,
            ["block"],
            lambda left, right: _merge_proposals(left, right, degree),
            schema,
        )
    )


def build_neighbour_graph(
    embeddings: DataFrame,
    degree: int = 32,
    most_rounds: int = 4,
    shard_rows: int = 32_768,
) -> NeighbourGraph:
    """Link each searchable row of `embeddings` (vec_id, embedding) to its approximate `degree` nearest in its shard.

    Stops after `most_rounds`, or once a round updates at most 5% of the edges. Rows with a null id,
    and vectors that are null, empty, zero or not all finite, are excluded. Rows are deduplicated by id,
    keeping the vector that sorts first; shorter vectors are zero-padded.
    """
    element_types = {"neighbours": "long", "scores": "double", "is_new": "boolean"}
    empty_arrays = {
        name: array().cast(f"array<{dtype}>") for name, dtype in element_types.items()
    }
    nodes = materialize(filter_searchable_vectors(embeddings).withColumns(empty_arrays))
    num_nodes = nodes.count()
    num_shards = max(1, -(-num_nodes // shard_rows))
    num_blocks = num_shards * (num_nodes // (num_shards * _BLOCK_NODES) + 1)

    initial_group_size = 8 * degree
    candidates = _generate_random_candidates(
        nodes,
        num_shards,
        num_nodes // (num_shards * initial_group_size) + 1,
        num_blocks,
    )
    nodes = _run_nn_descent_round(
        nodes, candidates, degree, 4 * initial_group_size, num_blocks
    )
    for _ in range(most_rounds):
        num_new_edges = (
            nodes.select(F.sum(size(array_remove("is_new", False)))).first()[0] or 0
        )
        if num_new_edges <= _CONVERGENCE_THRESHOLD * num_nodes * degree:
            break
        nodes = _run_nn_descent_round(
            nodes,
            _generate_neighbour_candidates(nodes, num_blocks),
            degree,
            2 * degree,
            num_blocks,
        )
    return NeighbourGraph(
        nodes.withColumn("shard", _hash_bucket("vec_id", num_shards)).drop("is_new"),
        num_shards,
    )
