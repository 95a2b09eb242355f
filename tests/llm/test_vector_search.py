import numpy as np
import pytest

from daywatch.llm.exact_search import find_bucket_candidates, exact_top_k
from daywatch.llm.graph_search import search_graph
from daywatch.llm.neighbour_graph import build_neighbour_graph
from daywatch.llm.queries import approximate_neighbours, quantized_top_matches
from daywatch.llm.sql import load_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import LARGE_INPUT_SETTINGS, make_df, with_conflicting_columns

DOUBLES = "vec_id long, embedding array<double>"
LONGS = "vec_id long, embedding array<long>"
INVALID_VECTORS = [
    (None, [9.0, 9.0]),
    (20, None),
    (21, [1.0, None]),
    (22, [float("nan"), 1.0]),
    (23, [float("-inf"), 1.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (1, [1.0, 1.0]),
    (2, [3.0]),
    (2, [3.0]),
    (3, [-1.0, 0.0]),
    (3, [5.0, 5.0]),
]
ZERO_VECTORS = [(10, [0.0, 0.0]), (11, [])]


def reference_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    matches = []
    for query_id in range(0, len(vectors), query_stride):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return matches


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(
    rng: np.random.Generator, num_vectors: int, num_clusters: int, dim: int
) -> np.ndarray:
    centres = rng.normal(size=(num_clusters, dim))
    return rng.normal(centres[rng.integers(num_clusters, size=num_vectors)], 0.1)


@pytest.mark.parametrize("cosine", [0.4, 0.9], ids=["by length", "by coordinates"])
def test_pruning_reduces_candidates_without_false_negatives(cosine):
    rng = np.random.default_rng(1)
    bucket = make_clustered_vectors(rng, 500, 10, 8)
    bucket *= (
        rng.uniform(0.1 if cosine < 0.5 else 0.95, 1, 500)
        / np.linalg.norm(bucket, axis=1)
    )[:, None]
    thresholds = cosine * np.linalg.norm(bucket[:50], axis=1)
    candidates = find_bucket_candidates(bucket[:50], bucket, thresholds)
    matches = bucket[:50] @ bucket.T >= thresholds[:, None]
    assert matches.any() and candidates[matches].all() and candidates.mean() < 0.75


def test_exact_search_handles_ties_and_duplicates_across_shards(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    rng = np.random.default_rng(2)
    vectors = (
        make_clustered_vectors(rng, 4500, 30, 6) * rng.lognormal(2, 0.3, (4500, 1))
    ).astype(np.int64)
    vectors[::3], vectors[25], vectors[50] = vectors[1], 0, [2**28 + 1] * 6
    embeddings = make_df(spark, enumerate(vectors.tolist()), LONGS)
    actual = exact_top_k(
        embeddings.filter("vec_id % 25 = 0"),
        embeddings,
        5,
        shard_rows=1500,
        block_rows=70,
    )
    assert sorted(actual.collect()) == reference_top_k(vectors, 25, 5)


def test_exact_search_handles_edge_cases_and_empty_input(spark):
    embeddings = with_conflicting_columns(
        make_df(spark, EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS, DOUBLES)
    )
    actual = exact_top_k(
        embeddings.filter("vec_id NOT IN (1, 2, 3, 10)"), embeddings, 9, shard_rows=2
    )
    assert sorted(actual.collect()) == [
        *(
            (0, rank, *match)
            for rank, match in enumerate(
                [(1, 3), (2, 3), (10, 0), (11, 0), (3, -1)], start=1
            )
        ),
        *(
            (11, rank, vec_id, 0)
            for rank, vec_id in enumerate([0, 1, 2, 3, 10], start=1)
        ),
    ]
    empty_df = make_df(spark, [], DOUBLES)
    assert (
        exact_top_k(embeddings, empty_df, 3).isEmpty()
        and exact_top_k(empty_df, embeddings, 3).isEmpty()
    )


def test_quantized_top_matches_equal_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        quantized_top_matches(spark, sample_dir),
        run_sql(load_sql("quantized_top_matches"), sample_dir),
    )


def test_nn_descent_converges_from_random_graph_to_knn_graph(spark):
    vectors = np.random.default_rng(3).normal(size=(4200, 6))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    embeddings = make_df(spark, enumerate(vectors.tolist()), DOUBLES)
    expected = reference_top_k(vectors, 20, 8)

    def compute_graph_recall(rounds: int) -> float:
        nodes = build_neighbour_graph(embeddings, degree=8, most_rounds=rounds).nodes
        return recall(
            nodes.selectExpr("vec_id", "posexplode(neighbours)").collect(), expected
        )

    assert compute_graph_recall(0) < 0.1 and compute_graph_recall(4) > 0.9


def test_graph_search_finds_distant_clusters_in_every_shard(spark):
    rng = np.random.default_rng(4)
    vectors = make_clustered_vectors(rng, 3000, 40, 24) * rng.uniform(
        0.8, 1.2, (3000, 1)
    )
    embeddings = make_df(spark, enumerate(vectors.tolist()), DOUBLES)
    graph = build_neighbour_graph(embeddings, degree=12, most_rounds=2, shard_rows=1000)
    actual = search_graph(
        embeddings.filter("vec_id % 20 = 0"), graph, 20, beam=40, block_rows=60
    )
    assert (
        graph.nodes.count() == 3000
        and recall(actual.collect(), reference_top_k(vectors, 20, 20)) >= 0.95
    )


def test_graph_search_handles_edge_cases_and_empty_input(spark):
    embeddings = with_conflicting_columns(
        make_df(spark, EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS, DOUBLES)
    )
    graph = build_neighbour_graph(embeddings, shard_rows=1)
    actual = search_graph(embeddings.filter("vec_id NOT IN (1, 2, 3)"), graph, 9)
    assert sorted(actual.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)]
    assert search_graph(
        embeddings, build_neighbour_graph(make_df(spark, [], DOUBLES)), 3
    ).isEmpty()


def test_approximate_neighbours_have_high_recall_and_exact_scores_on_sample_data(
    spark, data_root
):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    actual = approximate_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert (
        len(actual) == len(rows)
        and recall(actual, reference_top_k(vectors, 20, 20)) >= 0.95
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in actual
    )
