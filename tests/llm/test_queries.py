"""End-to-end tests of the corpus queries with edge-case rows and repeated simulated executor loss."""

import random
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from daywatch.llm import queries
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_curriculum import assert_targets_are_met
from tests.llm.test_vector_search import (
    EDGE_CASE_VECTORS,
    INVALID_VECTORS,
    ZERO_VECTORS,
)


def make_edge_case_documents() -> list[tuple]:
    """Build synthetic documents with duplicate texts, duplicate rows, duplicate IDs and nulls in every column."""
    rng = random.Random(1)
    languages = ("aa", "bb", None)
    sources = ("hot", "hot", "cold", None)
    rows = [
        (n, random_text(rng, 60 + n), languages[n % 3], sources[n % 4])
        for n in range(40)
    ]
    rows += [(100 + n, text, "aa", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0]] * 5 + [
        (1, random_text(rng, 7), "bb", "cold"),
        (200, rows[2][1], None, None),
    ]
    return (
        rows
        + [(None, random_text(rng, 150 + n), "aa", "cold") for n in range(4)]
        + [(None, None, None, None)]
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(spark, make_edge_case_documents()),
        "labels": make_df(
            spark,
            [(0, 1), (0, 0), (1, 1), (2, 0), (3, None), (None, 1)],
            "doc_id long, toxic int",
        ),
        "embeddings": make_df(
            spark,
            EDGE_CASE_VECTORS + ZERO_VECTORS + INVALID_VECTORS,
            "vec_id long, embedding array<float>",
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def run_with_losses(spark, corpus_dir, monkeypatch):
    """Return a query runner that drops shuffle output and cached RDDs after each checkpoint and the first collect."""
    java_context = spark.sparkContext._jsc
    original_checkpoint = DataFrame.checkpoint

    def simulate_executor_loss() -> None:
        java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            java_context.sc().env().executorId()
        )
        for rdd in java_context.getPersistentRDDs().values():
            rdd.unpersist(True)

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss()
        return checkpointed_df

    def run(query) -> list:
        result = query(spark, corpus_dir)
        rows = result.collect()
        simulate_executor_loss()
        assert sorted_rows(result.collect()) == sorted_rows(rows)
        return rows

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    return run


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.repeat_removals,
        queries.language_model_scores,
        queries.simhash_components,
        queries.piece_round_trips,
        queries.toxicity_scores,
    ],
)
def test_returns_one_complete_result_per_input_row(run_with_losses, query):
    rows = run_with_losses(query)
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert all(None not in tuple(row) for row in rows if row.doc_id is not None)
    assert len({row for row in rows if row.doc_id == 0}) == 1


def test_curriculum_counts_words_per_row_with_duplicate_or_null_ids(run_with_losses):
    source_sizes = Counter()
    for _, text, _, source in make_edge_case_documents():
        source_sizes[source] += len(split_words(text))
    source_by_size = {size: source for source, size in source_sizes.items()}
    rows = run_with_losses(queries.curriculum_shares)
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in make_edge_case_documents()
    )
    assert_targets_are_met(
        [(source_by_size[row.source_size], *row[1:5]) for row in rows]
    )
    assert all((row.taken == 0) == (row.first_position is None) for row in rows)


def test_graph_search_excludes_zero_and_invalid_vectors(run_with_losses):
    assert sorted(run_with_losses(queries.approximate_neighbours)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


def test_exact_search_excludes_only_invalid_vectors(run_with_losses):
    matches = enumerate([(1, 3), (2, 3), (10, 0), (11, 0), (3, -1)], start=1)
    expected = [(0, rank, vec_id, score * 256**2) for rank, (vec_id, score) in matches]
    assert sorted(run_with_losses(queries.quantized_top_matches)) == expected
