import random

import numpy as np
import pyarrow as pa
import pytest

from daywatch.llm.deobfuscation import deobfuscate_text
from daywatch.llm.queries import toxicity_scores
from daywatch.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    get_physical_plan,
    random_text,
    make_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and obfuscated spellings of them.
INSULTS = ["blistow", "gorlast", "snellit", "wobbet"]
OBFUSCATIONS = {
    "bl1$t0w": "blistow",
    "G0RL@57!": "gorlast",
    "s n e l l i t.": "snellit",
    "w.o.b.b.e.t": "wobbet",
    "wooooobbbbet": "wobbet",
    "g*rlast": "gorlast",
    "b l 1 s t 0 w g o r l a s t": "blistow gorlast",
    "snellit###": "snellit",
    "Kalo, 2024 miter!": "kalo 2024 miter",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 60)} {' '.join(rng.sample(INSULTS, 3 * (n % 5 == 0)))}"
        for n in range(300)
    ]
    # Forty near-duplicates of one toxic text must not cause its benign words to be scored as toxic.
    texts += [
        f"{texts[0]} quiet garden evening {n}" for n in range(40)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 5 == 0 or 300 <= n < 340)) for n in range(len(texts))] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    documents = with_conflicting_columns(make_df(spark, enumerate(texts)))
    return fit_toxicity_model(
        documents, with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA))
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    documents = make_df(spark, enumerate([*OBFUSCATIONS, None]))
    deobfuscated = (
        documents.orderBy("doc_id")
        .select(deobfuscate_text("text", model.spelling))
        .collect()
    )
    assert [row[0] for row in deobfuscated] == [*OBFUSCATIONS.values(), ""]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    obfuscated = "bl1$t0w mi s n e l l i t lo wooooobbbbet"
    texts = [
        f"{random_text(rng, 50)} {obfuscated}",
        f"{random_text(rng, 20_000)} {obfuscated}",
    ]
    texts += [random_text(rng, 50), random_text(rng, 20_000), "quiet garden evening"]
    scored = (
        score_toxicity(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 1, 0, 0, 0]


def test_non_toxic_edge_case_rows_pass_filter_unchanged(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "kalo"),
        (3, "one"),
        (20, "l!1|*" * 2000),
        (21, "k " * 2000),
    ]
    documents = with_conflicting_columns(
        make_df(spark, [*clean_rows, (30, " ".join(INSULTS))])
    )
    scores = score_toxicity(documents, model).collect()
    assert len(scores) == len(clean_rows) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = drop_toxic(documents, model)
    assert (
        filtered_df.columns == documents.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert sorted_rows(row[:2] for row in filtered_df.collect()) == sorted_rows(
        clean_rows
    )


def test_lexicon_and_regression_use_all_labelled_documents(spark):
    text_expr = f"concat_ws(' ', id, IF(id % 4 = 0, '{INSULTS[0]}', 'kalo'), id)"
    documents = spark.range(40_000).selectExpr(
        "'doc-' || id AS doc_id", f"{text_expr} AS text", "id % 8 = 0 AS toxic"
    )
    fitted = fit_toxicity_model(
        documents, documents.filter("toxic OR text LIKE '%kalo%'")
    )
    assert (
        fitted.lexicon.toxic[fitted.lexicon.cues.to_pylist().index(INSULTS[0])] == 5000
    )
    # At the optimum, the residuals of all 35,000 examples sum to the gradient of the prior penalty on the intercept.
    toxic_score, clean_score = (
        1
        / (
            1
            + np.exp(
                -fitted.lexicon.predictors(pa.array([f"1 {word} 1"]), label)[0]
                @ fitted.coefficients
            )
        )
        for word, label in ((INSULTS[0], True), ("kalo", False))
    )
    assert 5000 * (1 - toxic_score) - 30_000 * clean_score == pytest.approx(
        0.02 * (fitted.coefficients[0] + 3)
    )


def test_predicts_non_toxic_with_empty_training_set(spark):
    untrained = fit_toxicity_model(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    scored = score_toxicity(make_df(spark, [(1, "bl1stow"), (2, None)]), untrained)
    assert [row.predicted for row in scored.collect()] == [0, 0]
    assert score_toxicity(make_df(spark, []), untrained).isEmpty()


def test_held_out_f1_meets_threshold_on_sample_data(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = (
        toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        scored.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        >= 0.9
    )
