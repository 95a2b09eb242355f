import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from daywatch.llm.language_model import (
    count_corpus,
    fit_mixture_weights,
    score_documents,
)
from daywatch.llm.queries import language_model_scores
from daywatch.llm.sql import load_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_df,
    with_conflicting_columns,
    split_words,
)


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = (
        ["start"] * (order - 1) + [word.lower() for word in split_words(text)] + ["end"]
    )
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_scores(
    train_texts: list[str], texts: list[str], weights: np.ndarray, order: int
) -> list[float]:
    ngram_counts = Counter(
        ngram[-n:]
        for text in train_texts
        for ngram in extract_ngrams(text, order)
        for n in range(1, order + 1)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)

    def compute_probability(ngram: tuple) -> float:
        suffixes = [
            ngram[-n:] for n in range(1, order + 1) if context_counts[ngram[-n:-1]]
        ]
        mixture = weights[
            64 * len(suffixes) + int(math.log2(context_counts[suffixes[-1][:-1]]))
        ]
        assert mixture[: len(suffixes) + 1].sum() == pytest.approx(1)
        return mixture[: len(suffixes) + 1] @ [
            uniform_prob,
            *(
                ngram_counts[suffix] / context_counts[suffix[:-1]]
                for suffix in suffixes
            ),
        ]

    return [
        sum(
            math.log10(compute_probability(ngram))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]


def random_markov_text(rng: random.Random) -> str:
    """Generate text in which each word is determined by the previous word with probability 0.8."""
    word_ids = [rng.randrange(30)]
    for _ in range(30):
        word_ids.append(
            (7 * word_ids[-1] + 1) % 30 if rng.random() < 0.8 else rng.randrange(30)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize(
    ("order", "fan_out"), [(2, 100), (3, 3)], ids=["bigrams", "trigrams through relays"]
)
def test_multi_block_scores_match_reference_implementation(spark, order, fan_out):
    rng = random.Random(1)
    rows = [
        (n, random_markov_text(rng), "train" if n % 8 else None)
        for n in range(100, 400)
    ]
    rows += [
        (n, text, split)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for split in ("train", "test")
    ]
    rows += [
        rows[1],
        (None, "w1 w8", "train"),
        (50, "never seen", "test"),
        (51, "w1 w8 " * 1500, "test"),
    ]
    documents = with_conflicting_columns(make_df(spark, rows))
    corpus = count_corpus(
        documents, col("lang") == "train", order, block_tokens=400, most_fan_out=fan_out
    )
    weights = fit_mixture_weights(corpus)

    scores = reference_scores(
        [row[1] for row in rows if row[2] == "train"],
        [row[1] for row in rows],
        weights,
        order,
    )
    expected = sorted_rows(
        (row[0], len(split_words(row[1])) + 1, round(score, 5))
        for row, score in zip(rows, scores)
    )
    actual = score_documents(corpus, weights).collect()
    assert (
        sorted_rows((row.doc_id, row.n_tokens, round(row.score, 5)) for row in actual)
        == expected
    )
    if order == 2:
        # Each of the 30 words occurs about 240 times and predicts the next, so the fitted bigram weight should be high.
        assert weights[2 * 64 + 7, 2] > 0.7


def test_handles_empty_training_set_and_empty_corpus(spark):
    for rows, expected in (([], []), ([(1, "two words")], [(1, 3, 0, 0, 0.0, 0.0)])):
        corpus = count_corpus(make_df(spark, rows), lit(False))
        assert (
            score_documents(corpus, fit_mixture_weights(corpus)).collect() == expected
        )


def test_sample_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, sample_dir
):
    held_out_ids = [
        doc_id for doc_id in range(1000) if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids})) FROM ({load_sql('unigram_baseline')})"
    scores = language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(scores.drop_columns("score"), run_sql(sql, sample_dir))
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()
