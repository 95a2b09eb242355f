import math
import random

import numpy as np
import pyarrow as pa
import pytest

from daywatch.llm.language_id import (
    Landmarks,
    _extract_ngram_sets,
    fit_language_classifier,
    identify_languages,
)
from daywatch.llm.queries import document_languages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    get_physical_plan,
    random_text,
    make_df,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ter nus", "bb": "sch ung ei ter ü", "rare": "да не ко ли"}


def test_kernel_equals_normalized_shared_ngram_count():
    def extract_ngrams(text: str) -> set[str]:
        return {
            text.lower()[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }

    landmark_texts = ["abab cd", "Äb", "x"]
    texts = ["ab", "", "b", "ABAB cd", "cd ab x ä😀", "zz"]
    landmarks = Landmarks(*_extract_ngram_sets(pa.array(landmark_texts), 4), 4)
    expected = [
        [
            len(extract_ngrams(text) & extract_ngrams(landmark))
            / math.sqrt(
                max(len(extract_ngrams(text)), 1) * len(extract_ngrams(landmark))
            )
            for landmark in landmark_texts
        ]
        for text in texts
    ]
    np.testing.assert_allclose(landmarks.kernel(pa.array(texts)), expected, atol=1e-6)
    np.testing.assert_allclose(
        landmarks.own_kernel(), landmarks.kernel(pa.array(landmark_texts)), atol=1e-6
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(1)
    languages = ["aa", "bb"] * 6
    texts = pa.array([random_text(rng, 8, SYLLABLES[lang]) for lang in languages])
    documents = make_df(spark, zip(range(12), texts.to_pylist(), languages))
    kernel = Landmarks(*_extract_ngram_sets(texts, 4), 4).own_kernel()
    expected_scores = kernel @ np.linalg.solve(
        kernel + 0.5 * np.eye(12), np.eye(2)[[0, 1] * 6]
    )
    predictions = (
        identify_languages(documents, fit_language_classifier(documents, ridge=0.5))
        .orderBy("doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.score for row in predictions],
        expected_scores.max(axis=1).clip(0, 1),
        atol=1e-4,
    )


def test_handles_edge_case_rows_and_rare_language(spark):
    rng = random.Random(2)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["rare"]
    train_rows = [
        (n, random_text(rng, 20, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    train_rows += [
        train_rows[0],
        (None, "kalo mi", "aa"),
        (400, None, "void"),
        (401, "123", "digits"),
        (402, "kalo", None),
    ]
    classifier = fit_language_classifier(
        with_conflicting_columns(make_df(spark, train_rows)), 20, landmark_count=16
    )
    assert classifier.languages == ["aa", "bb", "rare"]

    test_rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (3, "12 34 !!"),
        (None, "коли нене дане"),
        (5, "schung"),
        (5, "schung"),
    ]
    test_rows.append((6, "1 " * 100_000 + random_text(rng, 50, SYLLABLES["aa"])))
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, test_rows)), classifier
    )
    expected = [
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "rare"),
        (5, "bb"),
        (5, "bb"),
        (6, "aa"),
    ]
    assert sorted_rows(row[:2] for row in predictions.collect()) == sorted_rows(
        expected
    )
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions.collect()
    )
    assert (
        "Exchange" not in get_physical_plan(predictions)
        and identify_languages(make_df(spark, []), classifier).isEmpty()
    )


def test_predicts_undetermined_without_training_data(spark):
    untrained = fit_language_classifier(make_df(spark, []))
    assert identify_languages(make_df(spark, [(1, "kalo")]), untrained).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    count, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count == pytest.approx(documents.count() / 4, rel=0.2) and accuracy >= 0.98
