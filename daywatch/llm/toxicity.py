"""Score texts for toxicity after deobfuscating them.

A lexicon of terms (words and stems, also called cues) is learned from labelled texts, each weighted by
how reliably it indicates toxicity. A text's lexicon score aggregates the weights of its words. A logistic
regression maps lexicon score and text length to a probability. It is fitted on leave-one-out scores,
which exclude each example's own label, to avoid target leakage and stay calibrated on unseen texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from daywatch.llm.arrays import (
    iter_chunks,
    flatten_lists,
    get_lengths,
    find_run_starts,
    splitmix64,
)
from daywatch.llm.deobfuscation import (
    SpellingModel,
    fit_spelling_model,
    deobfuscate_batch,
    deobfuscate_text,
)
from daywatch.llm.tables import broadcast_if_small, split_by_ids
from daywatch.llm.texts import (
    CHUNK_BYTES,
    iter_utf8,
    apply_chunked_udf,
    sanitize_text,
    word_count,
    hash_words,
)
from daywatch.operators.ordering import estimate_num_partitions
from daywatch.workspace import materialize

THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6, 7)
_TERMS_PER_WORD = len(_STEM_LENGTHS) + 1
_PARAGRAPH_WORDS, _CHAPTER_WORDS = 100, 2000
# Prior: one term in a thousand is a toxicity marker, and texts containing one are clean at this fraction of the base rate.
_MARKER_ODDS, _CLEAN_REMAINDER = 1e-3, 0.3
_NUM_PREDICTORS = 4
_NEWTON_STEPS, _CONVERGED = 30, 1e-9


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _count_pairs(
    text_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text id, item id) pairs and their counts as three parallel arrays."""
    pairs = np.sort((text_ids.astype(np.int64) << 32) | item_ids)
    starts = find_run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _tokenize_with_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize deobfuscated texts, returning each token's text id and word id, and the terms.

    The terms are the distinct words, followed by their stems of each length (null if a word is too short).
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = get_lengths(tokens.flatten()) > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    stems = (
        pc.utf8_slice_codeunits(words.dictionary, 0, length) for length in _STEM_LENGTHS
    )
    terms = [words.dictionary]
    for stem in stems:
        terms.append(
            pc.if_else(
                pc.equal(stem, words.dictionary),
                None,
                pc.binary_join_element_wise(stem, "-", ""),
            )
        )
    return (
        tokens.value_parent_indices().to_numpy()[is_word],
        words.indices.to_numpy(),
        pa.concat_arrays(terms),
    )


@dataclass(frozen=True)
class Lexicon:
    """Terms (`cues`) and their counts in `toxic` and `clean` training examples. Stems end in a dash.

    Each distinct word matching a term counts once per example, adding `per_toxic` or `per_clean` to the
    log odds that the term is a toxicity marker. Text length is capped at `longest_example` words to
    avoid extrapolating beyond the training data.
    """

    cues: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    per_toxic: float
    per_clean: float
    longest_example: int

    def predictors(
        self, texts: pa.Array, held_out_label: bool | None = None
    ) -> np.ndarray:
        """Return the intercept, log lexicon score and two length features for each deobfuscated text.

        For training examples, pass their label as `held_out_label` to exclude each example's own counts.
        """
        text_ids, word_ids, terms = _tokenize_with_stems(texts)
        word_term_ids = (
            pc.index_in(terms, self.cues)
            .fill_null(-1)
            .to_numpy()
            .reshape(_TERMS_PER_WORD, -1)
            .T
        )
        in_lexicon = (word_term_ids >= 0).any(axis=1)[word_ids]
        pair_text_ids, pair_word_ids, pair_counts = _count_pairs(
            text_ids[in_lexicon], word_ids[in_lexicon]
        )
        pair_indices, term_slots = np.nonzero(word_term_ids[pair_word_ids] >= 0)
        term_ids = word_term_ids[pair_word_ids[pair_indices], term_slots]

        toxic = self.toxic[term_ids]
        clean = self.clean[term_ids]
        if held_out_label is not None:
            _, inverse, own_counts = np.unique(
                (pair_text_ids[pair_indices] << 32) | term_ids,
                return_inverse=True,
                return_counts=True,
            )
            toxic, clean = (
                (toxic - own_counts[inverse], clean)
                if held_out_label
                else (toxic, clean - own_counts[inverse])
            )
        marker_probs = _sigmoid(
            np.log(_MARKER_ODDS) + toxic * self.per_toxic + clean * self.per_clean
        )
        weights = np.zeros(len(pair_word_ids))
        np.maximum.at(weights, pair_indices, marker_probs * toxic / (toxic + clean + 1))

        # Square the weights so that many weak terms in a long text do not add up to a strong signal.
        lexicon_scores = np.bincount(
            pair_text_ids, weights**2 * np.sqrt(pair_counts), len(texts)
        )
        length = np.minimum(
            np.bincount(text_ids, minlength=len(texts)), self.longest_example
        )
        length_features = (
            length / (length + _PARAGRAPH_WORDS),
            np.log1p(length / _CHAPTER_WORDS),
        )
        return np.column_stack(
            (np.ones(len(texts)), np.log1p(lexicon_scores), *length_features)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. `coefficients` are the logistic regression weights for the lexicon's predictors."""

    spelling: SpellingModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic.

        A null or empty text scores like a short text with no lexicon terms.
        """
        return apply_chunked_udf(self._scores, sanitize_text(text), "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        predictors = self.lexicon.predictors(deobfuscate_batch(texts, self.spelling))
        return pa.array(_sigmoid(predictors @ self.coefficients))


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams. Near duplicates almost always share this value."""
    padded = (np.pad(hash_words(text), 2) for text in iter_utf8(texts))
    minhashes = [
        splitmix64(
            splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        ).min()
        for hashes in padded
    ]
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and drop near duplicates within each class."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = broadcast_if_small(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    candidates, _ = split_by_ids(documents.select("doc_id", "text"), valid_labels)
    labelled = candidates.join(doc_labels, "doc_id").withColumn("text", sanitize_text())
    hashed = labelled.withColumn(
        "sketch", apply_chunked_udf(_compute_minhashes, col("text"), "long")
    )
    return (
        hashed.groupBy("sketch", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("sketch")
    )


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.Array]]:
    for batch in batches:
        for label in (True, False):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["toxic"], label)), CHUNK_BYTES
            ):
                yield label, texts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for is_toxic, texts in _iter_labelled_chunks(batches):
        text_ids, word_ids, terms = _tokenize_with_stems(texts)
        encoded_terms = terms.dictionary_encode()
        doc_freqs = np.bincount(_count_pairs(text_ids, word_ids)[1])
        term_doc_freqs = np.tile(doc_freqs, _TERMS_PER_WORD)[
            terms.is_valid().to_numpy(zero_copy_only=False)
        ]
        counts = np.bincount(
            encoded_terms.indices.drop_null().to_numpy(), term_doc_freqs
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "cue": encoded_terms.dictionary,
                "toxic": counts * is_toxic,
                "clean": counts * (not is_toxic),
            }
        )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    toxic_rate, max_words = examples.select(
        (count_if("toxic") + 1) / (count("*") + 2), F.max(word_count())
    ).first()
    per_toxic = float(np.log((1 - _CLEAN_REMAINDER * (1 - toxic_rate)) / toxic_rate))
    per_clean = float(np.log(_CLEAN_REMAINDER))
    log_likelihood_ratio = col("toxic") * per_toxic + col("clean") * per_clean
    top_terms = (
        examples.mapInArrow(_count_terms, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("toxic") >= 2) & (log_likelihood_ratio > 0))
        .orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["cue"].combine_chunks().cast(pa.string())
    return Lexicon(
        terms,
        top_terms["toxic"].to_numpy(),
        top_terms["clean"].to_numpy(),
        per_toxic,
        per_clean,
        max_words or 0,
    )


def _compute_gradient_and_hessian(
    features: DataFrame, coefficients: np.ndarray, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of the log likelihood. Each task returns one row of partial sums."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + _NUM_PREDICTORS, _NUM_PREDICTORS))
        for batch in batches:
            predictors = (
                flatten_lists(batch["predictors"]).reshape(-1, _NUM_PREDICTORS)
                * feature_mask
            )
            probs = _sigmoid(predictors @ coefficients)
            counts = batch["texts"].to_numpy()
            sums[0] += predictors.T @ (batch["toxic"].to_numpy() - counts * probs)
            sums[1:] += (predictors.T * counts * probs * (1 - probs)) @ predictors
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums = [
        row.sums
        for row in features.mapInArrow(sum_partition, "sums array<double>").collect()
    ]
    total = np.reshape(partial_sums, (-1, 1 + _NUM_PREDICTORS, _NUM_PREDICTORS)).sum(
        axis=0
    )
    return total[0], total[1:]


def _fit_logistic_regression(
    features: DataFrame, feature_mask: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with Newton's method.

    A weak prior keeps the coefficients finite, and keeps scores low when there are no examples.
    """
    prior = np.array([-3.0, 0.0, 0.0, 0.0])
    precision = 0.02
    coefficients = np.zeros_like(prior)
    for _ in range(_NEWTON_STEPS):
        gradient, hessian = _compute_gradient_and_hessian(
            features, coefficients, feature_mask
        )
        step = np.linalg.solve(
            hessian + precision * np.eye(_NUM_PREDICTORS),
            gradient - precision * (coefficients - prior),
        )
        coefficients = coefficients + step
        if np.abs(step).max() < _CONVERGED:
            break
    return coefficients


def _fit_lexicon_coefficients(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit the regression coefficients on leave-one-out predictors.

    The training data stays on the executors, in a fixed order so that floating-point sums are reproducible.
    """

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, texts in _iter_labelled_chunks(batches):
            predictors = lexicon.predictors(texts, is_toxic)
            yield pa.record_batch(
                {"toxic": np.full(len(texts), is_toxic), "predictors": list(predictors)}
            )

    features = materialize(
        examples.mapInArrow(leave_one_out, "toxic boolean, predictors array<double>")
        .groupBy("predictors")
        .agg(count("*").alias("texts"), count_if("toxic").alias("toxic"))
        .repartition(
            estimate_num_partitions(examples.sparkSession, examples.count()),
            xxhash64("predictors"),
        )
        .sortWithinPartitions("predictors")
    )
    feature_mask = np.ones(_NUM_PREDICTORS, bool)
    # Length may offset an incidental match but must never raise the score, so drop length features with positive coefficients.
    while (
        positive_indices := np.flatnonzero(
            (coefficients := _fit_logistic_regression(features, feature_mask))[2:] > 0
        )
    ).size:
        feature_mask[2 + positive_indices] = False
    return coefficients


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, max_terms: int = 20_000
) -> ToxicityModel:
    """Fit the spelling model, lexicon and regression on `documents` (doc_id, text) and `labels` (doc_id, toxic 0/1).

    The model is fitted on all labelled documents and keeps the top `max_terms` terms. Null ids and
    null labels are ignored, a document is toxic if any of its labels is, and duplicate texts count
    once. Without toxic examples, the lexicon is empty and every text scores low.
    """
    examples = materialize(_build_training_examples(documents, labels))
    spelling = fit_spelling_model(examples)
    deobfuscated = materialize(
        examples.withColumn("text", deobfuscate_text("text", spelling))
    )
    lexicon = _fit_lexicon(deobfuscated, max_terms)
    return ToxicityModel(
        spelling, lexicon, _fit_lexicon_coefficients(deobfuscated, lexicon)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row (doc_id, score, predicted) per input row, including duplicates.

    Texts are never truncated, and null texts are treated as empty. A score of exactly 0.5 predicts 1.
    Null ids pass through, other columns are ignored, and empty input produces empty output.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold` (see `score_toxicity`), unchanged and without a shuffle."""
    return documents.filter(model.score("text") < threshold)
