"""Score texts with an n-gram model that is smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of
every order. An estimate's reliability depends on how often its context was seen, so the weights are
tied by context frequency bucket. They are fitted by expectation-maximisation (EM) on a held-out 10%
of the training texts (the DELETED split), using counts from the rest (KEPT). Scoring uses all counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from daywatch.llm.arrays import lengths_to_offsets, splitmix64
from daywatch.llm.ngram_counts import (
    CorpusCounts,
    CountedBlock,
    DocumentSplit,
    count_ngrams,
)
from daywatch.llm.tables import sum_arrays
from daywatch.llm.texts import sanitize_text
from daywatch.workspace import materialize

BASELINE_PSEUDO_COUNT = 0.1

_FREQUENCY_BANDS = 64
_HOLDOUT_MODULUS = 10
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class _CorpusTotals:
    """Corpus totals for a set of n-gram counts. `vocabulary_size` excludes the entry for unknown words."""

    texts: int
    tokens: int
    vocabulary_size: int


def _estimate_token_probabilities(
    block: CountedBlock, totals: _CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket, and one row of estimates for the uniform distribution and for each order.

    The bucket encodes the longest observed context and the log2 of its count. Every word is
    followed by a token, so a context's count equals that of the n-gram ending one token earlier.
    """
    num_tokens = block.counts.shape[1]
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    buckets = np.zeros(num_tokens, np.int32)
    estimates = np.empty((len(block.counts) + 1, num_tokens))
    estimates[0], context_counts = 1 / (totals.vocabulary_size + 1), np.full(
        num_tokens, totals.tokens
    )
    for n, counts in enumerate(block.counts, start=1):
        estimates[n] = counts / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            n * _FREQUENCY_BANDS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        context_counts = np.roll(counts, 1)
        context_counts[doc_starts] = totals.texts
    return buckets, estimates


def _normalize_expected_counts(expected_counts: np.ndarray) -> np.ndarray:
    """Normalise each bucket's expected counts into mixture weights.

    One pseudo-count, distributed mostly by the previous frequency band's weights, smooths empty buckets.
    """
    weights = np.zeros_like(expected_counts)
    for bucket, counts in enumerate(expected_counts):
        order, band = divmod(bucket, _FREQUENCY_BANDS)
        uniform = (np.arange(expected_counts.shape[1]) <= order) / (order + 1)
        weights[bucket] = (
            counts + (0.9 * weights[bucket - 1] + 0.1 * uniform if band else uniform)
        ) / (counts.sum() + 1)
    return weights


def _compute_expected_counts(events: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Run the E-step: compute the expected number of held-out tokens per bucket and mixture component."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(weights)
        for row in (row for batch in batches for row in zip(*batch.columns)):
            buckets, event_counts, estimates = (cell.values.to_numpy() for cell in row)
            responsibilities = weights.T[:, buckets] * estimates.reshape(
                -1, len(buckets)
            )
            responsibilities *= event_counts / responsibilities.sum(axis=0)
            expected_counts += np.transpose(
                [
                    np.bincount(buckets, component, len(weights))
                    for component in responsibilities
                ]
            )
        yield pa.record_batch({"shares": [expected_counts.ravel()]})

    return sum_arrays(
        events.mapInArrow(aggregate_partition, "shares array<double>")
    ).reshape(weights.shape)


def fit_mixture_weights(corpus: CorpusCounts, max_iterations: int = 20) -> np.ndarray:
    """Fit one row of weights per bucket by EM: the uniform distribution, then each order with an observed context."""
    totals = _CorpusTotals(
        corpus.texts[DocumentSplit.KEPT],
        corpus.tokens[DocumentSplit.KEPT],
        corpus.vocabulary_size,
    )

    def count_events(block: CountedBlock) -> pa.Table:
        buckets, estimates = _estimate_token_probabilities(block, totals)
        keys = buckets.astype(np.uint64)
        for row in estimates:
            keys = splitmix64(keys + row.view(np.uint64))
        _, first_idx, event_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        columns = (
            buckets[first_idx],
            event_counts.astype(np.int32),
            estimates[:, first_idx].astype(np.float32).ravel(),
        )
        return pa.table(
            [pa.array([column]) for column in columns],
            names=["buckets", "repeats", "estimates"],
        )

    weights = _normalize_expected_counts(
        np.zeros(((corpus.order + 1) * _FREQUENCY_BANDS, corpus.order + 1))
    )
    if not (held_out_tokens := corpus.tokens[DocumentSplit.DELETED]):
        return weights
    events = corpus.map_deleted(
        count_events, "buckets array<int>, repeats array<int>, estimates array<float>"
    )
    events = materialize(events).coalesce(held_out_tokens // (1 << 21) + 1)
    for _ in range(max_iterations):
        expected_counts = _compute_expected_counts(events, weights)
        prev_weights = weights
        weights = _normalize_expected_counts(expected_counts)
        if (
            expected_counts.sum(axis=1) @ np.abs(weights - prev_weights).max(axis=1)
            < _TOLERANCE * held_out_tokens
        ):
            break
    return weights


def count_corpus(
    documents: DataFrame,
    learn_from: Column,
    order: int = 2,
    block_tokens: int = 1 << 20,
    most_fan_out: int = 4096,
) -> CorpusCounts:
    """Count the n-grams of the documents matching `learn_from`; the others are only scored.

    The held-out split is assigned by text hash, so duplicates cannot leak between it and the kept split.
    `block_tokens` and `most_fan_out` control task size and do not affect the counts.
    """
    is_held_out = pmod(xxhash64(sanitize_text()), lit(_HOLDOUT_MODULUS)) == 0
    training_split = when(is_held_out, int(DocumentSplit.DELETED)).otherwise(
        int(DocumentSplit.KEPT)
    )
    split = when(learn_from, training_split).otherwise(int(DocumentSplit.UNSEEN))
    split_documents = documents.select(
        col("doc_id").cast("long"), split.alias("part"), sanitize_text().alias("text")
    )
    return count_ngrams(split_documents, order, block_tokens, most_fan_out)


def score_documents(corpus: CorpusCounts, weights: np.ndarray) -> DataFrame:
    """Return one row (doc_id, n_tokens, n_known, train_tokens, base_score, score) per corpus row.

    `score` is the model's log10 probability of the whole text, and `base_score` that of a unigram
    baseline with additive smoothing. A null or blank text contains only the end token. Duplicate rows
    are each counted and scored, null ids pass through, and other columns are ignored. Without training
    texts every token maps to the unknown word, so both scores are 0. Empty input returns no rows.
    """
    num_texts, num_tokens = (
        sizes[DocumentSplit.KEPT] + sizes[DocumentSplit.DELETED]
        for sizes in (corpus.texts, corpus.tokens)
    )
    totals = _CorpusTotals(num_texts, num_tokens, corpus.vocabulary_size)
    baseline_denominator = num_tokens + BASELINE_PSEUDO_COUNT * (
        corpus.vocabulary_size + 1
    )

    def score_block(block: CountedBlock) -> pa.Table:
        buckets, estimates = _estimate_token_probabilities(block, totals)
        probabilities = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        doc_starts = lengths_to_offsets(block.lengths)[:-1]
        word_counts = block.counts[0]
        columns = {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(word_counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), num_tokens),
            "base_score": np.add.reduceat(
                np.log10((word_counts + BASELINE_PSEUDO_COUNT) / baseline_denominator),
                doc_starts,
            ),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
        return pa.table(columns)

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return corpus.map_all(score_block, schema)
