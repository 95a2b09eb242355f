"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalized by the geometric mean of their distinct n-gram counts. The
Nyström method restricts the regression to a few landmark texts, so training only has to accumulate
one small Gram matrix. Each language has a one-vs-rest output, fitted to 1 for its texts and 0 otherwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from daywatch.llm.arrays import (
    to_list_array,
    iter_chunks,
    to_code_points,
    flatten_lists,
    get_lengths,
    lengths_to_offsets,
    find_run_starts,
)
from daywatch.llm.tables import sum_arrays
from daywatch.llm.texts import apply_chunked_udf, sanitize_text
from daywatch.workspace import materialize

UNDETERMINED = "und"

_NGRAM_HASH_BITS = 44
_CHUNK_BYTES = 1 << 17
_TILE_CELLS = 1 << 22


def _extract_ngram_sets(
    texts: pa.Array, max_gram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct lowercase n-gram hashes in one flat array, and the count per text."""
    characters, lengths = to_code_points(pc.utf8_lower(texts))
    symbols = characters + np.uint64(1)
    ends = lengths_to_offsets(lengths)[1:]
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(
        _NGRAM_HASH_BITS
    )
    key_prefixes = np.repeat(text_prefixes[:-1], lengths)
    hashes = np.zeros(len(symbols), np.uint64)
    keys = np.empty((max_gram_length, len(symbols)), np.uint64)
    for shift, row in enumerate(keys):
        hashes[: max(len(symbols) - shift, 0)] ^= symbols[shift:]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        np.bitwise_or(key_prefixes, hashes >> np.uint64(64 - _NGRAM_HASH_BITS), out=row)
        # Longer n-grams starting here would cross the text boundary, so mark them to sort last and be dropped.
        key_prefixes[(ends - shift - 1)[lengths > shift]] = text_prefixes[-1]
    keys = keys.ravel()
    keys.sort()
    keys = keys[find_run_starts(keys)]
    offsets = np.searchsorted(keys, text_prefixes)
    return (keys[: offsets[-1]] & np.uint64((1 << _NGRAM_HASH_BITS) - 1)).view(
        np.int64
    ), np.diff(offsets)


class Landmarks:
    """The n-gram sets of the landmark texts, stored as a bit matrix of n-grams by landmarks."""

    def __init__(self, grams: np.ndarray, sizes: np.ndarray, max_gram_length: int):
        gram_idx, vocabulary = pd.factorize(grams)
        landmark_idx = np.repeat(np.arange(len(sizes)), sizes)
        self._longest_gram = max_gram_length
        self._vocabulary = pd.Index(vocabulary)
        self._scale = 1 / np.sqrt(sizes)
        self._bits = np.zeros((len(vocabulary), -(-len(sizes) // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (gram_idx, landmark_idx // 8),
            (128 >> landmark_idx % 8).astype(np.uint8),
        )

    def __len__(self) -> int:
        return len(self._scale)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return self.multiply(texts, self._holders, len(self)) * self._scale

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return sum(tile.T @ tile for tile in self._holder_tiles()) * np.outer(
            self._scale, self._scale
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute per-n-gram weights that give `kernel(texts) @ coefficients` in one much narrower matrix product.

        The weights are quantized to multiples of a power of two, coarse enough that any sum of them is exact.
        A text's outputs therefore do not depend on summation order or on the other texts in its batch.
        """
        scaled = (self._scale[:, None] * coefficients).astype(np.float32)
        weights = np.concatenate(
            [tile @ scaled for tile in self._holder_tiles()], dtype=np.float64
        )
        step = 2 * np.spacing(np.abs(weights).sum(axis=0).max())
        return np.rint(weights / step) * step

    def multiply(
        self, texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with one row per vocabulary n-gram."""
        grams, sizes = _extract_ngram_sets(texts, self._longest_gram)
        gram_idx = self._vocabulary.get_indexer(grams)
        text_idx = np.repeat(np.arange(len(texts)), sizes)[gram_idx >= 0]
        gram_idx = gram_idx[gram_idx >= 0]
        is_present = np.zeros(len(self._vocabulary), bool)
        is_present[gram_idx] = True
        present_idx = np.flatnonzero(is_present)
        column_idx = (np.cumsum(is_present) - 1)[gram_idx]

        product = np.zeros((len(texts), width))
        tile_size = max(1, _TILE_CELLS // max(len(texts), width))
        for start in range(0, len(present_idx), tile_size):
            columns = present_idx[start : start + tile_size]
            in_tile = (column_idx >= start) & (column_idx < start + tile_size)
            rows = get_rows(columns)
            presence = np.zeros((len(texts), len(columns)), rows.dtype)
            presence[text_idx[in_tile], column_idx[in_tile] - start] = 1
            product += presence @ rows
        return product / np.sqrt(np.maximum(sizes, 1))[:, None]

    def _holders(self, grams: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[grams], axis=1, count=len(self)).astype(
            np.float32
        )

    def _holder_tiles(self) -> Iterator[np.ndarray]:
        tile_size = _TILE_CELLS // len(self)
        return (
            self._holders(slice(start, start + tile_size))
            for start in range(0, len(self._bits), tile_size)
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier. `weights` has one row per landmark n-gram and one column per entry in `languages`."""

    languages: list[str]
    landmarks: Landmarks
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct (lang_pred, score) with the top-scoring language and its score clipped to [0, 1].

        Ties go to the language that sorts first. The result is `und` with score 0 if the text is null
        or has no letters, or if the classifier has no languages.
        """
        return apply_chunked_udf(
            self._predict,
            sanitize_text(text),
            "lang_pred string, score double",
            _CHUNK_BYTES,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            outputs = self.landmarks.multiply(
                texts.filter(has_letters), self.weights.__getitem__, len(self.languages)
            )
            label_idx[has_letters], scores[has_letters] = outputs.argmax(
                axis=1
            ), outputs.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _sample_per_language(
    documents: DataFrame, max_per_language: int, max_languages: int
) -> DataFrame:
    """Sample up to `max_per_language` texts per language, with `place` as the row number in hash order."""
    labelled = documents.select(
        "lang", "text", xxhash64("doc_id", "text").alias("draw")
    ).dropna(subset="lang")
    counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages, and each needs a landmark"
        )

    # Downsample first, so the shuffle is only slightly larger than the final sample.
    fractions = [
        lit(value)
        for lang, count in counts
        for value in (lang, (1.1 * max_per_language + 100) / count)
    ]
    fraction = create_map(*fractions).cast("map<string, double>")[col("lang")]
    downsampled = labelled.where(pmod("draw", lit(1 << 40)) / (1 << 40) < fraction)
    candidates = downsampled.where(col("text").rlike(r"\p{L}")).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = candidates.select(
        "lang", sanitize_text().alias("text"), row_number.alias("place")
    )
    return ranked.where(col("place") <= max_per_language).repartition("place")


def _choose_landmarks(
    sample: DataFrame, count: int, max_grams: int, max_gram_length: int
) -> Landmarks:
    def extract_gram_lists(texts: pa.Array) -> pa.Array:
        return pc.list_slice(
            to_list_array(*_extract_ngram_sets(texts, max_gram_length)), 0, max_grams
        )

    grams = apply_chunked_udf(
        extract_gram_lists, col("text"), "array<long>", _CHUNK_BYTES
    )
    landmark_texts = sample.orderBy("place", "lang").limit(count)
    gram_lists = (
        materialize(landmark_texts).select(grams.alias("grams")).toArrow()["grams"]
    )
    return Landmarks(
        flatten_lists(gram_lists), get_lengths(gram_lists), max_gram_length
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute `K'[K Y]`, where `K` is the sample-by-landmark kernel and `Y` holds the one-vs-rest targets."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.concatenate(
                [
                    landmarks.kernel(texts)
                    for texts in iter_chunks(batch["text"], _CHUNK_BYTES)
                ]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack((kernel, targets))
        yield pa.record_batch({"total": [total.ravel()]})

    # Each task returns a full matrix, so coalesce to at most one partition per core.
    coalesced = sample.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    return sum_arrays(
        coalesced.mapInArrow(aggregate_partition, "total array<double>")
    ).reshape(shape)


def fit_language_classifier(
    documents: DataFrame,
    examples_per_language: int = 4000,
    landmark_count: int = 512,
    grams_per_landmark: int = 4096,
    max_gram_length: int = 4,
    ridge: float = 0.1,
) -> LanguageClassifier:
    """Fit a classifier on the labelled rows of `documents` (doc_id, text, lang) whose text contains a letter.

    The regression uses the full texts of at most `examples_per_language` deduplicated rows per language,
    sampled by a hash of id and text. The `landmark_count` landmarks are selected round-robin across
    languages. Each landmark keeps the `grams_per_landmark` n-grams with the lowest hashes, which
    bounds the size of the model sent to every task.
    """
    sample = materialize(
        _sample_per_language(documents, examples_per_language, landmark_count)
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    landmarks = _choose_landmarks(
        sample, landmark_count, grams_per_landmark, max_gram_length
    )
    if not languages:
        return LanguageClassifier([], landmarks, np.zeros((0, 0)))

    gram_matrix, moments = np.hsplit(
        _compute_normal_equations(sample, landmarks, languages), [len(landmarks)]
    )
    # Duplicate landmarks make the system singular, so add a small jitter to the diagonal.
    penalty = ridge * landmarks.own_kernel() + 1e-7 * np.eye(len(landmarks))
    return LanguageClassifier(
        languages,
        landmarks,
        landmarks.gram_weights(np.linalg.solve(gram_matrix + penalty, moments)),
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return one row (doc_id, lang_pred, score) per input row, including duplicates. Empty input gives no rows.

    Predictions depend only on `text`, which can be any length; null or empty text gives `und` with score 0.
    Ties go to the language that sorts first, and identical texts get identical scores. Null ids pass through,
    and other columns are ignored.
    """
    return documents.select("doc_id", classifier.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )
