"""Find candidate duplicate passages across documents and group them into buckets (`home`) for comparison.

Every window of words has an anchor: the minimum hash of the shorter shingles within it (Schleimer
et al., "Winnowing", 2003). Equal windows have equal anchors, and adjacent windows usually share
one, so only about one row per sixteen words is shuffled. A window whose anchor occurs in no other
document cannot be a duplicate. For the rest, the anchor's first occurrence determines the bucket.

A hot anchor would cause unbounded skew in its bucket, so its windows are re-anchored in a second pass.
Most of them occur in the bucket's first passage (`leader`) and share a single anchor. The others use the
hash of the full window. In both cases only the first occurrence is needed for comparison.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from daywatch.llm.arrays import find_run_starts, splitmix64
from daywatch.llm.tables import split_by_ids
from daywatch.llm.texts import iter_utf8, hash_words
from daywatch.workspace import materialize

# A segment is keyed by document id, a hash that distinguishes rows with the same id, and its starting word offset.
SEGMENT_KEYS = ["doc_id", "version", "start"]
_SEGMENT_KEY_SCHEMA = "doc_id long, version int, start long"

# A bucket covers this many windows of its first document, so a long document is spread over many buckets.
_MAX_PASSAGE_WINDOWS = 1024


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    return splitmix64(
        _rolling_reduce(hash_words(text), shingle_size, _combine_hashes)
    ).view(np.int64)


def _minimizer_anchors(pieces: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    shingle_size = max(1, window * 2 // 5)
    return (
        _rolling_reduce(
            _shingle_hashes(text, shingle_size), window - shingle_size + 1, np.minimum
        )
        for text in iter_utf8(pieces["text"])
    )


def _exact_anchors(pieces: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    get_sorted_hashes = lru_cache(maxsize=256)(
        lambda leader: np.sort(_shingle_hashes(leader, window))
    )
    for text, leader, bucket in zip(
        iter_utf8(pieces["text"]),
        iter_utf8(pieces["leader"]),
        pieces["home"].to_pylist(),
    ):
        hashes = _shingle_hashes(text, window)
        leader_hashes = get_sorted_hashes(leader)
        yield np.where(
            leader_hashes.take(np.searchsorted(leader_hashes, hashes), mode="clip")
            == hashes,
            bucket,
            hashes,
        )


def _compute_anchor_ranges(
    pieces: DataFrame, anchor_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
) -> DataFrame:
    """Return one row per run of consecutive windows, `first` to `last`, that share an anchor."""

    def compute_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for row_idx, anchors in enumerate(anchor_fn(batch)):
                if len(anchors):
                    first = find_run_starts(
                        anchors, np.arange(len(anchors)) // _MAX_PASSAGE_WINDOWS
                    )
                    last = np.append(first[1:], len(anchors)) - 1
                    runs.append(
                        (np.full(len(first), row_idx), anchors[first], first, last)
                    )
            if runs:
                row_indices, *values = map(np.concatenate, zip(*runs))
                names = [*SEGMENT_KEYS, "anchor", "first", "last"]
                yield pa.record_batch(
                    [*batch.select(SEGMENT_KEYS).take(row_indices).columns, *values],
                    names=names,
                )

    return pieces.mapInArrow(
        compute_ranges, f"{_SEGMENT_KEY_SCHEMA}, anchor long, first long, last long"
    )


def _extract_passages(segments_df: DataFrame, window: int) -> DataFrame:
    """Merge adjacent ranges (`marks`) in the same bucket into passages of at most `_MAX_PASSAGE_WINDOWS` windows."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for row_idx, text in enumerate(iter_utf8(batch["text"])):
                words, range_fields = (
                    text.split(),
                    batch["marks"][row_idx].values.flatten(),
                )
                first, last, buckets, *flags = (
                    field.to_numpy(zero_copy_only=False) for field in range_fields
                )
                run_starts = find_run_starts(
                    buckets,
                    flags[0],
                    first // _MAX_PASSAGE_WINDOWS,
                    np.cumsum(first != np.roll(last, 1) + 1),
                )
                starts, ends = (
                    first[run_starts],
                    np.maximum.reduceat(last, run_starts) + window,
                )
                texts += [
                    b" ".join(words[start:end]) for start, end in zip(starts, ends)
                ]
                flags = [np.logical_or.reduceat(flag, run_starts) for flag in flags]
                runs.append(
                    (
                        np.full(len(run_starts), row_idx),
                        starts + batch["start"][row_idx].as_py(),
                        buckets[run_starts],
                        *flags,
                    )
                )
            row_indices, *values = map(np.concatenate, zip(*runs))
            columns = [
                *batch.select(["doc_id", "version"]).take(row_indices).columns,
                *values,
                pa.array(texts, pa.string()),
            ]
            yield pa.record_batch(
                columns,
                names=[
                    *SEGMENT_KEYS,
                    "home",
                    "crowded",
                    "is_source",
                    "is_suspect",
                    "text",
                ],
            )

    flags_schema = "crowded boolean, is_source boolean, is_suspect boolean"
    return segments_df.mapInArrow(
        slice_passages, f"{_SEGMENT_KEY_SCHEMA}, home long, {flags_schema}, text string"
    )


def _find_shared_passages(
    pieces: DataFrame, ranges_df: DataFrame, window: int, max_anchor_count: int | None
) -> DataFrame:
    """Return passages whose anchors occur in multiple documents. Pass `max_anchor_count=None` for exact anchors."""
    ranges_df = materialize(ranges_df)
    anchor_stats_df = ranges_df.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"),
        min_by((col("start") + col("first")) / _MAX_PASSAGE_WINDOWS, "doc_id")
        .cast("int")
        .alias("stretch"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("count"),
    )
    shared_df = ranges_df.join(
        materialize(anchor_stats_df.filter("first_id < last_id")), "anchor"
    )

    doc_id = col("doc_id")
    is_exact = max_anchor_count is None
    range_struct = struct(
        "first",
        "last",
        xxhash64("first_id", "stretch").alias("home"),
        (lit(False) if is_exact else col("count") > max_anchor_count).alias("crowded"),
        (doc_id == col("first_id") if is_exact else doc_id < col("last_id")).alias(
            "is_source"
        ),
        (doc_id > col("first_id")).alias("is_suspect"),
    )
    segment_ranges_df = materialize(
        shared_df.groupBy(*SEGMENT_KEYS).agg(
            sort_array(collect_set(range_struct)).alias("marks")
        )
    )
    candidates_df, _ = split_by_ids(pieces, segment_ranges_df)
    return materialize(
        _extract_passages(candidates_df.join(segment_ranges_df, SEGMENT_KEYS), window)
    )


def find_candidate_passages(
    pieces: DataFrame, window: int, max_anchor_count: int = 64
) -> DataFrame:
    """Find candidate duplicate passages in the text segments `pieces` (doc_id, version, start, text).

    Returns (doc_id, version, start, text, home, is_source, is_suspect). For every window that also occurs
    under a smaller doc_id, some bucket (`home`) has an `is_suspect` passage containing the window and an
    `is_source` passage containing an earlier occurrence. An anchor occurring more than `max_anchor_count`
    times is treated as hot, so a bucket's sources are at most that many variants of one block of text.
    """
    candidates_df = _find_shared_passages(
        pieces,
        _compute_anchor_ranges(pieces, partial(_minimizer_anchors, window=window)),
        window,
        max_anchor_count,
    )
    skewed_df = candidates_df.filter("crowded").select(*SEGMENT_KEYS, "home", "text")
    leader_text = min_by("text", struct("doc_id", -length("text")))
    with_leader_df = skewed_df.join(
        materialize(skewed_df.groupBy("home").agg(leader_text.alias("leader"))), "home"
    )
    refined_df = _find_shared_passages(
        skewed_df,
        _compute_anchor_ranges(with_leader_df, partial(_exact_anchors, window=window)),
        window,
        None,
    )
    return candidates_df.filter("NOT crowded").union(refined_df).drop("crowded")
