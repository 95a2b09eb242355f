"""Compute, for every token in a corpus, how often its n-grams occur in the training texts.

Counts are unpruned and stay on the executors. Documents are stored once, as blocks of word ids.
Each block pre-aggregates its n-grams and sends count requests to the buckets that own their hashes, so
even the most frequent word is one entry per block. A bucket sums over all blocks and responds in
request order, so responses need no n-gram keys. Integers are packed to a few bytes per token.

With very many buckets, a block's request to each would be tiny. Requests are then routed through
relays, each of which merges the requests of many blocks for one hash range and forwards the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from daywatch.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from daywatch.llm.tables import map_cogroups
from daywatch.llm.texts import iter_utf8, hash_words
from daywatch.workspace import materialize

_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_BLOCK_SCHEMA = "part long, size long, doc_ids array<long>, lengths array<long>, words binary, ranks binary, tokens binary"
_REQUEST_SCHEMA = (
    "asker long, n long, bucket long, grams binary, kept binary, deleted binary"
)
_RESPONSE_SCHEMA = (
    "asker long, n long, bucket long, training binary, kept binary, distinct_grams long"
)


class DocumentSplit(IntEnum):
    """A document's split. KEPT and DELETED (held out for deleted interpolation) are both training data."""

    KEPT = 0
    DELETED = 1
    UNSEEN = 2


def _pack(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane, dropping the high-order planes that are all zero."""
    width = max(1, -(-int(numbers.max()).bit_length() // 8))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : len(planes)] = planes.T
    return numbers.view("<u8").ravel()


def _pack_deltas(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=np.uint64(0)))


def _encode_block(
    split: int, documents: list[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    """Encode documents as one block, storing tokens as frequency ranks to keep the values small."""
    doc_ids, hashes = zip(*documents)
    words, word_idx, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-counts, kind="stable")
    columns = {
        "part": [split],
        "size": [len(word_idx)],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": [list(map(len, hashes))],
        "words": [_pack_deltas(words)],
        "ranks": [_pack(np.diff(frequency_order, prepend=0) % len(words))],
        "tokens": [_pack(np.argsort(frequency_order)[word_idx])],
    }
    return pa.record_batch(columns)


def _build_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        buffer_sizes = defaultdict(int)
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["part"].to_pylist(),
                iter_utf8(batch["text"]),
            )
            for doc_id, split, text in rows:
                tokens = np.append(hash_words(text.lower()), _END)
                buffers[split].append((doc_id, tokens))
                buffer_sizes[split] += len(tokens)
                if buffer_sizes[split] >= block_tokens:
                    del buffer_sizes[split]
                    yield _encode_block(split, buffers.pop(split))
        yield from (
            _encode_block(split, remaining) for split, remaining in buffers.items()
        )

    # Block ids are non-deterministic, so materialize them before anything references them.
    return materialize(
        documents.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
            "asker", monotonically_increasing_id()
        )
    )


def _iter_distinct_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, yield the sorted distinct n-gram hashes and the index of the one ending at each token."""
    word_deltas, rank_deltas, ranks = (
        _unpack(block[name][0].as_py()) for name in ("words", "ranks", "tokens")
    )
    words = np.cumsum(word_deltas)
    doc_starts = lengths_to_offsets(flatten_lists(block["lengths"]))[:-1]
    word_idx = (np.cumsum(rank_deltas.view(np.int64)) % len(words))[ranks]
    yield words, word_idx
    ngrams = tokens = words[word_idx]
    for _ in range(order - 1):
        contexts = np.roll(ngrams, 1)
        contexts[doc_starts] = _START
        ngrams = splitmix64(contexts) + tokens
        yield np.unique(ngrams, return_inverse=True)


def _build_count_requests(
    requester_id: int,
    n: int,
    ngrams: np.ndarray,
    counts: dict[int, np.ndarray],
    num_buckets: int,
) -> pa.Table:
    """Partition sorted n-grams and the requester's per-split counts into equal-width hash ranges."""
    bucket_ids = (
        (ngrams >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)
    starts = find_run_starts(bucket_ids)

    def pack_counts(split: DocumentSplit) -> pa.Array:
        chunks = (
            map(_pack, np.split(counts[split], starts[1:]))
            if split in counts
            else [None] * len(starts)
        )
        return pa.array(chunks, pa.binary())

    columns = {
        "asker": np.full(len(starts), requester_id),
        "n": np.full(len(starts), n),
        "bucket": bucket_ids[starts],
        "grams": list(map(_pack_deltas, np.split(ngrams, starts[1:]))),
        "kept": pack_counts(DocumentSplit.KEPT),
        "deleted": pack_counts(DocumentSplit.DELETED),
    }
    return pa.table(columns)


def _questions(blocks: DataFrame, order: int, num_buckets: int) -> DataFrame:
    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            requester_id = block["asker"][0].as_py()
            split = block["part"][0].as_py()
            for n, (ngrams, ngram_idx) in enumerate(
                _iter_distinct_ngrams(block, order), start=1
            ):
                yield from _build_count_requests(
                    requester_id,
                    n,
                    ngrams,
                    {split: np.bincount(ngram_idx)},
                    num_buckets,
                ).to_batches()

    return blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)


class _MergedRequests:
    """Merged count requests for one hash range: its distinct `grams` and their summed `counts` per split."""

    def __init__(self, requests: pa.Table):
        ngrams = [np.cumsum(_unpack(packed.as_py())) for packed in requests["grams"]]
        self.grams, ngram_idx = np.unique(np.concatenate(ngrams), return_inverse=True)
        self._questions = requests
        self._asked = np.split(ngram_idx, np.cumsum(list(map(len, ngrams)))[:-1])
        self.counts = {
            split: np.zeros(len(self.grams), np.uint64)
            for split in (DocumentSplit.KEPT, DocumentSplit.DELETED)
        }
        for split, totals in self.counts.items():
            for indices, packed in zip(self._asked, requests[split.name.lower()]):
                if packed.is_valid:
                    totals[indices] += _unpack(packed.as_py())

    def answer(
        self, training_counts: np.ndarray, kept_counts: np.ndarray, num_distinct: int
    ) -> pa.Table:
        """Return each request's training counts, plus the KEPT-only counts for requests that cover DELETED texts."""
        needs_kept = self._questions["deleted"].is_valid().to_pylist()
        packed_kept = [
            _pack(kept_counts[indices]) if needed else None
            for indices, needed in zip(self._asked, needs_kept)
        ]
        columns = {name: self._questions[name] for name in ("asker", "n", "bucket")} | {
            "training": [_pack(training_counts[indices]) for indices in self._asked],
            "kept": pa.array(packed_kept, pa.binary()),
            "distinct_grams": np.pad([num_distinct], (0, len(self._asked) - 1)),
        }
        return pa.table(columns)


def _unpack_response_counts(responses: pa.Table, count_column: str) -> np.ndarray:
    """Unpack the counts from one requester's responses, in the order of its n-grams."""
    sorted_counts = responses.sort_by([("n", "ascending"), ("bucket", "ascending")])[
        count_column
    ]
    return np.concatenate([_unpack(packed.as_py()) for packed in sorted_counts]).view(
        np.int64
    )


def _resolve_count_requests(
    requests: DataFrame, num_ranges: int, num_buckets: int, fan_out: int
) -> DataFrame:
    """Resolve requests partitioned into `num_ranges` hash ranges, subdividing via relays to reach `num_buckets`."""

    def resolve_bucket(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        training_counts = (
            merged.counts[DocumentSplit.KEPT] + merged.counts[DocumentSplit.DELETED]
        )
        return merged.answer(
            training_counts,
            merged.counts[DocumentSplit.KEPT],
            np.count_nonzero(training_counts),
        )

    def relay_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        return _build_count_requests(
            group["relay"][0].as_py(),
            group["n"][0].as_py(),
            merged.grams,
            merged.counts,
            num_ranges * fan_out,
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        num_distinct = responses["distinct_grams"].to_numpy().sum()
        return _MergedRequests(group).answer(
            _unpack_response_counts(responses, "training"),
            _unpack_response_counts(responses, "kept"),
            num_distinct,
        )

    if num_ranges >= num_buckets:
        return requests.groupBy("n", "bucket").applyInArrow(
            resolve_bucket, _RESPONSE_SCHEMA
        )
    relays_per_range = math.ceil(num_buckets / num_ranges)
    relay_id = (col("n") * num_ranges + col("bucket")) * relays_per_range + pmod(
        xxhash64("asker"), lit(relays_per_range)
    )
    routed_requests = requests.withColumn("relay", relay_id)
    responses = _resolve_count_requests(
        routed_requests.groupBy("relay").applyInArrow(relay_requests, _REQUEST_SCHEMA),
        num_ranges * fan_out,
        num_buckets,
        fan_out,
    )
    return map_cogroups(
        routed_requests,
        responses.withColumnRenamed("asker", "relay"),
        ["relay"],
        relay_responses,
        _RESPONSE_SCHEMA,
    )


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents and their lengths in tokens. `counts[n - 1]` counts the n-gram ending at each token."""

    doc_ids: pa.Array
    lengths: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CorpusCounts:
    """N-gram counts for a corpus, with per-split totals of `texts` and `tokens`, and the training vocabulary size."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    texts: dict[DocumentSplit, int]
    tokens: dict[DocumentSplit, int]
    vocabulary_size: int

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block, using counts from all training texts."""
        return self._map(self.blocks, "training", func, schema)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to the held-out (DELETED) blocks, using counts from the KEPT split."""
        return self._map(
            self.blocks.filter(col("part") == int(DocumentSplit.DELETED)),
            "kept",
            func,
            schema,
        )

    def _map(
        self,
        blocks: DataFrame,
        count_column: str,
        func: Callable[[CountedBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        order = self.order

        def apply_with_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
            remaining = _unpack_response_counts(responses, count_column)
            counts = []
            for ngrams, ngram_idx in _iter_distinct_ngrams(block, order):
                counts.append(remaining[ngram_idx])
                remaining = remaining[len(ngrams) :]
            return func(
                CountedBlock(
                    block["doc_ids"][0].values,
                    flatten_lists(block["lengths"]),
                    np.stack(counts),
                )
            )

        responses = self.answers.select("asker", "n", "bucket", count_column).dropna(
            subset=count_column
        )
        return map_cogroups(blocks, responses, ["asker"], apply_with_counts, schema)


def count_ngrams(
    documents: DataFrame, order: int, block_tokens: int, max_fan_out: int
) -> CorpusCounts:
    """Count the n-grams, up to `order`, of `documents` (doc_id long, part, text; no null texts).

    Tokens are ASCII-lowercased words, plus one end token per text. N-grams are identified by a 64-bit
    hash. A task holds about `block_tokens` tokens or n-grams at a time, or one document if that is longer, and
    partitions them into at most `max_fan_out` rows.
    """
    blocks = _build_blocks(documents, block_tokens)
    text_counts = dict.fromkeys(DocumentSplit, 0)
    token_counts = dict.fromkeys(DocumentSplit, 0)
    for split, num_texts, num_tokens in (
        blocks.groupBy("part").agg(F.sum(size("lengths")), F.sum("size")).collect()
    ):
        text_counts[split], token_counts[split] = num_texts, num_tokens

    num_buckets = sum(token_counts.values()) // (2 * block_tokens) + 1
    num_hops = max(1, math.ceil(math.log(num_buckets, max_fan_out)))
    fan_out = math.ceil(num_buckets ** (1 / num_hops))
    responses = materialize(
        _resolve_count_requests(
            _questions(blocks, order, fan_out), fan_out, num_buckets, fan_out
        )
    )
    vocabulary_size = (
        responses.filter("n = 1").select(F.sum("distinct_grams")).first()[0] or 0
    )
    return CorpusCounts(
        blocks, responses, order, text_counts, token_counts, vocabulary_size
    )
