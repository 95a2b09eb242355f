"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Potential source passages are partitioned into shards of a fixed target size, and a suffix automaton is
built for each shard. Candidate passages are streamed through their shard's automaton, whose matching
statistics give the exact maximal repeated spans. Automata for the hottest shards are broadcast, so a
passage shared by many documents is matched without a shuffle. The total size of the automata grows
with the corpus, so the remaining shards are cogrouped with their candidates instead.
"""

import pickle
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daywatch.llm.anchors import SEGMENT_KEYS, find_candidate_passages
from daywatch.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from daywatch.llm.tables import (
    get_qualified_columns,
    broadcast_if_small,
    map_cogroups,
    split_by_ids,
)
from daywatch.llm.texts import WORD_PATTERN, iter_utf8, sanitize_text, word_count
from daywatch.workspace import materialize

_SPAN_SCHEMA = "doc_id long, version int, start long, end long"
_MAX_BROADCAST_AUTOMATON_BYTES = 4 << 20
# Limit on candidate text per task, as a multiple of the shard size. Hotter shards are rebuilt in several tasks.
_TASK_SIZE_IN_SHARDS = 16


def _build_source_automaton(sources: pa.Table) -> SuffixAutomaton:
    return build_automaton(
        zip(sources["doc_id"].to_pylist(), iter_utf8(sources["text"]))
    )


def _find_maximal_spans(
    candidates: pa.Table,
    get_automaton: Callable[[int], SuffixAutomaton],
    least_words: int,
) -> pa.Table:
    """Return matches of at least `least_words` words that cannot be extended by the next word."""
    spans = [np.zeros((3, 0), np.int64)]
    metadata = (candidates[name].to_pylist() for name in ("shard", "doc_id", "start"))
    for row, (text, shard, doc_id, start) in enumerate(
        zip(iter_utf8(candidates["text"]), *metadata)
    ):
        match_lengths = np.fromiter(
            matching_statistics(get_automaton(shard), text.split(), doc_id), np.int64
        )
        last_indices = np.flatnonzero(
            (match_lengths >= least_words) & (np.diff(match_lengths, append=0) <= 0)
        )
        ends = start + last_indices + 1
        spans.append(
            np.stack(
                (np.full(len(ends), row), ends - match_lengths[last_indices], ends)
            )
        )
    rows, starts, ends = np.hstack(spans)
    return pa.table(
        {name: candidates[name].take(rows) for name in SEGMENT_KEYS[:2]}
        | {"start": starts, "end": ends}
    )


def _collect_automata(sources: DataFrame, shards: list[int]) -> dict[int, bytes]:
    """Build and pickle the shards' automata on the executors, and collect those small enough to broadcast."""

    def build(passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": passages["shard"][:1],
                "automaton": [pickle.dumps(tuple(_build_source_automaton(passages)))],
            }
        )

    shard_sources = sources.filter(col("shard").isin(shards)).repartition(
        max(len(shards), 1), "shard"
    )
    automata = shard_sources.groupBy("shard").applyInArrow(
        build, "shard long, automaton binary"
    )
    return dict(
        automata.filter(
            octet_length("automaton") <= _MAX_BROADCAST_AUTOMATON_BYTES
        ).collect()
    )


def _match_by_broadcast(
    candidates: DataFrame, automata: dict[int, bytes], least_words: int
) -> DataFrame:
    broadcast_automata = candidates.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = lru_cache(maxsize=1)(
            lambda shard: SuffixAutomaton(
                *pickle.loads(broadcast_automata.value[shard])
            )
        )
        for batch in batches:
            yield from _find_maximal_spans(
                pa.table(batch), load_automaton, least_words
            ).to_batches()

    return (
        candidates.filter(col("shard").isin(list(automata)))
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, _SPAN_SCHEMA)
    )


def _match_by_shuffle(
    candidates: DataFrame, sources: DataFrame, task_counts: DataFrame, least_words: int
) -> DataFrame:
    """Match candidates in a salted cogroup. `task_counts` (shard, tasks) gives the number of salts per shard."""

    def match_group(group_candidates: pa.Table, group_sources: pa.Table) -> pa.Table:
        automaton = _build_source_automaton(group_sources)
        return _find_maximal_spans(
            group_candidates, lambda shard: automaton, least_words
        )

    salted = candidates.join(task_counts, "shard").withColumn(
        "task", pmod(xxhash64(*SEGMENT_KEYS), "tasks")
    )
    replicated = sources.join(task_counts, "shard").withColumn(
        "task", explode(sequence(lit(0), col("tasks") - 1))
    )
    return map_cogroups(
        salted, replicated, ["shard", "task"], match_group, _SPAN_SCHEMA
    )


def find_repeated_spans(
    documents: DataFrame,
    least_words: int = 50,
    shard_bytes: int = 256 << 10,
    broadcast_shards: int = 16,
) -> DataFrame:
    """Return spans (doc_id, version, start, end) of at least `least_words` words that occur under a smaller `doc_id`.

    The spans cover every such sequence and may overlap. Word offsets are zero-based, `end` is exclusive,
    and `version` is `hash(text)`. At most `broadcast_shards` automata, of at most 4 MB each, are
    broadcast; neither `broadcast_shards` nor `shard_bytes` affects which words are covered.
    """
    segments = documents.dropna(subset="doc_id").select(
        col("doc_id").cast("long"), F.hash("text"), lit(0).cast("long"), sanitize_text()
    )
    passages = find_candidate_passages(
        segments.toDF(*SEGMENT_KEYS, "text"), least_words
    )
    sources = materialize(
        passages.filter("is_source")
        .groupBy("home", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    text_bytes = F.sum(octet_length("text"))
    shard = pmod(
        "home", lit((sources.select(text_bytes).first()[0] or 0) // shard_bytes + 1)
    ).alias("shard")
    sources = sources.select(shard, "doc_id", "text")
    candidates = passages.filter("is_suspect").select(shard, *SEGMENT_KEYS, "text")
    shard_loads = materialize(candidates.groupBy("shard").agg(text_bytes.alias("size")))

    hot_shards = [
        row.shard
        for row in shard_loads.orderBy(desc("size"), "shard")
        .limit(broadcast_shards)
        .collect()
    ]
    automata = _collect_automata(sources, hot_shards)
    task_counts = shard_loads.filter(~col("shard").isin(list(automata))).select(
        "shard", ceil(col("size") / (_TASK_SIZE_IN_SHARDS * shard_bytes)).alias("tasks")
    )
    return _match_by_broadcast(candidates, automata, least_words).union(
        _match_by_shuffle(
            candidates, sources, broadcast_if_small(task_counts), least_words
        )
    )


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    token_pattern = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")

    def remove_words(text: str, spans: list[dict]) -> dict:
        words = token_pattern.findall(text)
        retained_words = []
        cursor = 0
        for span in spans:
            retained_words += words[cursor : span["start"]]
            cursor = max(cursor, span["end"])
        retained_words += words[cursor:]
        return {
            "text": "".join(retained_words).rstrip(" \t\n\v\f\r"),
            "n_removed": len(words) - len(retained_words),
        }

    rows = (
        remove_words(text.as_py(), spans.as_py()) if spans.is_valid else None
        for text, spans in zip(texts, span_lists)
    )
    return pa.array(rows, pa.struct({"text": pa.string(), "n_removed": pa.int64()}))


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, adding `n_words` (before removal) and `n_removed`.

    Whitespace after each retained word is preserved, but edited texts are trimmed at both ends.
    """
    doc_spans = spans.groupBy("doc_id", "version").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    doc_spans = materialize(doc_spans)
    # Pack the other columns into a struct to avoid name collisions.
    rows = documents.select(
        "doc_id",
        "text",
        struct(*get_qualified_columns(documents).values())
        .dropFields("text")
        .alias("row"),
    )
    candidates, unchanged = split_by_ids(rows, doc_spans)

    text_to_edit = when(col("spans").isNotNull(), sanitize_text())
    edited = arrow_udf(_remove_spans_batch, "text string, n_removed long")(
        text_to_edit, "spans"
    )
    joined = candidates.withColumn("version", F.hash("text")).join(
        doc_spans, ["doc_id", "version"], "left"
    )
    combined = joined.select(*rows.columns, edited.alias("edited")).unionByName(
        unchanged, allowMissingColumns=True
    )
    output_cols = {name: col("row")[name] for name in documents.columns} | {
        "text": coalesce("edited.text", "text"),
        "n_words": word_count(),
        "n_removed": coalesce("edited.n_removed", lit(0)),
    }
    return combined.select(
        *(column.alias(name) for name, column in output_cols.items())
    )


def remove_duplicate_substrings(
    documents: DataFrame, least_words: int = 50
) -> DataFrame:
    """Remove every sequence of at least `least_words` words that also occurs under a smaller `doc_id`.

    Matches are computed on the original input, so first occurrences and repeats within one document
    are kept. Rows with the same id are edited independently and never match each other. Null, empty
    and short texts are unchanged, and rows with a null id are excluded from matching. All rows and
    other columns are preserved, except that existing `n_words` and `n_removed` columns are overwritten.
    Texts are searched in full regardless of length. Empty input produces empty output.
    """
    return remove_spans(documents, find_repeated_spans(documents, least_words))
