"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive Hashing without False Negatives", 2016) is a set of bit
masks such that any `radius` bits are all cleared by at least one mask. Two fingerprints within that
Hamming distance therefore share a bucket in at least one hash table, so no pair is missed. Oversized
buckets are not truncated but split recursively on the bits in which their members can still differ.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
)

from daywatch.llm.components import find_component_roots
from daywatch.llm.tables import get_qualified_columns, broadcast_if_small
from daywatch.llm.texts import iter_utf8, apply_chunked_udf, sanitize_text
from daywatch.workspace import materialize

HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8")[0]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text: the bitwise majority of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single
    shingle, and a null or blank text hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_utf8(texts)], pa.int64()
        )

    return apply_chunked_udf(fingerprint_batch, sanitize_text(text), "long")


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of `2 ** (radius + 1) - 1` masks that all include `fixed_mask`.

    Any `radius` free bits are all cleared by at least one mask. The free bits are labelled round-robin
    with the non-zero binary vectors of length `radius + 1`, and each vector's mask keeps the bits whose
    label has an odd dot product with it. For any `radius` labels, some non-zero vector is orthogonal
    to all of them. Masks are signed to match Spark's long type.
    """
    vectors = range(1, 2 << radius)
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not fixed_mask >> bit & 1
    ]
    return [
        fixed_mask
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _find_pairs_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    def build_pairs(fingerprint: Column) -> Column:
        matches = F.filter(
            "members",
            lambda x: (x < fingerprint)
            & (bit_count(fingerprint.bitwiseXOR(x)) <= radius),
        )
        return transform(
            matches, lambda x: struct(fingerprint.alias("one"), x.alias("other"))
        )

    return buckets.select(inline(flatten(transform("members", build_pairs))))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 2, bucket_size: int = 64
) -> DataFrame:
    """Return all pairs (one, other) of distinct `fingerprint` values within Hamming distance `radius`.

    Buckets with more than `bucket_size` fingerprints are split before aggregation. Each split roughly
    halves the free bits, so a few levels suffice for any bucket. The result may contain duplicate pairs.
    """
    if bucket_size < 2 << radius:
        raise ValueError(
            "bucket_size must be at least 2 ** (radius + 1), or a bucket may be impossible to split"
        )
    pending, masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct(), [0]
    pairs = fingerprints.sparkSession.range(0).select(
        col("id").alias("one"), col("id").alias("other")
    )
    while masks:
        child_masks = map_from_arrays(
            lit(masks).cast("array<long>"),
            lit([build_covering_masks(radius, mask) for mask in masks]).cast(
                "array<array<long>>"
            ),
        )
        entries = pending.select(
            "fingerprint", explode(child_masks[col("mask")]).alias("mask")
        )
        entries = entries.distinct().withColumn(
            "kept", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes = broadcast_if_small(
            entries.groupBy("mask", "kept").count().filter("count > 1")
        )
        collisions = materialize(entries.join(sizes, ["mask", "kept"]))
        is_oversized = col("count") > bucket_size

        buckets = (
            collisions.filter(~is_oversized)
            .groupBy("mask", "kept")
            .agg(collect_list("fingerprint").alias("members"))
        )
        pairs = pairs.union(_find_pairs_in_buckets(buckets, radius))
        pending = collisions.filter(is_oversized)
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return pairs


def _with_component_root(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    roots = find_component_roots(find_near_duplicate_pairs(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    joined = fingerprints.join(broadcast_if_small(roots), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group near duplicates, returning one row (doc_id, fingerprint, component_id) per input row.

    `component_id` is the smallest `doc_id` reachable through fingerprints at most `radius` bits apart.
    Exact duplicates share a fingerprint and are collapsed before the search; null and blank texts
    have fingerprint 0 and are matched like any other. Rows with the same id are each grouped by their
    own text, and `component_id` is null only if all ids in the group are null. Texts are never
    truncated, and a tied fingerprint bit is 0. Other columns are ignored. Empty input has no groups.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    members = _with_component_root(fingerprints, radius)
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("rows")
    )
    joined = members.join(
        broadcast_if_small(groups.filter("rows > 1").drop("rows")), "root", "left"
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share a retained id are deduplicated by exact text. Rows with a null id cannot be ranked,
    so they too are only deduplicated by exact text.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius).groupBy(
        "doc_id"
    )
    keep_flags = groups.agg(
        F.max(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    # Flag only dropped or duplicated ids, to avoid grouping the texts of all other documents.
    flagged_ids = broadcast_if_small(
        keep_flags.fillna(True, "stays")
        .filter("NOT stays OR rows > 1")
        .toDF("id", "stays", "rows")
    )
    id_matches = documents["doc_id"].eqNullSafe(flagged_ids["id"])
    unflagged = documents.join(flagged_ids, id_matches, "left_anti")
    if flagged_ids.filter("stays").isEmpty():
        return unflagged
    duplicates = documents.join(flagged_ids, id_matches & flagged_ids["stays"]).select(
        *get_qualified_columns(documents).values()
    )
    return unflagged.union(duplicates.dropDuplicates(["doc_id", "text"]))
