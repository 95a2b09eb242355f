import random
from itertools import combinations

import pytest
import xxhash

from daywatch.llm.components import find_component_roots
from daywatch.llm.queries import simhash_components
from daywatch.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.made_up import (
    LARGE_INPUT_SETTINGS,
    EDGE_CASE_TEXTS,
    sorted_rows,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        hamming_distance(mask, 0) >= 30 for mask in masks
    )
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    bits = [-(1 << 63), *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = {
        centre ^ sum(rng.sample(bits, rng.randrange(5))) for _ in range(300)
    }
    pairs = find_near_duplicate_pairs(
        make_df(spark, zip([*fingerprints, centre]), "fingerprint long"),
        radius=2,
        bucket_size=8,
    )
    assert set(pairs.collect()) == {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= 2
    }


def test_connected_components_of_chains_and_star_across_partitions(spark):
    nodes = random.Random(2).sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:100]),
        (nodes[110], nodes[111]),
    ]
    actual = find_component_roots(
        make_df(spark, [*edges, *edges[:5], (7, 7)], "one long, other long"),
        links_per_task=25,
    )
    assert dict(actual.collect()) == {
        node: root
        for node, root in reference_component_roots(nodes, edges).items()
        if node != root
    }


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    long_text = random_text(random.Random(3), 30_000)
    unique_rows = [
        *enumerate(EDGE_CASE_TEXTS[2:]),
        (20, long_text),
        (None, "without an id"),
    ]
    duplicates = [
        (10, None),
        (11, ""),
        (12, "two words"),
        (21, f"{long_text} appended"),
        (None, "without an id"),
        unique_rows[1],
    ]
    documents = with_conflicting_columns(make_df(spark, unique_rows + duplicates))

    groups = find_near_duplicate_groups(documents).collect()
    canonical_ids = {10: 0, 11: 0, 12: 2, 21: 20}
    expected = [
        (doc_id, reference_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in unique_rows + duplicates
    ]
    assert sorted_rows(
        (row[0], row[1] % 2**64, row[2]) for row in groups
    ) == sorted_rows(expected)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted_rows(row[:2] for row in deduped_df.collect()) == sorted_rows(
        unique_rows
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).isEmpty()


def test_simhash_components_match_brute_force_on_sample_data(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in documents}
    roots = reference_component_roots(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected = sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert sorted(simhash_components(spark, sample_dir).collect()) == expected
