import random
from collections import Counter, defaultdict

import pytest

from daywatch.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    build_training_order,
)
from daywatch.llm.queries import curriculum_shares, plan_default_curriculum
from tests.llm.made_up import (
    LARGE_INPUT_SETTINGS,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weights 3, 1, 2, redistributing the excess until no source exceeds twice its size."""
    weights = {
        source: (3, 1, 2)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_targets_are_met(rows: list[tuple]) -> None:
    """Assert that each source meets its target, given a (source, size, source_size, target, taken) row per document."""
    by_source = defaultdict(list)
    for source, *values in rows:
        by_source[source].append(values)
    expected_targets = reference_targets(
        {
            source: sum(row[0] for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        sizes, source_sizes, actual_targets, sampled_word_counts = zip(*source_rows)
        assert set(source_sizes) == {sum(sizes)} and actual_targets == pytest.approx(
            [expected_targets[source]] * len(source_rows)
        )
        assert (
            abs(sum(sampled_word_counts) - expected_targets[source]) <= max(sizes) / 2
        )
        assert all(
            word_count in (0, size, 2 * size)
            for word_count, size in zip(sampled_word_counts, sizes)
        )


def test_training_order_follows_integral_of_each_schedule(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    schedules = [
        ("fading", [2.0, 0.0]),
        ("late", [0.0, None, 4.0]),
        ("steady", [1.0]),
        ("muted", [0.0, -1.0]),
    ]
    sources = ["fading", "late", "steady", "muted", "unlisted"]
    documents = make_df(
        spark, [(n, "one two three", None, sources[n % 5]) for n in range(1000)]
    )
    training_order = build_training_order(
        plan_curriculum(
            documents, make_df(spark, schedules, SCHEDULE_SCHEMA), budget_ratio=0.9
        )
    )
    samples = training_order.collect()

    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert "rangepartitioning" in get_physical_plan(
        training_order
    ) and "Python" not in get_physical_plan(training_order)
    for t in (0.2, 0.5, 0.7, 1.0):
        expected = {
            "fading": 300 * (2 * t - t * t),
            "late": 300 * max(2 * t - 1, 0) ** 2,
            "steady": 300 * t,
        }
        source_counts = Counter(row.source for row in samples if row.position <= t)
        assert [source_counts[source] for source in sources] == pytest.approx(
            [expected.get(s, 0) for s in sources], abs=0.51
        )
    assert [row.epoch for row in samples if row.source == "steady"] == [0] * 200 + [
        1
    ] * 100


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "é", "", None]
    rows = [
        (n, random_text(rng, rng.randrange(1, 400)), None, rng.choice(sources))
        for n in range(100, 200)
    ]
    rows += [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (50, None, None, "silent")
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", None, "Z"),
        (101, "same id", None, "Z"),
        (60, "w " * 9000, None, "hot"),
    ]
    documents = with_conflicting_columns(make_df(spark, rows))

    plan = plan_default_curriculum(documents)
    plan_rows = plan.collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(
        (row[0], row[3], len(split_words(row[1]))) for row in rows
    )
    assert_targets_are_met(
        [(*row[1:5], row.size * len(row.positions)) for row in plan_rows]
    )
    mixed = apply_curriculum(
        documents, plan_default_curriculum(documents.repartition(5))
    )
    assert mixed.columns == documents.columns
    assert [(row.doc_id, row.source) for row in mixed.collect()] == [
        row[:2] for row in build_training_order(plan).collect()
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_curriculum(
        make_df(spark, []), plan_default_curriculum(make_df(spark, []))
    ).isEmpty()


def test_curriculum_shares_meet_targets_on_sample_data(spark, sample_dir):
    shares = curriculum_shares(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    rows = shares.collect()
    assert len(rows) == 1000 and all(
        row.size == len(split_words(row.text)) for row in rows
    )
    assert_targets_are_met(
        [(row.source, row.size, row.source_size, row.target, row.taken) for row in rows]
    )
