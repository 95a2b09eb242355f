import random

from hypothesis import given, settings
from hypothesis import strategies as st

from daywatch.llm.queries import repeat_removals
from daywatch.llm.sql import load_sql
from daywatch.llm.substrings import (
    remove_duplicate_substrings,
    remove_spans,
    find_repeated_spans,
)
from daywatch.llm.suffix_automaton import build_automaton, matching_statistics
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import (
    LARGE_INPUT_SETTINGS,
    EDGE_CASE_TEXTS,
    sorted_rows,
    random_text,
    make_df,
    with_conflicting_columns,
    split_words,
)

short_texts = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12).map(b" ".join)


def reference_dedup_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) per row by checking every sliding window."""
    first_doc_ids, cleaned = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed.update(range(i, i + window))
        cleaned.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted_rows(cleaned)


def to_comparable_rows(rows: list) -> list[tuple]:
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), short_texts), max_size=5),
    short_texts,
    st.integers(0, 5),
)
def test_matching_statistics_returns_longest_matches_in_earlier_passages(
    passages, text, doc_id
):
    words = text.split()
    earlier_text = b"|".join(
        passage for other_id, passage in passages if other_id < doc_id
    )
    expected_lengths = [
        max(
            end - start
            for start in range(end + 1)
            if b" ".join(words[start:end]) in earlier_text
        )
        for end in range(1, len(words) + 1)
    ]
    assert (
        list(matching_statistics(build_automaton(passages), words, doc_id))
        == expected_lengths
    )


def test_finds_all_repeats_with_many_shards_and_skewed_anchors_via_broadcast_and_shuffle(
    spark, configure
):
    configure(LARGE_INPUT_SETTINGS)
    rng = random.Random(1)
    passage = random_text(rng, 9)
    suffixes = [random_text(rng, 6) for _ in range(40)]
    texts = [
        f"{random_text(rng, 5)} {passage} {rng.choice(suffixes)}" for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += ["again " * 2500, "again " * 1100, *[random_text(rng, 40)] * 70]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    documents = make_df(spark, rows)
    spans = find_repeated_spans(
        documents, least_words=10, shard_bytes=300, broadcast_shards=1
    )
    assert to_comparable_rows(
        remove_spans(documents, spans).collect()
    ) == reference_dedup_substrings(rows, 10)


def test_handles_edge_cases_and_fifty_word_threshold(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 20_000)
    at_threshold, below_threshold = (
        " ".join(long_text.split()[start:end])
        for start, end in ((1000, 1050), (5000, 5049))
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (10, long_text),
        (10, at_threshold),
        (None, long_text),
        (11, f"{long_text} THE END"),
    ]
    rows += [
        (12, f"First\n\nLINE {at_threshold}\tLast  ONE\n"),
        (12, "Other"),
        (13, f" Before {below_threshold} After "),
    ]
    rows.append((14, " ".join([random_text(rng, 60)] * 2)))
    documents = with_conflicting_columns(make_df(spark, rows))

    cleaned = remove_duplicate_substrings(documents)
    actual = cleaned.collect()
    assert to_comparable_rows(actual) == reference_dedup_substrings(
        rows, 50
    ) and cleaned.columns == [*documents.columns, "n_removed"]
    assert {row.text for row in actual if row.n_removed} == {
        "THE END",
        "First\n\nLINE Last  ONE",
    }
    assert {row[:2] for row in actual if not row.n_removed} <= set(rows)


def test_remove_duplicate_substrings_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()


def test_repeat_removals_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        repeat_removals(spark, sample_dir),
        run_sql(load_sql("repeat_removals"), sample_dir),
    )
