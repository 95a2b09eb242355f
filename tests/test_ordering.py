import random
from collections import defaultdict

import pytest

from daywatch.operators.ordering import (
    MIN_SLICE_ROWS_CONF,
    SLICES_PER_PARTITION,
    plan_slices,
    with_running_totals,
)
from daywatch.schemas import BIGINT, STRING, schema
from daywatch.sources.tables import create_small_table


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "globally"])
@pytest.mark.parametrize("slice_rows", [1, 1_000_000], ids=["cut", "whole"])
def test_running_totals_match_python_reference(spark, configure, keys, slice_rows):
    configure({MIN_SLICE_ROWS_CONF: slice_rows})
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, 'qu"ote', f"k{rng.randrange(40)}"]),
            "word": rng.choice([None, "", "é", "😀", "\uffff", "a"]),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-500, 500)]),
        }
        for row_id in rng.sample(range(-(2**61), 2**61), 900)
    ]
    df = create_small_table(
        spark, rows, schema(key=STRING, word=STRING, id=BIGINT, value=BIGINT)
    ).repartition(3)

    values_by_key, expected = defaultdict(list), {}
    for row in sorted(
        rows, key=lambda row: (row["word"] is None, row["word"] or "", row["id"])
    ):
        values = values_by_key[row["key"] if keys else None]
        values += [] if row["value"] is None else [row["value"]]
        expected[row["id"]] = (sum(values), min(values, default=None))

    totals_df = with_running_totals(
        df, keys, ["isnull(word)", "word", "id"], {"total": "value"}, {"least": "value"}
    )
    assert sorted(
        (row.id, (row.total, row.least)) for row in totals_df.collect()
    ) == sorted(expected.items())


def test_plan_stays_small_with_thousands_of_slices(spark, configure, capsys):
    configure({MIN_SLICE_ROWS_CONF: 1, "spark.sql.shuffle.partitions": 4000})
    numbered_df = with_running_totals(
        spark.range(40_000), [], ["id"], {"position": "1"}
    )
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 100_000
    assert numbered_df.selectExpr("count_if(position = id + 1)").first()[0] == 40_000


def test_only_hot_key_is_split_and_slices_are_balanced_despite_nonuniform_ids(
    spark, configure
):
    configure({MIN_SLICE_ROWS_CONF: 1})
    df = spark.range(96_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id * id * id AS place"
    )
    slices = plan_slices(df, ["key"], ["place"])
    slice_sizes = slices.assign(df).groupBy("key", "slice").count().collect()

    hot_slice_sizes = [row["count"] for row in slice_sizes if row.key == -1]
    assert len(slice_sizes) - len(hot_slice_sizes) == 500
    assert len(hot_slice_sizes) == slices.cut_count + 1
    assert max(hot_slice_sizes) < 2 * 96_000 / (8 * SLICES_PER_PARTITION)
