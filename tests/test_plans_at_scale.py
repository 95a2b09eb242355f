"""Test the physical plan properties that let jobs scale to a very large, skewed activity log."""

import re
from types import SimpleNamespace

import pytest

from daywatch.operators.lookups import (
    BROADCAST_BYTES_CONF,
    join_stored_lookup,
    restrict_to_users,
)
from daywatch.queries import features, reporting, rules, scoring
from daywatch.sources.storage import size_in_bytes
from daywatch.sources.tables import DataFolder
from daywatch.workspace import get_shared_folder


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[ -]Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (features.session_flags, 0),
        (rules.detect_outside_dept_access, 0),
        (rules.detect_file_application_mismatch, 0),
        (reporting.recent_sessions, 1),
        (scoring.replay_log_scores, 1),
        (features.calendar_features, 2),
        (reporting.report_top_risk_days, 2),
        (scoring.batch_live_level_gap, 2),
    ],
)
def test_plan_has_single_log_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, plan_of, query, expected
):
    plan = plan_of(query(spark, sample_dir))
    assert (count_shuffles(plan), plan.count("activity_log.parquet")) == (expected, 1)
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(rules.detect_odd_hour_usb(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(data_transferred_mb,500.0)" in plan
        and "ip_address" not in plan
    )

    plan = plan_of(reporting.user_timeline(spark, sample_dir, "someone"))
    assert plan.count("EqualTo(user_id,someone)") == plan.count("activity_log.parquet")

    users_df = spark.sql("SELECT explode(array('a', 'b')) AS user_id")
    assert "In(user_id, [a,b])" in plan_of(
        restrict_to_users(DataFolder(spark, sample_dir)["activity_log"], users_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_large_user_set_is_broadcast_only_within_size_limit(
    spark, plan_of, configure, limit, join
):
    configure({BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1})
    history_df, records_df = (
        spark.range(size).selectExpr("string(id DIV 2) AS user_id")
        for size in (5000, 700)
    )
    filtered_df = restrict_to_users(history_df.groupBy("user_id").count(), records_df)
    assert join in plan_of(filtered_df) and filtered_df.count() == 350


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(reporting.recent_sessions(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of, configure):
    configure(
        {
            BROADCAST_BYTES_CONF: 0,
            # A skewed partition must exceed 5x the median size; with only eight partitions, a third of the rows would not.
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts_df = spark.range(120_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id))"
    )
    lookup_df = spark.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count()
    for joined_df, expect_skew_join in (
        (join_stored_lookup(facts_df, lookup_df, "key"), True),
        (facts_df.join(lookup_df, "key", "left"), False),
    ):
        assert joined_df.toArrow().num_rows == 120_000
        assert ("skew=true" in plan_of(joined_df)) == expect_skew_join


def test_highly_compressed_lookup_is_not_coalesced_or_broadcast(
    spark, plan_of, tmp_path
):
    paths_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS key", "repeat('folder/', 200) || id AS path"
    )
    paths_df.write.parquet(f"{tmp_path}/paths", compression="zstd")
    assert size_in_bytes(spark, f"{tmp_path}/paths") < 1_000_000
    plan = plan_of(
        join_stored_lookup(
            spark.range(10**9).toDF("key"),
            spark.read.parquet(f"{tmp_path}/paths"),
            "key",
        )
    )
    assert not re.search("Broadcast|Coalesce", plan)


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
