"""Tests that streaming results are unaffected by batch boundaries, redeliveries, restarts and mid-batch failures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daywatch import schemas
from daywatch.operators.lookups import build_single_user_filter
from daywatch.queries.live import score_posted_requests
from daywatch.queries.sql import build_statement
from daywatch.sources import incremental
from daywatch.sources.incremental import BUCKET_SETTING, MergeTable
from daywatch.sources.json_requests import validate_requests
from daywatch.sources.tables import DataFolder, create_small_table
from daywatch.streaming.base import StreamJob
from daywatch.streaming.checks import EnrichmentJob, LateRecordsJob, ThreatRulesJob
from daywatch.streaming.intake import ActivityAppendJob, RequestValidationJob
from daywatch.streaming.scoring import (
    BaselineUpdateJob,
    FeatureUpdateJob,
    LiveScoringJob,
    RequestScoringJob,
)
from daywatch.streaming.windows import (
    AlertDeduplicationJob,
    DailyProfilesJob,
    WeeklyWindowsJob,
)
from tests.comparing import assert_same_rows, run_sql
from tests.failing import stop_at
from tests.made_up import HOT_USER, day, make_received_at, make_session, write_parquet

TABLES = {
    "history": "activity_log",
    "catalog": "file_catalog",
    "employees": "employees",
    "earlier_alerts": "alert_log",
}


@pytest.fixture
def make_job(spark, odd_dir, tmp_path):
    def create_job(job_class: type[StreamJob], *inputs: str, **settings) -> StreamJob:
        (tmp_path / "source").mkdir(exist_ok=True)
        paths = {name: f"{odd_dir}/{TABLES[name]}.parquet" for name in inputs}
        paths |= {"source": f"{tmp_path}/source", "output": f"{tmp_path}/out"}
        return job_class(spark=spark, files_per_batch=1, **paths, **settings)

    return create_job


def run_with_failures(
    job: StreamJob, rows: pa.Table, failing_table: str, copies: int = 9
) -> None:
    """Run the job over three input files, injecting two failures into the second batch.

    The last file includes `copies` duplicate rows from the first to simulate redelivery.
    """
    rows_per_file = len(rows) // 3
    parts = [
        rows[:rows_per_file],
        rows[rows_per_file : 2 * rows_per_file],
        pa.concat_tables([rows[2 * rows_per_file :], rows[:copies]]),
    ]
    for i, part in enumerate(parts):
        path = Path(job.source) / f"{i}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i,) * 2)

    def should_fail(_, path: str, *partition_cols: str) -> bool:
        return f"/{failing_table}/" in path and path.endswith("batch=1")

    partial_write_failure = stop_at(incremental, "write_table", only_if=should_fail)
    pre_commit_failure = stop_at(job, "process", afterwards=True)
    for failure in (partial_write_failure, pre_commit_failure):
        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            job.run()
    job.run()
    assert any(Path(job.output).glob("checkpoint/state/0/0/3.changelog"))


@pytest.fixture(scope="module")
def shuffled(odd_dir) -> pa.Table:
    return pq.read_table(f"{odd_dir}/live_activity.parquet")


@pytest.fixture(scope="module")
def in_arrival_order(shuffled) -> pa.Table:
    return shuffled.sort_by([("received_at", "ascending"), ("record_id", "ascending")])


def assert_matches_expected_table(actual_df, name: str, data_dir: str) -> None:
    expected = run_sql(build_statement(name), data_dir)
    assert expected.num_rows
    assert_same_rows(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("kind", "inputs", "table", "name"),
    [
        (ActivityAppendJob, ["history"], "quarantine", "append_live_activity"),
        (BaselineUpdateJob, ["history"], "baselines", "stream_user_baselines"),
        (
            EnrichmentJob,
            ["catalog", "employees"],
            "quarantine",
            "stream_enrich_records",
        ),
        (
            ThreatRulesJob,
            ["history", "catalog", "employees"],
            "quarantine",
            "stream_threat_rules",
        ),
        (LateRecordsJob, ["history"], "late", "stream_late_records"),
        (WeeklyWindowsJob, [], "weeks", "stream_sliding_week"),
    ],
)
def test_jobs_handle_out_of_order_records(
    make_job, odd_dir, shuffled, kind, inputs, table, name
):
    job = make_job(kind, *inputs)
    run_with_failures(job, shuffled, table)
    assert_matches_expected_table(job.result(), name, odd_dir)


@pytest.mark.parametrize(
    ("kind", "inputs", "table", "name"),
    [
        (LateRecordsJob, ["history"], "late", "stream_late_records"),
        (WeeklyWindowsJob, [], "weeks", "stream_sliding_week"),
    ],
)
def test_redelivery_window_deduplicates_without_dropping_old_records(
    make_job, odd_dir, shuffled, kind, inputs, table, name
):
    job = make_job(kind, *inputs, redelivery_window="1 hour")
    run_with_failures(job, shuffled, table)
    assert_matches_expected_table(job.result(), name, odd_dir)


@pytest.mark.parametrize("records", ["in_arrival_order", "shuffled"])
def test_accepted_records_are_marked_late_or_aggregated_into_one_daily_profile(
    make_job, odd_dir, request, records
):
    job = make_job(
        DailyProfilesJob, "catalog", input_ends=True, redelivery_window="30 days"
    )
    run_with_failures(job, request.getfixturevalue(records), "clock")
    assert_matches_expected_table(job.result(), "stream_daily_profile", odd_dir)
    expected_late = run_sql(
        f"SELECT record_id FROM ({build_statement('stream_late_records')})", odd_dir
    )
    assert_same_rows(job.late.read().select("record_id"), expected_late)


def test_daily_window_closes_on_arrival_time_not_future_event_date(make_job):
    job = make_job(DailyProfilesJob, "catalog")

    def ingest_record(
        record_id: int, event_day: int, arrival_day: int, hour: int = 12
    ) -> list[tuple]:
        record = {
            "record_id": record_id,
            "received_at": make_received_at(arrival_day, hour),
            **make_session(date=day(event_day)),
        }
        write_parquet(
            Path(job.source) / f"{record_id}.parquet", [record], schemas.LIVE_ACTIVITY
        )
        return sorted(job.run().select("date", "sessions").collect())

    assert ingest_record(1, event_day=300, arrival_day=0) == []
    job.input_ends = True
    assert ingest_record(2, event_day=0, arrival_day=1, hour=23) == [
        (day(0), 1),
        (day(300), 1),
    ]
    job.input_ends = False
    assert ingest_record(3, event_day=0, arrival_day=2, hour=0) == [(day(0), 1)]
    assert ingest_record(4, event_day=0, arrival_day=0) == [(day(0), 2)]
    assert job.late.read().select("record_id", "reason").collect() == [
        (3, "received after its day closed")
    ]
    assert {
        batch_dir.name for batch_dir in Path(job.output, "open_days").iterdir()
    } == {"batch=2", "batch=3"}


def test_job_with_trigger_interval_processes_files_as_they_arrive(make_job):
    job = make_job(EnrichmentJob, "catalog", "employees", interval="100 milliseconds")
    query = job.start()
    try:
        for record_id in (1, 2):
            record = {
                "record_id": record_id,
                "received_at": make_received_at(0),
                **make_session(),
            }
            staging_path = write_parquet(
                Path(job.source) / "_landing", [record], schemas.LIVE_ACTIVITY
            )
            os.rename(staging_path, f"{job.source}/{record_id}.parquet")
            # The first call may return early, based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().count() == record_id
    finally:
        query.stop()


def test_duplicate_alerts_are_counted_across_batches(make_job, odd_dir):
    job = make_job(AlertDeduplicationJob)
    run_with_failures(
        job, pq.read_table(f"{odd_dir}/alert_log.parquet"), "events", copies=0
    )
    assert_matches_expected_table(job.result(), "stream_dedupe_alerts", odd_dir)


def test_each_request_is_accepted_or_quarantined_exactly_once(spark, make_job, odd_dir):
    job = make_job(RequestValidationJob)
    run_with_failures(
        job, pq.read_table(f"{odd_dir}/activity_requests.parquet"), "quarantine"
    )
    validated_df = validate_requests(
        DataFolder(spark, odd_dir)["activity_requests"].distinct()
    )
    assert_same_rows(job.result(), validated_df.drop("body"))
    assert_same_rows(
        job.quarantine.read(),
        validated_df.filter("status <> 'accepted'").select(job.quarantine.schema.names),
    )


def test_small_batch_reads_one_bucket_and_writes_only_changed_days(
    spark, make_job, configure, odd_dir
):
    configure({BUCKET_SETTING: os.path.getsize(f"{odd_dir}/activity_log.parquet") // 8})
    job = make_job(FeatureUpdateJob, "history", "catalog")
    for batch_id, (event_day, changed_days) in enumerate([(100, 1), (5, 30)]):
        record = {
            "record_id": batch_id,
            "received_at": make_received_at(100),
            **make_session(user_id=HOT_USER, date=day(event_day)),
        }
        write_parquet(
            Path(job.source) / f"{batch_id}.parquet", [record], schemas.LIVE_ACTIVITY
        )
        job.run()
        assert job.features.changes(batch_id).count() == changed_days

    user_filter = build_single_user_filter(spark, HOT_USER)
    visit_count = job.visits.read().filter(f"user_id = '{HOT_USER}'").count()
    user_bucket = f"bucket={8 + user_filter.slots[0] % 8}"
    other_bucket_files = [
        file
        for file in Path(job.visits.path, "snapshots").rglob("*.parquet")
        if file.parent.name != user_bucket
    ]
    for file in other_bucket_files:
        file.write_text("Made-up damage: opening this file would fail.")
    assert (
        len(other_bucket_files) > 3
        and job.visits.read(users=user_filter).count() == visit_count
    )


def test_merge_table_cleans_up_old_batch_directories_from_current_run_only(
    spark, tmp_path
):
    users_df = spark.range(5, numPartitions=1).selectExpr("string(id) AS user_id")
    MergeTable(spark, str(tmp_path), users_df.schema).merge(users_df, 0)
    table = MergeTable(spark, str(tmp_path), users_df.schema, snapshot_every=4)
    for batch_id in range(1, 20):
        table.merge(users_df, batch_id)
    assert {batch_dir.name for batch_dir in (tmp_path / "snapshots").iterdir()} == {
        "batch=15",
        "batch=19",
    }
    assert {batch_dir.name for batch_dir in (tmp_path / "changes").iterdir()} == {
        f"batch={n}" for n in (0, *range(15, 20))
    }
    assert (table.read(up_to=18).count(), table.read().count()) == (95, 100)


def test_merge_table_is_consistent_across_replays_and_snapshots(spark, tmp_path):
    schema = schemas.schema(user_id=schemas.STRING, value=schemas.INT)
    table = MergeTable(spark, str(tmp_path), schema, ["user_id"], snapshot_every=3)

    def make_df(*pairs: tuple):
        return create_small_table(
            spark, [dict(zip(schema.names, pair)) for pair in pairs], schema
        )

    table.start_with(lambda: make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.start_with(lambda: make_df(("ignored", 0)))
    for batch_id, changes in enumerate(
        [[("a", 5), (None, 6)], [("a", 7), ("a", 8)], [("c", 9)], [(None, 10)]]
    ):
        table.merge(make_df(*changes), batch_id)
        table.merge(make_df(*changes), batch_id)
    write_parquet(
        tmp_path / "changes/batch=4/half-written.parquet",
        [{"user_id": "b", "value": 0}],
        schema,
    )

    assert_same_rows(
        table.read(up_to=1), make_df(("a", 7), ("a", 8), ("b", 3), (None, 6))
    )
    assert_same_rows(
        table.read(), make_df(("a", 7), ("a", 8), ("b", 3), ("c", 9), (None, 10))
    )
    assert not any(
        "batch=1" in file or "batch=-1" in file for file in table.read().inputFiles()
    )
    for out_of_order_batch_id in (0, 5):
        with pytest.raises(ValueError, match="does not follow"):
            table.merge(make_df(), out_of_order_batch_id)


def test_small_changes_do_not_rewrite_a_large_merge_table(spark, tmp_path):
    users_df = spark.range(20_000).selectExpr("md5(string(id)) AS user_id")
    table = MergeTable(
        spark, str(tmp_path), users_df.schema, ["user_id"], snapshot_every=1
    )
    table.start_with(lambda: users_df)
    table.merge(users_df.limit(3), 0)
    table.merge(users_df, 1)
    assert {batch_dir.name for batch_dir in (tmp_path / "snapshots").iterdir()} == {
        "batch=-1",
        "batch=1",
    }
    assert table.read().count() == 20_000
