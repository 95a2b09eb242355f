"""Test that task count scales with log size and rows per task stay bounded, even with few shuffle partitions."""

import gzip
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from daywatch import schemas
from daywatch.operators import console, profiles, reports
from daywatch.operators.ordering import (
    MIN_SLICE_ROWS_CONF,
    TASK_ROWS_CONF,
    SlicePlan,
    top_per_user,
)
from daywatch.operators.profiles import aggregate_historical_visits
from daywatch.operators.replay import compute_features_as_of_arrival
from daywatch.operators.sessions import flag_sessions
from daywatch.plans import reporting
from daywatch.plans.reporting import PLAIN_PAYLOAD_SETTING, export_payloads
from daywatch.queries.reporting import user_activity_payloads
from daywatch.sources.incremental import MergeTable
from daywatch.sources.user_folders import UserFolder
from daywatch.streaming.scoring import FeatureUpdateJob, LiveAlertsJob, LiveScoringJob
from tests.comparing import assert_same_rows
from tests.made_up import (
    HOT_USER,
    day,
    make_log,
    make_log_rows,
    make_received_at,
    make_session,
    write_parquet,
)

SMALL_TASK_CONF = {
    TASK_ROWS_CONF: 40,
    MIN_SLICE_ROWS_CONF: 1,
    "spark.sql.shuffle.partitions": 2,
}
# Allow headroom because hash partitioning distributes users unevenly.
MAX_TASK_ROWS = 120
MAX_SCAN_ROWS = 200
USERS = [f"u{i}" for i in range(200)]
SESSIONS = [
    make_session(
        user_id=user_id,
        date=day(offset),
        data_transferred_mb=float(offset + len(user_id)),
    )
    for offset in range(3)
    for user_id in [*USERS, *[HOT_USER] * 100]
]


@pytest.fixture(scope="module")
def log(spark) -> DataFrame:
    return make_log(spark, SESSIONS)


@pytest.fixture
def history(tmp_path) -> str:
    return write_parquet(
        tmp_path / "log.parquet", make_log_rows(SESSIONS), schemas.ACTIVITY_LOG
    )


@pytest.fixture
def live(spark, history, configure, tmp_path) -> dict:
    """Return kwargs for a live job whose source has one abnormally large transfer per regular user."""
    configure({**SMALL_TASK_CONF, MIN_SLICE_ROWS_CONF: 1000})
    transfer = {
        "date": day(3),
        "received_at": make_received_at(3),
        "data_transferred_mb": 9000.0,
    }
    records = [
        make_session(user_id=user_id, record_id=i, **transfer)
        for i, user_id in enumerate(USERS)
    ]
    source = write_parquet(tmp_path / "live.parquet", records, schemas.LIVE_ACTIVITY)
    return {
        "spark": spark,
        "source": source,
        "history": history,
        "catalog": None,
        "output": f"{tmp_path}/out",
    }


@pytest.fixture
def unmerged(configure) -> None:
    """Prevent adaptive query execution from coalescing the small test partitions."""
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1})


@pytest.fixture
def crowd(spark, configure, unmerged) -> list[dict]:
    """Return one session per user, with enough users that one task per core would far exceed the row limits."""
    configure(
        {
            **SMALL_TASK_CONF,
            MIN_SLICE_ROWS_CONF: 10**6,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    num_users = 2 * MAX_SCAN_ROWS * spark.sparkContext.defaultParallelism
    return [make_session(user_id=f"u{i}", date=day(0)) for i in range(num_users)]


@pytest.fixture
def task_sizes(monkeypatch):
    """Return a helper that patches a function to record the max partition row count of each DataFrame argument."""

    def spy_on(module, name: str) -> list[int]:
        def wrapper(*args, **kwargs):
            sizes.extend(
                get_max_partition_rows(arg)
                for arg in args
                if isinstance(arg, DataFrame)
            )
            return original_func(*args, **kwargs)

        sizes, original_func = [], getattr(module, name)
        monkeypatch.setattr(module, name, wrapper)
        return sizes

    return spy_on


def write_small_files(output_dir: Path, rows: list[dict], schema) -> str:
    output_dir.mkdir()
    for start in range(0, len(rows), 40):
        write_parquet(output_dir / f"{start}.parquet", rows[start : start + 40], schema)
    return str(output_dir)


def count_rows_per_file(table_path: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows for file in Path(table_path).rglob("part-*")
    ]


def get_max_partition_rows(df: DataFrame) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .max()
    )


def test_replay_produces_same_features_with_small_tasks(log, configure):
    expected = compute_features_as_of_arrival(flag_sessions(log), ["log_id"]).toArrow()
    configure(SMALL_TASK_CONF)
    features_df = compute_features_as_of_arrival(flag_sessions(log), ["log_id"])
    assert get_max_partition_rows(features_df) <= MAX_TASK_ROWS
    assert_same_rows(features_df, expected)


def test_payload_export_writes_small_compressed_files_readable_by_user_id(
    spark, history, configure, tmp_path
):
    configure({**SMALL_TASK_CONF, PLAIN_PAYLOAD_SETTING: 10})
    scored_path = write_parquet(
        tmp_path / "scored.parquet", SESSIONS[: len(USERS) + 1], schemas.SCORED_DAYS
    )
    export_payloads(spark, scored_path, history, f"{tmp_path}/payloads")
    session_counts = [
        gzip.decompress(file.read_bytes()).count(b'"log_id"')
        for file in tmp_path.rglob("part-*")
    ]
    assert sum(session_counts) == len(SESSIONS) and max(session_counts) <= MAX_TASK_ROWS
    assert len(session_counts) <= 2 * len(list(tmp_path.rglob("bucket=*")))

    chunk_schema = (
        "user_id string, piece bigint, raw_sessions array<struct<log_id: bigint>>"
    )
    chunks = sorted(
        UserFolder(spark, f"{tmp_path}/payloads").read(chunk_schema, HOT_USER).collect()
    )
    expected = [
        row["log_id"] for row in make_log_rows(SESSIONS) if row["user_id"] == HOT_USER
    ]
    assert [row.log_id for chunk in chunks for row in chunk.raw_sessions] == expected


def test_payload_query_scans_and_groups_log_in_small_tasks(
    spark, crowd, task_sizes, sample_dir, tmp_path
):
    write_small_files(
        tmp_path / "activity_log.parquet", make_log_rows(crowd), schemas.ACTIVITY_LOG
    )
    write_parquet(tmp_path / "file_catalog.parquet", [], schemas.FILE_CATALOG)
    shutil.copy(f"{sample_dir}/risk_models.parquet", tmp_path)
    scan_sizes = task_sizes(reporting, "payload_pieces")
    grouping_sizes = task_sizes(profiles, "profiles_of")
    original_conf = spark.conf.getAll
    summaries = user_activity_payloads(spark, str(tmp_path)).toArrow()
    assert summaries["session_count"].to_pylist() == [1] * len(crowd)
    assert max(scan_sizes) <= MAX_SCAN_ROWS and max(grouping_sizes) <= MAX_TASK_ROWS
    assert spark.conf.getAll == original_conf


def test_small_batch_replay_distributes_history_across_tasks(spark, log, configure):
    configure({**SMALL_TASK_CONF, TASK_ROWS_CONF: len(USERS)})
    batch_df = flag_sessions(
        make_log(
            spark, [make_session(user_id=user_id, date=day(3)) for user_id in USERS]
        )
    )
    features_df = compute_features_as_of_arrival(
        batch_df, ["log_id"], aggregate_historical_visits(flag_sessions(log))
    )
    assert get_max_partition_rows(features_df) <= len(USERS) / 8


def test_live_features_are_built_and_updated_in_small_tasks(live):
    job = FeatureUpdateJob(**live)
    assert job.run().count() == 4 * len(USERS) + 3
    assert max(count_rows_per_file(job.features.path)) <= MAX_TASK_ROWS


@pytest.mark.parametrize("kind", [LiveAlertsJob, LiveScoringJob])
def test_live_scoring_and_alerting_run_in_small_tasks(live, sample_dir, kind):
    job = kind(**live, model=sample_dir, model_type="autoencoder")
    job.run()
    row_counts = count_rows_per_file(job.scores.path)
    assert sum(row_counts) == len(USERS) and max(row_counts) <= len(USERS) / 8
    assert (
        sum(count_rows_per_file(job.alerts.path))
        == job.scores.read().where("risk_level = 'High'").count()
    )


def test_live_alerts_job_aggregates_visits_in_small_tasks(
    live, unmerged, task_sizes, sample_dir
):
    write_sizes = task_sizes(MergeTable, "_write")
    initial_totals_sizes = task_sizes(SlicePlan, "with_last_slice")
    job = LiveAlertsJob(**live, model=sample_dir, model_type="autoencoder")
    job.run()
    assert job.visits.read().selectExpr("sum(sessions)").first()[0] == len(
        SESSIONS
    ) + len(USERS)
    assert (
        max(write_sizes) <= MAX_TASK_ROWS and max(initial_totals_sizes) <= MAX_TASK_ROWS
    )


def test_batch_much_larger_than_history_updates_features_in_small_tasks(
    live, crowd, sample_dir, tmp_path
):
    records = [
        {**row, "record_id": i, "received_at": make_received_at(3)}
        for i, row in enumerate(crowd)
    ]
    source = write_parquet(tmp_path / "crowd.parquet", records, schemas.LIVE_ACTIVITY)
    job = LiveScoringJob(
        **{**live, "source": source}, model=sample_dir, model_type="autoencoder"
    )
    assert job.run().count() == len(crowd)
    change_counts = count_rows_per_file(f"{job.features.path}/changes")
    assert (
        sum(change_counts) == len(crowd) + 2 * len(USERS)
        and max(change_counts) <= MAX_TASK_ROWS
    )


@pytest.mark.parametrize(
    ("module", "name"), [(console, "recent_sessions"), (reports, "anomalous_sessions")]
)
def test_session_listings_split_input_partitions_before_sorting(
    log, configure, monkeypatch, module, name
):
    def top_n_spy(df: DataFrame, *args) -> DataFrame:
        sizes.append(get_max_partition_rows(df))
        return top_per_user(df, *args)

    sizes = []
    list_sessions = getattr(module, name)
    sessions_df = log.withColumn("is_anomaly", lit(1))
    expected = list_sessions(sessions_df).toArrow()
    configure(SMALL_TASK_CONF)
    monkeypatch.setattr(module, "top_per_user", top_n_spy)
    assert_same_rows(list_sessions(sessions_df), expected)
    assert max(sizes) <= MAX_TASK_ROWS
