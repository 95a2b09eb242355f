"""Test that streaming and review jobs avoid redundant scans of large tables."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from daywatch import schemas
from daywatch.operators import payloads, reports
from daywatch.operators.console import build_all_timelines
from daywatch.operators.ordering import (
    MIN_SLICE_ROWS_CONF,
    TASK_ROWS_CONF,
    repartition_by_user,
)
from daywatch.plans import reporting, review
from daywatch.sources.incremental import MergeTable
from daywatch.sources.tables import create_small_table
from daywatch.streaming import intake, scoring
from tests.made_up import (
    HOT_USER,
    day,
    make_log,
    make_log_rows,
    make_received_at,
    make_session,
    write_parquet,
)

SESSIONS = [
    make_session(
        user_id=user_id,
        date=day(offset),
        data_transferred_mb=float(offset),
        is_anomaly=offset % 2,
    )
    for offset in range(6)
    for user_id in ["u1", "u2", *[HOT_USER] * 8]
]
RECORDS = [
    make_session(
        user_id=user_id,
        record_id=record_id,
        date=day(6),
        received_at=make_received_at(6),
    )
    for record_id, user_id in enumerate(["u1", HOT_USER])
]
EDGE_CASE_SESSIONS = [
    make_session(login_time=None),
    make_session(login_time=""),
    make_session(user_id=None),
    make_session(date=None),
    make_session(date=day(1), login_time=None),
    *[make_session(date=day(2), log_id=7)] * 2,
    make_session(date=day(3)),
]


class RowReadCounter:
    """Counts the rows Spark reads from instrumented DataFrames across all scans."""

    def __init__(self, spark, monkeypatch):
        self.rows = spark.sparkContext.accumulator(0)
        self._monkeypatch = monkeypatch

    def of(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_row() -> bool:
            accumulator.add(1)
            return True

        return df.filter(udf(count_row, "boolean").asNondeterministic()())

    def watch(self, name: str, *targets: object) -> None:
        """Patch the named function on each target module or class to count rows read from the DataFrames it returns."""

        def instrument(func):
            return lambda *args, **kwargs: self.of(func(*args, **kwargs))

        for target in targets:
            self._monkeypatch.setattr(target, name, instrument(getattr(target, name)))


@pytest.fixture
def reads(spark, monkeypatch, configure) -> RowReadCounter:
    configure({MIN_SLICE_ROWS_CONF: 20, "spark.sql.shuffle.partitions": 2})
    return RowReadCounter(spark, monkeypatch)


@pytest.fixture
def inputs(spark, sample_dir, tmp_path) -> dict:
    return {
        "spark": spark,
        "source": write_parquet(
            tmp_path / "live.parquet", RECORDS, schemas.LIVE_ACTIVITY
        ),
        "history": write_parquet(
            tmp_path / "log.parquet", make_log_rows(SESSIONS), schemas.ACTIVITY_LOG
        ),
        "catalog": None,
        "model": sample_dir,
        "model_type": "autoencoder",
        "output": f"{tmp_path}/out",
    }


@pytest.fixture
def stored(inputs, tmp_path) -> dict:
    """Return the keyword arguments for a single-user job, including its input and output paths."""
    feature_rows = [
        make_session(user_id=HOT_USER, date=day(offset)) for offset in range(6)
    ]
    features_path = write_parquet(
        tmp_path / "features.parquet", feature_rows, schemas.FEATURES
    )
    shared_kwargs = {
        name: inputs[name] for name in ("spark", "model", "model_type", "output")
    }
    return {**shared_kwargs, "activity": inputs["history"], "features": features_path}


def test_history_is_scanned_only_for_initial_copy_and_aggregation(inputs, reads):
    reads.watch("read_activity", intake, scoring)
    for _ in range(2):
        scoring.LiveScoringJob(**inputs).prepare()
        assert reads.rows.value == 2 * len(SESSIONS)


@pytest.mark.parametrize("sessions", [SESSIONS, []], ids=["filled", "empty"])
def test_prepare_resumes_when_interrupted_after_history_copy(
    inputs, tmp_path, sessions
):
    history_path = write_parquet(
        tmp_path / "history.parquet", make_log_rows(sessions), schemas.ACTIVITY_LOG
    )
    job = scoring.LiveScoringJob(**{**inputs, "history": history_path})
    intake.ActivityAppendJob.prepare(job)
    job.prepare()
    assert (
        sum(visit.sessions for visit in job.visits.read().collect())
        == job.activity.read().count()
        == len(sessions)
    )


def test_batch_aggregates_visits_once(inputs, reads):
    reads.watch("live_visits", scoring)
    scoring.LiveScoringJob(**inputs).run()
    assert reads.rows.value == len(RECORDS)


def test_batch_scans_existing_visits_once_each_for_sizing_scoring_and_features(
    inputs, reads
):
    job = scoring.LiveScoringJob(**inputs)
    job.prepare()
    existing_visit_count = job.visits.read().filter("user_id <> 'u2'").count()
    reads.watch("read", MergeTable)
    job.run()
    assert reads.rows.value == 3 * existing_visit_count


def test_payloads_and_timelines_share_log_count_and_sample(inputs, reads, monkeypatch):
    monkeypatch.setattr(review, "write_incident_reports", lambda *args: None)
    reads.watch("read_activity", review, reporting)
    assert len(review.ingest_and_review(**inputs).collect()) == len(SESSIONS + RECORDS)
    # The other three scans compute the payloads, the timelines, and the running totals across a split user's slices.
    assert reads.rows.value == 5 * len(SESSIONS + RECORDS)


def test_repartition_skips_sampling_for_small_table(spark, reads):
    repartition_by_user(reads.of(make_log(spark, SESSIONS)), ["log_id"])
    assert reads.rows.value == len(SESSIONS)


@pytest.mark.parametrize("slice_rows", [1, 2, 1000])
def test_shared_slices_order_each_day_before_its_missing_time_and_duplicate_sessions(
    spark, configure, slice_rows
):
    configure({MIN_SLICE_ROWS_CONF: slice_rows, TASK_ROWS_CONF: 4})
    log_df = intake.history_to_activity_rows(make_log(spark, EDGE_CASE_SESSIONS))
    scored_rows = [
        make_session(date=day(offset), risk_score=float(offset))
        for offset in (-1, 0, 1, 2)
    ]
    scored_df = create_small_table(
        spark,
        [*scored_rows, make_session(user_id=None), make_session(date=None)],
        schemas.SCORED_DAYS,
    )
    slices = payloads.plan_session_slices(scored_df, log_df)
    assert (slices.cut_count > 0) == (slice_rows < len(EDGE_CASE_SESSIONS))
    expected = [
        (1, 10, 0.0),
        (2, 0, 0.0),
        (3, 40, 1.0),
        (4, 7, 2.0),
        (5, 7, 2.0),
        (6, 70, None),
    ]
    for actual_df in (
        build_all_timelines(log_df, scored_df, slices),
        build_all_timelines(log_df, scored_df),
    ):
        assert (
            sorted(actual_df.select("position", "source_id", "risk_score").collect())
            == expected
        )


@pytest.mark.parametrize(
    ("reader", "rows"), [("read_activity", len(SESSIONS)), ("read_features", 6)]
)
def test_fresh_payload_scans_each_table_once(stored, reads, reader, rows):
    reads.watch(reader, review)
    chunks = review.fresh_payload(user_id=HOT_USER, **stored).collect()
    assert sum(len(chunk.raw_sessions) for chunk in chunks) == 48
    assert reads.rows.value == rows


def test_payload_is_parsed_once_each_for_positions_and_entries(stored, reads):
    chunks_df = review.fresh_payload(user_id=HOT_USER, **stored)
    assert (
        len(payloads.explode_payload_entries(reads.of(chunks_df)).collect())
        == 1 + 6 + 48
    )
    assert reads.rows.value == 2 * chunks_df.count()


def test_payload_entries_preserve_duplicates_null_fields_and_days_with_null_user(spark):
    scored_rows = [make_session(user_id=None, name=None, risk_score=5.0)]
    chunks_df = payloads.payload_pieces(
        create_small_table(spark, scored_rows, schemas.SCORED_DAYS),
        make_log(spark, EDGE_CASE_SESSIONS),
        2,
    )
    entries_df = payloads.explode_payload_entries(chunks_df).select(
        "section", "position", "user_id", "login_time", "risk_score"
    )
    login_times = ["", None, None, *["09:00:00"] * 3]
    assert sorted(entries_df.collect()) == [
        ("daily_activity", 1, None, None, 5.0),
        ("metadata", 1, None, None, None),
        *(
            ("raw_sessions", position, "u1", login_time, None)
            for position, login_time in enumerate(login_times, start=1)
        ),
    ]
    assert payloads.explode_payload_entries(chunks_df.limit(0)).isEmpty()


@pytest.mark.parametrize("task_rows", [10, 1000], ids=["spread", "whole"])
def test_fresh_report_scans_log_once(stored, reads, configure, task_rows):
    configure({TASK_ROWS_CONF: task_rows})
    reads.watch("read_activity", review)
    (report,) = review.fresh_report(user_id=HOT_USER, **stored).collect()
    anomalous_ids = [
        row["log_id"]
        for row in make_log_rows(SESSIONS)
        if row["user_id"] == HOT_USER and row["is_anomaly"]
    ]
    assert [row.log_id for row in report.anomalous_sessions] == anomalous_ids[:10]
    assert reads.rows.value == len(SESSIONS)


@pytest.mark.parametrize(
    ("label", "log_ids"), [(1, [10, 0, 40, 7, 7, 70]), (0, []), (None, [])]
)
def test_prefiltered_log_yields_same_anomalous_sessions_as_full_log(
    spark, label, log_ids
):
    log_df = make_log(
        spark, [{**row, "is_anomaly": label} for row in EDGE_CASE_SESSIONS]
    )
    actual = sorted(
        reports.anomalous_sessions(reports.select_report_sessions(log_df)).collect()
    )
    assert actual == sorted(reports.anomalous_sessions(log_df).collect())
    assert [row.log_id for row in actual] == log_ids
