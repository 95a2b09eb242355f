"""Tests that records ingested by the live job appear in every downstream job that reads its tables."""

import gzip
import json
from operator import itemgetter
from pathlib import Path

import pytest

from daywatch import schemas
from daywatch.operators.console import build_all_timelines
from daywatch.operators.ordering import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from daywatch.plans import reporting, review
from daywatch.plans.features import build_features
from daywatch.queries.sql import build_statement
from daywatch.sources.tables import create_small_table
from daywatch.streaming.intake import history_to_activity_rows
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import HOT_USER, day, make_log, make_session


@pytest.fixture(scope="module")
def inputs(odd_dir, tmp_path_factory) -> dict[str, str]:
    tables = {
        "source": "live_activity",
        "history": "activity_log",
        "catalog": "file_catalog",
    }
    paths = {name: f"{odd_dir}/{table}.parquet" for name, table in tables.items()}
    return {
        **paths,
        "model": odd_dir,
        "model_type": "autoencoder",
        "output": str(tmp_path_factory.mktemp("live")),
    }


@pytest.fixture(scope="module")
def live(spark, inputs) -> dict[str, str]:
    review.ingest_and_review(spark, **inputs)
    return {name: f"{inputs['output']}/{name}" for name in ("activity", "features")} | {
        "model": inputs["model"]
    }


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_rerun_is_idempotent_and_payloads_and_reports_include_live_records(
    spark, odd_dir, inputs, live
):
    expected = run_sql(build_statement("ingest_and_review_activity"), odd_dir)
    assert_same_rows(review.ingest_and_review(spark, **inputs), expected)

    chunks = sorted(
        read_json_records(Path(inputs["output"], "payloads")),
        key=itemgetter("user_id", "piece"),
    )
    expected_rows = expected.sort_by(
        [("user_id", "ascending"), ("position", "ascending")]
    ).to_pylist()
    written_keys = [
        (row["origin"], row["source_id"])
        for chunk in chunks
        for row in chunk["raw_sessions"]
    ]
    assert written_keys == [(row["origin"], row["source_id"]) for row in expected_rows]
    reports = read_json_records(Path(inputs["output"], "reports"))
    assert sorted(report["user_id"] for report in reports) == sorted(
        {row["user_id"] for row in expected_rows}
    )
    assert [report["name"] for report in reports if report["user_id"] == "new"] == [
        "Ada Quill"
    ]


def test_large_log_payloads_are_compressed_and_complete(
    spark, inputs, live, configure, tmp_path
):
    configure({"spark.daywatch.plainPayloadRows": 10})
    reporting.export_payloads(
        spark, f"{inputs['output']}/scored", live["activity"], str(tmp_path)
    )
    compressed_parts = [file.read_bytes() for file in tmp_path.rglob("part-*")]
    lines = [
        line for part in compressed_parts for line in gzip.decompress(part).splitlines()
    ]
    expected = read_json_records(Path(inputs["output"], "payloads"))
    sort_key = itemgetter("user_id", "piece")
    assert sorted(map(json.loads, lines), key=sort_key) == sorted(
        expected, key=sort_key
    )
    assert sum(map(len, compressed_parts)) < sum(map(len, lines)) / 5


@pytest.mark.parametrize("slice_rows", [1, 1_000_000], ids=["cut", "whole"])
def test_timelines_avoid_sort_merge_join_and_leave_unscored_days_null(
    spark, configure, capsys, slice_rows
):
    configure(
        {
            MIN_SLICE_ROWS_CONF: slice_rows,
            TASK_ROWS_CONF: 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    log_df = history_to_activity_rows(
        make_log(spark, [make_session(date=day(i // 3)) for i in range(12)])
    )
    scores = {-1: 5.0, 1: 10.0, 3: 30.0}
    scored_days = [
        make_session(date=day(offset), risk_score=score)
        for offset, score in scores.items()
    ]
    timelines_df = build_all_timelines(
        log_df, create_small_table(spark, scored_days, schemas.SCORED_DAYS)
    )
    timelines_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    expected = [(10 * i, i + 1, scores.get(i // 3)) for i in range(12)]
    assert (
        sorted(timelines_df.select("source_id", "position", "risk_score").collect())
        == expected
    )


def test_feature_and_timeline_jobs_include_appended_records(
    spark, odd_dir, inputs, live, tmp_path
):
    build_features(spark, live["activity"], inputs["catalog"], str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        run_sql(build_statement("upsert_live_features"), odd_dir),
    )

    timeline_df = reporting.look_up_user(
        spark, HOT_USER, live["activity"], inputs["catalog"], odd_dir, "autoencoder"
    )
    columns = ["origin", "source_id", "position", "risk_score"]
    sql = f"SELECT {', '.join(columns)} FROM ({build_statement('ingest_and_review_activity')}) WHERE user_id = '{HOT_USER}'"
    assert_same_rows(timeline_df.select(columns), run_sql(sql, odd_dir))


def test_fresh_report_overwrites_only_target_user_document(spark, live, tmp_path):
    def refresh_and_read_documents(user_id: str, model_type: str) -> dict[str, str]:
        assert (
            review.fresh_report(
                spark, user_id, **live, output=str(tmp_path), model_type=model_type
            ).count()
            == 1
        )
        return {
            record["user_id"]: record["document"]
            for record in read_json_records(tmp_path)
        }

    refresh_and_read_documents("new", "autoencoder")
    before, after = (
        refresh_and_read_documents("u1", model_type)
        for model_type in ("autoencoder", "isolation_forest")
    )
    assert (
        len(read_json_records(tmp_path)) == 2
        and after["new"] == before["new"]
        and after["u1"] != before["u1"]
    )


@pytest.mark.parametrize("job", [review.fresh_payload, review.fresh_report])
def test_raises_on_unknown_user_or_missing_table(spark, live, tmp_path, job):
    job_kwargs = {**live, "output": str(tmp_path), "model_type": "autoencoder"}
    with pytest.raises(reporting.UnknownUserError, match="undated"):
        job(spark, "undated", **job_kwargs)
    assert job(
        spark, "nobody", **job_kwargs, unknown_ok=True
    ).isEmpty() and not read_json_records(tmp_path)
    with pytest.raises(FileNotFoundError, match="absent"):
        job(
            spark,
            "u1",
            **job_kwargs | {"activity": f"{tmp_path}/absent"},
            unknown_ok=True,
        )
