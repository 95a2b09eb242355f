"""Test batch job outputs, reruns and handling of missing inputs."""

import json
from collections import defaultdict
from html.parser import HTMLParser
from pathlib import Path

import pytest

from daywatch import schemas
from daywatch.models.store import load_model, save_model
from daywatch.operators.payloads import payload_pieces
from daywatch.plans import exploration, reporting, scoring
from daywatch.plans.features import build_features
from daywatch.queries.reporting import render_incident_documents
from daywatch.queries.sql import build_statement
from daywatch.sources.incremental import AppendTable
from daywatch.sources.tables import (
    read_activity,
    read_alerts,
    read_table,
    create_small_table,
    write_table,
)
from daywatch.sources.user_folders import UserFolder
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    HOT_USER,
    INFINITY,
    NAN,
    day,
    make_log_rows,
    make_received_at,
    make_session,
    write_parquet,
)


@pytest.fixture(scope="module")
def log(odd_dir) -> str:
    return f"{odd_dir}/activity_log.parquet"


@pytest.fixture(scope="module")
def catalog(odd_dir) -> str:
    return f"{odd_dir}/file_catalog.parquet"


@pytest.fixture(scope="module")
def features(spark, log, catalog, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("features"))
    build_features(spark, log, catalog, path)
    return path


@pytest.fixture(scope="module")
def scored(spark, features, odd_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("scored"))
    scoring.score_features(spark, features, odd_dir, path, "autoencoder")
    return path


def run_reference_sql(name: str, data_dir: str, order_by: str = "ALL") -> list[dict]:
    return run_sql(
        f"SELECT * FROM ({build_statement(name)}) ORDER BY {order_by}", data_dir
    ).to_pylist()


def read_json_lines(directory: Path) -> list[dict]:
    """Read a directory's JSON Lines records in file order. `int` rejects NaN and Infinity, which are not valid JSON."""
    lines = (
        line
        for file in sorted(directory.rglob("part-*"))
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line, parse_constant=int) for line in lines]


def test_feature_job_overwrites_table_and_returns_summary(
    spark, odd_dir, log, catalog, tmp_path
):
    write_table(spark.range(3), str(tmp_path))
    summary = build_features(spark, log, catalog, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        run_sql(build_statement("build_daily_features"), odd_dir),
    )
    (counters,), means = run_reference_sql(
        "dashboard_counters", odd_dir
    ), run_reference_sql("feature_means_by_label", odd_dir)
    assert (summary.user_days, summary.anomalous_days) == (
        counters["user_days"],
        counters["anomalous_days"],
    )
    assert summary.normal_means == {row["feature"]: row["normal_mean"] for row in means}
    assert summary.anomalous_means == {
        row["feature"]: row["anomalous_mean"] for row in means
    }


def test_missing_inputs_raise_errors(spark, odd_dir, catalog, features, tmp_path):
    missing_path = f"{tmp_path}/absent"
    output_path = f"{tmp_path}/output"
    for job in (
        lambda: build_features(spark, missing_path, catalog, output_path),
        lambda: scoring.score_features(
            spark, missing_path, odd_dir, output_path, "autoencoder"
        ),
        lambda: scoring.score_features(spark, features, missing_path, output_path),
        lambda: reporting.list_users(spark, missing_path),
    ):
        with pytest.raises(FileNotFoundError, match="absent"):
            job()
    with pytest.raises(LookupError, match="Several models"):
        load_model(spark, odd_dir)
    assert not Path(output_path).exists()


def test_read_rejects_missing_required_columns_but_accepts_partition_columns(
    spark, log, tmp_path
):
    sessions_df = read_activity(spark, log).filter(f"date = '{day(1)}'")
    write_table(sessions_df.drop("log_id", "role"), f"{tmp_path}/lacking")
    with pytest.raises(ValueError, match="lacks log_id, role"):
        read_activity(spark, f"{tmp_path}/lacking")
    write_table(sessions_df, f"{tmp_path}/by day", "date")
    assert_same_rows(read_activity(spark, f"{tmp_path}/by day"), sessions_df)


def test_alerts_appended_in_batches_round_trip_through_csv(spark, tmp_path):
    # Synthetic names that CSV serialization could corrupt.
    names = [
        "None",
        " padded ",
        'Jo "JJ", Venn',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "c\rd",
    ]
    names += ["#É😀", '""', " "]
    alerts = [
        {
            "alert_timestamp": make_received_at(n),
            "name": name,
            "date": day(n),
            "risk_score": n / 3,
            "data_zscore": -INFINITY,
        }
        for n, name in enumerate(names)
    ]
    sparse_alert = {"alert_timestamp": make_received_at(0), "risk_level": "High"}
    lossy_alert = {
        **sparse_alert,
        "alert_timestamp": make_received_at(0).replace(microsecond=999_999),
        "name": "",
        "risk_score": NAN,
    }
    for batch in (alerts[:3], [], [*alerts[3:], alerts[0], lossy_alert]):
        source_path = write_parquet(
            tmp_path / f"{len(batch)}.parquet", batch, schemas.ALERTS
        )
        exported_df = reporting.export_alert_csv(spark, source_path, f"{tmp_path}/log")
    assert_same_rows(
        exported_df,
        create_small_table(spark, [*alerts, alerts[0], sparse_alert], schemas.ALERTS),
    )
    csv_contents = [
        file.read_text(encoding="utf-8") for file in (tmp_path / "log").glob("*.csv")
    ]
    assert all(
        text.startswith(",".join(schemas.ALERTS.names) + "\n") for text in csv_contents
    )
    assert "\n2026-04-06 12:00:00,,,,,,,High,,,,,\n" in "".join(csv_contents)


def test_readme_example_runs(spark, odd_dir, log, tmp_path, capsys):
    save_model(spark, load_model(spark, odd_dir, "autoencoder"), str(tmp_path))
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = readme.split("```python")[1].split("```")[0]
    exec(
        example.replace("data/activity_log.parquet", log).replace(
            "run/model", str(tmp_path)
        ),
        {},
    )
    assert "risk_level" in capsys.readouterr().out


def test_recalibration_saves_separate_model(spark, odd_dir, features, tmp_path):
    row = scoring.recalibrate(
        spark, features, odd_dir, str(tmp_path), "autoencoder"
    ).first()
    original = load_model(spark, odd_dir, "autoencoder")
    recalibrated = load_model(spark, str(tmp_path))
    assert (
        recalibrated.detector == original.detector
        and recalibrated.calibration != original.calibration
    )
    assert (recalibrated.calibration.score_min, recalibrated.calibration.score_max) == (
        row.new_min,
        row.new_max,
    )


def test_normal_record_is_low_risk_and_large_night_transfer_is_high_risk(
    spark, odd_dir, catalog, tmp_path
):
    weekday_sessions = [
        make_session(date=day(n), data_transferred_mb=4.0 + n % 3)
        for n in range(40)
        if n % 7 < 5
    ]
    history_path = write_parquet(
        tmp_path / "log.parquet", make_log_rows(weekday_sessions), schemas.ACTIVITY_LOG
    )

    def get_risk_level(**overrides) -> str:
        body = json.dumps(make_session(date=day(42), **overrides), default=str)
        return (
            scoring.evaluate_request(
                spark, body, history_path, catalog, odd_dir, "autoencoder"
            )
            .first()
            .risk_level
        )

    assert get_risk_level() == "Low"
    assert (
        get_risk_level(
            login_time="02:15:00", files_accessed="keys.kdbx", data_transferred_mb=12500
        )
        == "High"
    )
    with pytest.raises(ValueError, match="login_time"):
        get_risk_level(login_time="2:15")


@pytest.mark.parametrize("kept_by_live_job", [False, True])
def test_alert_backfill_is_idempotent(
    spark, odd_dir, log, scored, tmp_path, kept_by_live_job
):
    alerts_path = f"{tmp_path}/alerts"
    existing_df = read_alerts(spark, f"{odd_dir}/alert_log.parquet").filter(
        "user_id IS NULL"
    )
    if kept_by_live_job:
        AppendTable(spark, alerts_path, schemas.ALERTS).append(existing_df, 0)
    for _ in range(2):
        scoring.backfill_alerts(spark, scored, log, alerts_path)

    alerts_df = spark.read.parquet(alerts_path).drop("batch")
    assert alerts_df.columns == schemas.ALERTS.names
    assert (
        alerts_df.filter("user_id IS NULL").count()
        == kept_by_live_job * existing_df.count()
    )
    backfilled_df = alerts_df.filter(
        "user_id IS NOT NULL AND alert_timestamp IS NOT NULL"
    ).drop("alert_timestamp")
    assert_same_rows(
        backfilled_df, run_sql(build_statement("backfill_alerts"), odd_dir)
    )


def test_exploration_overwrites_all_tables(spark, odd_dir, log, tmp_path):
    for name in exploration.TABLES:
        write_parquet(
            tmp_path / name / "stale.parquet",
            [{"stale": 1}],
            schemas.schema(stale=schemas.INT),
        )
    exploration.explore(spark, log, str(tmp_path))
    for name in exploration.TABLES.keys() - {"session_description"}:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"),
            run_sql(build_statement(name), odd_dir),
        )


def test_alert_feed_is_sorted_newest_first_and_preserves_null_fields(
    spark, odd_dir, tmp_path
):
    feed_df = reporting.export_alert_feed(
        spark, f"{odd_dir}/alert_log.parquet", str(tmp_path)
    )
    exported_alerts = read_json_lines(tmp_path)
    expected_ranks = [
        row["feed_rank"] for row in run_reference_sql("alert_feed", odd_dir)
    ]
    assert (
        [alert["feed_rank"] for alert in exported_alerts]
        == [row.feed_rank for row in feed_df.collect()]
        == expected_ranks
    )
    assert all(list(alert) == feed_df.columns for alert in exported_alerts)
    assert {alert["risk_score"] for alert in exported_alerts} == {100.0, None}


def test_alert_feed_is_empty_when_alert_table_is_missing(spark, tmp_path):
    assert reporting.export_alert_feed(
        spark, f"{tmp_path}/absent", f"{tmp_path}/feed"
    ).isEmpty()


def test_user_list_is_sorted_and_unknown_user_has_empty_timeline(
    spark, odd_dir, log, catalog, features
):
    user_ids = [row.user_id for row in reporting.list_users(spark, features).collect()]
    assert user_ids == sorted(user_ids)
    assert reporting.look_up_user(
        spark, "nobody' OR ''='", log, catalog, odd_dir, "autoencoder"
    ).isEmpty()


def test_payload_chunks_contain_all_sessions_in_order(
    spark, odd_dir, log, scored, tmp_path
):
    chunks_df = payload_pieces(
        read_table(spark, scored, schemas.SCORED_DAYS), read_activity(spark, log), 50
    )
    folder = UserFolder(spark, str(tmp_path))
    folder.write(chunks_df)

    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(read_json_lines(tmp_path), key=lambda chunk: chunk["piece"]):
        assert len(chunk["raw_sessions"]) <= 50
        assert all(
            list(row) == schemas.ACTIVITY_LOG.names for row in chunk["raw_sessions"]
        )
        assert (
            (chunk["piece"] == 0)
            == bool(chunk["metadata"])
            == bool(chunk["daily_activity"])
        )
        actual[chunk["user_id"]] += [
            (row["log_id"], row["data_transferred_mb"]) for row in chunk["raw_sessions"]
        ]
    for row in run_reference_sql("ordered_sessions", odd_dir, "place"):
        expected[row["user_id"]].append((row["log_id"], row["volume_mb"]))
    assert actual == expected
    session_count = (
        folder.read(chunks_df.schema, HOT_USER)
        .selectExpr("sum(size(raw_sessions))")
        .first()[0]
    )
    assert session_count == len(expected[HOT_USER])


def test_reports_include_top_risk_days_and_anomalous_sessions(
    spark, odd_dir, log, scored, tmp_path
):
    reports_df = reporting.write_incident_reports(spark, scored, log, str(tmp_path))
    for section in ("top_risk_days", "anomalous_sessions"):
        section_df = reports_df.selectExpr("user_id", f"inline({section})")
        assert_same_rows(
            section_df, run_sql(build_statement(f"report_{section}"), odd_dir)
        )


def test_single_user_run_overwrites_only_that_users_report(
    spark, log, scored, tmp_path, configure
):
    output_path = tmp_path / "reports"
    rescored_path = f"{tmp_path}/rescored"
    assert (
        reporting.write_incident_reports(
            spark, scored, log, str(output_path), "u2"
        ).count()
        == 1
    )
    reporting.write_incident_reports(spark, scored, log, str(output_path))
    before = {report["user_id"]: report for report in read_json_lines(output_path)}

    configure({"spark.sql.shuffle.partitions": 3})
    write_table(spark.read.parquet(scored).filter(f"date < '{day(20)}'"), rescored_path)
    (updated_report,) = reporting.write_incident_reports(
        spark, rescored_path, log, str(output_path), "u1"
    ).collect()
    after = read_json_lines(output_path)
    assert (
        len(after) == len(before)
        and updated_report.active_days < before["u1"]["active_days"]
    )
    assert [
        report["user_id"] for report in after if report != before[report["user_id"]]
    ] == ["u1"]
    with pytest.raises(reporting.UnknownUserError, match="nobody"):
        reporting.write_incident_reports(spark, scored, log, str(output_path), "nobody")


class HtmlTextParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.tags, self.texts = [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)

    def handle_data(self, text):
        self.texts.append(text)


def test_incident_documents_are_complete_for_all_users_and_escape_html(spark, odd_dir):
    pages = {
        row.user_id: HtmlTextParser(row.document)
        for row in render_incident_documents(spark, odd_dir).collect()
    }
    reports = run_reference_sql("incident_reports", odd_dir)
    assert pages.keys() == {report["user_id"] for report in reports}
    for report in reports:
        page = pages[report["user_id"]]
        assert {"Summary", "Peak days", "Anomalous sessions", "Sign-off"} <= set(
            page.texts
        )
        assert f"{report['overall_level']} RISK" in "".join(page.texts)
        assert f"{report['max_score']:.2f} out of 100" in "".join(page.texts)
    for row in run_reference_sql("report_top_risk_days", odd_dir):
        assert str(row["date"]) in pages[row["user_id"]].texts
    for row in run_reference_sql("report_anomalous_sessions", odd_dir):
        assert row["session_time"] in pages[row["user_id"]].texts
    assert (
        "<script>&%s" in pages["one-day"].texts
        and "script" not in pages["one-day"].tags
    )
