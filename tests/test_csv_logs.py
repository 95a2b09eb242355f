"""Tests for CSV log ingestion. All lines are synthetic, and malformed ones are intentional."""

import pytest

from daywatch import schemas
from daywatch.operators.features import build_daily_features
from daywatch.plans.ingestion import build_feature_files, import_logs, load_lines
from daywatch.queries.features import load_activity_csv, quarantined_csv_lines
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import (
    DataFolder,
    read_activity,
    read_alerts,
    read_catalog,
    create_small_table,
)
from tests.comparing import assert_same_rows
from tests.made_up import csv_line, day, make_log, make_session

HEADER = ",".join([*schemas.ACTIVITY_FIELDS, "is_anomaly"])
BASE_LINE = csv_line(make_session())

VALID_LINES = {
    BASE_LINE + ",1": {"is_anomaly": 1},
    BASE_LINE: {},
    BASE_LINE + ',""': {},
    BASE_LINE.replace("Ada Quill", 'Ada "Q" Quill'): {"name": 'Ada "Q" Quill'},
    csv_line(make_session(name=' "Ada", 😀 ', role="")): {
        "name": ' "Ada", 😀 ',
        "role": None,
    },
    csv_line(make_session(files_accessed='a,"' * 5000)): {
        "files_accessed": 'a,"' * 5000
    },
    csv_line(make_session(files_accessed="None", login_time="25:61")): {
        "files_accessed": "None",
        "login_time": "25:61",
    },
    csv_line(make_session(data_transferred_mb="+2.5E3")): {
        "data_transferred_mb": 2500.0
    },
    csv_line(make_session(usb_connected="TRUE", date="")): {
        "usb_connected": True,
        "date": None,
    },
}
INVALID_LINES = {
    " ": "1 fields",
    BASE_LINE + ",0,spare": "16 fields",
    BASE_LINE.rpartition(",")[0]: "13 fields",
    BASE_LINE + ',"0': "unclosed quote",
    ',"': "unclosed quote",
    BASE_LINE + ",2": "unfit is_anomaly",
    csv_line(make_session(date="2025-02-30")): "unfit date",
    csv_line(make_session(usb_connected="1")): "unfit usb_connected",
    **{
        csv_line(make_session(data_transferred_mb=mb)): "unfit data_transferred_mb"
        for mb in ("nan", "1e999", " 5", "5d")
    },
}


def test_lines_are_loaded_quarantined_or_dropped_idempotently(spark, tmp_path):
    raw_lines = [*VALID_LINES, *INVALID_LINES, HEADER, '"user_id","name"', ""]
    rows = [
        {"line_id": line_id, "source_file": "a.csv", "line": line}
        for line_id, line in enumerate(raw_lines)
    ]
    lines = create_small_table(spark, rows, schemas.ACTIVITY_CSV_LINES)
    load_lines(lines, str(tmp_path))
    loaded = load_lines(lines, str(tmp_path))

    assert [row.asDict() for row in sorted(loaded.activity.collect())] == [
        {
            "line_id": line_id,
            "source_file": "a.csv",
            "is_anomaly": None,
            **make_session(**overrides),
        }
        for line_id, overrides in enumerate(VALID_LINES.values())
    ]
    assert sorted(
        (row.line, row.reason) for row in loaded.quarantine.collect()
    ) == sorted(INVALID_LINES.items())


def test_every_sample_data_line_is_loaded_or_quarantined(spark, sample_dir):
    lines = DataFolder(spark, sample_dir)["activity_csv_lines"].filter(
        "line <> '' AND NOT startswith(line, 'user_id,')"
    )
    loaded = load_activity_csv(spark, sample_dir)
    quarantined = quarantined_csv_lines(spark, sample_dir)
    assert_same_rows(
        loaded.select("line_id").union(quarantined.select("line_id")),
        lines.select("line_id"),
    )


@pytest.fixture
def csv_logs(tmp_path, configure) -> list[dict]:
    """Write three CSV files to `tmp_path/logs`, configure small input partitions, and return the sessions written."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    sessions = [
        make_session(
            user_id=f"#u{n % 3}",
            date=day(n % 11),
            name=f' "Zoë", {n} \\',
            role=None,
            data_transferred_mb=n / 7,
        )
        for n in range(300)
    ]
    (tmp_path / "logs").mkdir()
    for name, file_sessions in (
        ("a", sessions[:20]),
        ("b", sessions[20:250]),
        ("c", sessions[250:]),
    ):
        text = "\r\n".join([HEADER, *map(csv_line, file_sessions), "cut,off"])
        (tmp_path / "logs" / f"{name}.csv").write_text(
            text, encoding="utf-8-sig", newline=""
        )
    return sessions


def test_features_built_from_csv_logs_round_trip_through_csv(
    spark, tmp_path, odd_dir, csv_logs
):
    catalog_path = f"{odd_dir}/file_catalog.parquet"
    features_df = build_feature_files(
        spark, f"{tmp_path}/logs", catalog_path, f"{tmp_path}/out"
    )

    unlabelled_df = make_log(spark, [{**row, "is_anomaly": None} for row in csv_logs])
    assert_same_rows(
        features_df,
        build_daily_features(unlabelled_df, read_catalog(spark, catalog_path)),
    )
    assert_same_rows(read_features(spark, f"{tmp_path}/out/features"), features_df)
    assert spark.read.parquet(f"{tmp_path}/out/sessions/table=quarantine").count() == 3


def test_import_assigns_unique_log_ids_in_input_order(spark, tmp_path, csv_logs):
    import_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/out")
    rows = sorted(
        read_activity(spark, f"{tmp_path}/out/activity_log.parquet").collect()
    )
    assert [row.name for row in rows] == [row["name"] for row in csv_logs]
    assert len({row.log_id for row in rows}) == len(rows)


def test_read_alerts_supports_csv(spark, tmp_path):
    line = "2026-04-06 17:26:03,u1,Ada Quill,Finance,Clerk,2026-04-06,,High,Shell,keys.kdbx,0.0,,1.0"
    (tmp_path / "alerts.csv").write_text(f"{','.join(schemas.ALERTS.names)}\n{line}\n")
    (alert,) = read_alerts(spark, f"{tmp_path}/alerts.csv").collect()
    assert (
        alert.date,
        alert.risk_score,
        alert.files_outside_pct,
        alert.alert_timestamp.second,
    ) == (day(0), None, 1, 3)
