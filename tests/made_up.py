"""Test data builders. All people, addresses, files and data corruption here are synthetic."""

import csv
import io
import json
import random
import shutil
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daywatch import schemas
from daywatch.sources.tables import build_catalog, create_small_table

MONDAY = date(2026, 4, 6)
NAN, INFINITY = float("nan"), float("inf")
HOT_USER = "SVC-SYNC"

DEFAULT_SESSION = {
    "user_id": "u1",
    "name": "Ada Quill",
    "department": "Finance",
    "role": "Clerk",
    "date": MONDAY,
    "login_time": "09:00:00",
    "logout_time": "10:00:00",
    "files_accessed": "ledger.xlsx",
    "file_sensitivity": "internal",
    "data_transferred_mb": 5.0,
    "usb_connected": False,
    "login_location": "Home, Land",
    "ip_address": "192.0.2.1",
    "application_used": "Sheets",
}

_EDGE_CASE_VALUES = {
    "user_id": ["U1", "u1 ", ""],
    "name": ["  Émile  van Straße ", " ", "", 'Jo "JJ", <b>Venn</b>', "😀 Smile"],
    "department": ["IT", "Research & Design", "finance", ""],
    "role": ["Chief, Acting", ""],
    "login_time": [
        "9:05:00",
        "09:05",
        "24:10:00",
        " 09:00:00",
        "",
        "00:00:00",
        "23:59:59",
        "٠٩:00:00",
    ],
    "logout_time": ["00:15:00", "25:00:00", "09:00:00"],
    "files_accessed": [
        "None",
        "",
        "keys.kdbx",
        "payroll.xlsx",
        "both.pdf",
        "README",
        "a.b.PDF",
        "😀" * 30,
        "x" * 3000,
    ],
    "data_transferred_mb": [
        0.0,
        -1.0,
        NAN,
        INFINITY,
        -INFINITY,
        100.0,
        300.0,
        500.0,
        600.0,
        1000.0,
        8123.45,
    ],
    "usb_connected": [True],
    "login_location": [
        "HOME, LAND",
        "Home, Land ",
        "A Very Far Place Indeed, Elsewhere",
        "",
    ],
    "ip_address": ["2001:db8::1", "junk", ""],
    "application_used": ["sheets", "Shell", "Reader", "A Long Application Name"],
}


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def make_session(**overrides) -> dict:
    return {**DEFAULT_SESSION, **overrides}


def make_log_rows(sessions: list[dict]) -> list[dict]:
    """Assign each session a `log_id` in input order and default `is_anomaly` to 0."""
    return [
        {"log_id": 10 * i, "is_anomaly": 0, **row} for i, row in enumerate(sessions)
    ]


def make_log(spark: SparkSession, sessions: list[dict]) -> DataFrame:
    return create_small_table(spark, make_log_rows(sessions), schemas.ACTIVITY_LOG)


def make_small_catalog(spark: SparkSession) -> DataFrame:
    return build_catalog(spark, {"Finance": ["ledger.xlsx"]}, {"IT": ["keys.kdbx"]})


def make_received_at(offset: int, hour: int = 12) -> datetime:
    return datetime.combine(day(offset), datetime.min.time(), UTC) + timedelta(
        hours=hour
    )


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue()


def make_sessions_with_threats(num_users: int = 60, num_days: int = 120) -> list[dict]:
    """Generate ten sessions per user per weekday; about 3% are large transfers with another threat indicator."""
    rng, sessions = random.Random(3), []
    threat_indicators = [
        {"login_time": "02:00:00"},
        {"login_time": "23:00:00", "usb_connected": True},
        {"files_accessed": "keys.kdbx"},
        {"login_location": "Far, Away"},
    ]
    for user, offset in product(range(num_users), range(num_days)):
        num_sessions = 10 if offset % 7 < 5 else int(rng.random() < 0.05)
        for _ in range(num_sessions):
            row = make_session(
                user_id=f"u{user}",
                date=day(offset),
                login_time=f"{7 + user % 3 + rng.randrange(9):02}:00:00",
                data_transferred_mb=rng.expovariate(1 / 7),
            )
            if rng.random() < 0.03:
                row.update(
                    rng.choice(threat_indicators),
                    is_anomaly=1,
                    data_transferred_mb=rng.uniform(100, 3500),
                )
            sessions.append(row)
    return make_log_rows(sessions)


def _make_edge_case_session(rng: random.Random, offset: int) -> dict:
    """Generate a session that may be a threat or have null or edge-case fields. About a third belong to `HOT_USER`."""
    row = make_session(
        user_id=HOT_USER if rng.random() < 1 / 3 else f"u{rng.randrange(14)}",
        date=day(offset + (rng.randrange(-40, 9) if rng.random() < 0.1 else 0)),
        login_time=f"{rng.randrange(6, 20):02}:{rng.choice([0, 30]):02}:00",
        logout_time=f"{rng.randrange(24):02}:{rng.randrange(60):02}:{rng.randrange(60):02}",
        data_transferred_mb=round(rng.lognormvariate(2, 1), 2),
    )
    if rng.random() < 0.08:
        row["login_time"] = f"{rng.choice([21, 22, 23, 0, 3, 4, 5]):02}:10:00"
        row["files_accessed"] = rng.choice(["keys.kdbx", "payroll.xlsx"])
        row["data_transferred_mb"] = rng.choice(
            [99.99, 100.0, 300.0, 500.0, 600.0, 1000.0, 4321.0]
        )
        row["usb_connected"] = rng.random() < 0.6
    for field in row:
        if rng.random() < 0.015:
            row[field] = None
        elif field in _EDGE_CASE_VALUES and rng.random() < 0.1:
            row[field] = rng.choice(_EDGE_CASE_VALUES[field])
    return row


def _make_edge_case_log(rng: random.Random) -> list[dict]:
    sessions = [_make_edge_case_session(rng, i // 25) for i in range(1500)]
    for row in sessions:
        is_large = (row["data_transferred_mb"] or 0) >= 300
        row["is_anomaly"] = (
            None
            if rng.random() < 0.1
            else int(rng.random() < (0.8 if is_large else 0.02))
        )
    sessions += sessions[:20]
    sessions += [
        make_session(user_id="one-day", name="<script>&%s"),
        make_session(user_id="undated", date=None),
    ]
    sessions += [
        make_session(user_id="steady", date=day(offset), data_transferred_mb=0.1)
        for offset in range(9)
    ]
    sessions += [
        make_session(user_id="timeless", date=day(offset), login_time="09:00:00\n")
        for offset in range(3)
    ]
    return make_log_rows(sessions)


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    records = [
        {
            "record_id": record_id,
            "received_at": make_received_at(60 + i // 30, hour=i % 30 // 2),
        }
        | _make_edge_case_session(rng, 60 + i // 30)
        for i, record_id in enumerate(rng.sample(range(5000), 300))
    ]
    new_user_session = make_session(user_id="new", date=day(61))
    records += [
        {"record_id": 6000 + i, "received_at": make_received_at(61), **new_user_session}
        for i in range(2)
    ]
    return records + records[::15]


def _make_edge_case_alerts(rng: random.Random) -> list[dict]:
    alerts = [
        {
            **make_session(
                user_id=rng.choice([HOT_USER, "u1", None]),
                name=rng.choice(["Ada Quill", None]),
            ),
            "alert_timestamp": (
                make_received_at(rng.randrange(-90, -60))
                if rng.random() < 2 / 3
                else make_received_at(-70)
            ),
            "risk_level": "High",
            "risk_score": rng.choice([100.0, NAN, None]),
            "login_hour_dev": 1.5,
            "data_zscore": rng.choice([2.0, INFINITY, None]),
            "files_outside_pct": rng.choice([0.0, 0.5, NAN]),
        }
        for _ in range(120)
    ]
    return alerts + alerts[:5]


def _make_lookup_tables() -> dict[str, tuple[list[dict], StructType]]:
    def make_table(schema: StructType, *rows: tuple) -> tuple[list[dict], StructType]:
        return [dict(zip(schema.names, row)) for row in rows], schema

    resignation_dates = {
        HOT_USER: day(66),
        "u1": day(30),
        "u2": day(55),
        "never-seen": day(10),
    }
    employees = [
        {
            **make_session(user_id=user_id),
            "base_location": "Home, Land",
            "resignation_date": resignation_dates.get(user_id),
        }
        for user_id in (HOT_USER, "never-seen", *(f"u{i}" for i in range(12)))
    ]
    return {
        "employees": (employees, schemas.EMPLOYEES),
        "file_catalog": make_table(
            schemas.FILE_CATALOG,
            (1, "ledger.xlsx", "IT", False),
            (2, "ledger.xlsx", "Finance", False),
            (3, "keys.kdbx", "IT", True),
            (4, "payroll.xlsx", "Finance", True),
            (5, "both.pdf", "IT", True),
            (6, "both.pdf", "Finance", False),
            (7, "None", "IT", True),
            (8, "unused.txt", "IT", False),
        ),
        "approved_apps": make_table(
            schemas.APPROVED_APPS,
            ("Finance", "Sheets"),
            ("Finance", "Sheets"),
            ("Finance", "Reader"),
            ("IT", "Shell"),
        ),
        "file_type_apps": make_table(
            schemas.FILE_TYPE_APPS,
            ("xlsx", None, "Sheets"),
            ("xlsx", "IT", "Shell"),
            *[("pdf", None, "Reader")] * 2,
        ),
    }


def write_edge_case_tables(
    output_dir: Path, models_from: str, empty: bool = False
) -> str:
    """Write all input tables in random row order. If `empty` is set, only the model tables contain rows."""
    rng = random.Random(7)
    log = _make_edge_case_log(rng)
    lines = [",".join([*schemas.ACTIVITY_FIELDS, "is_anomaly"]), ""]
    lines += [
        csv_line(_make_edge_case_session(rng, n // 10))
        + rng.choice([",0", ",1", ",", ""])
        for n in range(300)
    ]
    lines += [line[: rng.randrange(len(line))] for line in lines[2:30]]
    bodies = [
        json.dumps(_make_edge_case_session(rng, 60 + n // 10), default=str)
        for n in range(60)
    ] + ["[]", "{", None]
    requests = [
        {"request_id": n, "received_at": make_received_at(60 + n // 10), "body": body}
        for n, body in enumerate(bodies)
    ]
    tables = {
        "activity_log": (log, schemas.ACTIVITY_LOG),
        "live_activity": (_make_edge_case_records(rng), schemas.LIVE_ACTIVITY),
        "alert_log": (_make_edge_case_alerts(rng), schemas.ALERTS),
        "activity_requests": (requests + requests[::9], schemas.ACTIVITY_REQUESTS),
        "activity_csv_lines": (
            [
                {"line_id": n, "source_file": f"{n % 3}.csv", "line": line}
                for n, line in enumerate(lines)
            ],
            schemas.ACTIVITY_CSV_LINES,
        ),
        **_make_lookup_tables(),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            [] if empty else rng.sample(rows, len(rows)),
            schema,
        )
    for name in ("risk_models", "forest_trees"):
        shutil.copyfile(f"{models_from}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)
