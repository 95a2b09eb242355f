"""Boundary tests for each rule, using hand-computed matching and non-matching sessions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daywatch import schemas
from daywatch.operators import rules
from daywatch.operators.rule_metrics import (
    compute_rule_quality,
    compute_scenario_breakdown,
)
from daywatch.sources.tables import create_small_table
from tests.made_up import INFINITY, NAN, day, make_log, make_session, make_small_catalog

SENSITIVE_FILE_ACCESS = {"files_accessed": "keys.kdbx"}


def assert_rule_boundaries(
    spark,
    rule: Callable[[DataFrame], DataFrame],
    base_fields: dict,
    hits: list[dict],
    misses: list[dict],
):
    """Assert that the rule matches only the base session and the `hits` cases.

    `base_fields` must match at exactly the minimum transfer volume. `hits` and `misses` are overrides applied to it.
    """
    volume_misses = [
        {"data_transferred_mb": mb}
        for mb in (base_fields["data_transferred_mb"] - 0.01, NAN, INFINITY, None)
    ]
    log_df = make_log(
        spark,
        [
            make_session(**base_fields | overrides)
            for overrides in [{}, *hits, *misses, *volume_misses]
        ],
    )
    assert sorted(row.log_id // 10 for row in rule(log_df).collect()) == list(
        range(len(hits) + 1)
    )


def make_login_time_overrides(*times: str) -> list[dict]:
    return [{"login_time": time} for time in times]


def create_employees_df(spark) -> DataFrame:
    return create_small_table(
        spark,
        [{"user_id": "u1", "resignation_date": day(7)}, {"user_id": "u2"}],
        schemas.EMPLOYEES,
    )


def test_odd_hour_downloads(spark):
    assert_rule_boundaries(
        spark,
        lambda log_df: rules.find_odd_hour_downloads(log_df, make_small_catalog(spark)),
        {
            **SENSITIVE_FILE_ACCESS,
            "data_transferred_mb": 600.0,
            "login_time": "23:00:00",
        },
        hits=make_login_time_overrides("00:00:00", "01:30:00", "02:30:00", "03:59:59"),
        misses=[
            *make_login_time_overrides("22:59:59", "04:00:00", "1:00:00"),
            {"files_accessed": "ledger.xlsx"},
        ],
    )


def test_odd_hour_usb_transfers(spark):
    assert_rule_boundaries(
        spark,
        rules.odd_hour_usb_transfers,
        {"usb_connected": True, "data_transferred_mb": 500.0, "login_time": "22:00:00"},
        hits=make_login_time_overrides(
            "23:30:00", "00:00:00", "01:30:00", "02:30:00", "03:30:00", "04:59:59"
        ),
        misses=[
            *make_login_time_overrides("21:59:59", "05:00:00"),
            {"usb_connected": False},
            {"usb_connected": None},
        ],
    )


def test_outside_department_accesses(spark):
    assert_rule_boundaries(
        spark,
        lambda log_df: rules.find_outside_department_accesses(
            log_df, make_small_catalog(spark)
        ),
        {**SENSITIVE_FILE_ACCESS, "data_transferred_mb": 100.0},
        hits=[{"department": None}, {"department": "it"}],
        misses=[
            {"department": "IT"},
            {"department": "IT", "files_accessed": "ledger.xlsx"},
            {"files_accessed": "x"},
        ],
    )


def test_unusual_location_transfers(spark):
    assert_rule_boundaries(
        spark,
        lambda log_df: rules.find_unusual_location_transfers(
            log_df, make_small_catalog(spark)
        ),
        {
            **SENSITIVE_FILE_ACCESS,
            "data_transferred_mb": 300.0,
            "login_location": "Far",
        },
        hits=[{"login_location": "HOME"}],
        misses=[
            *[{"login_location": "Home"}] * 7,
            {"login_location": None},
            {"files_accessed": "ledger.xlsx"},
        ],
    )


def test_resignation_usb_copies(spark):
    assert_rule_boundaries(
        spark,
        lambda log_df: rules.find_resignation_usb_copies(
            log_df, create_employees_df(spark)
        ),
        {"usb_connected": True, "data_transferred_mb": 1000.0, "date": day(0)},
        hits=[{"date": day(7)}],
        misses=[
            {"date": day(-1)},
            {"date": day(8)},
            {"user_id": "u2"},
            {"usb_connected": False},
        ],
    )


def test_registry_violations_and_resignation_windows(spark):
    u1_sessions = [
        make_session(date=day(offset), data_transferred_mb=2.0**i)
        for i, offset in enumerate([-1, 0, 7, 7, 8])
    ]
    log_df = make_log(
        spark,
        [
            *u1_sessions,
            make_session(user_id=None),
            make_session(user_id="U1"),
            make_session(user_id="u2"),
        ],
    )
    violations = sorted(
        rules.find_registry_violations(log_df, create_employees_df(spark))
        .select("log_id", "violation")
        .collect()
    )
    assert violations == [
        (40, "after_resignation"),
        (50, "missing_user"),
        (60, "unknown_user"),
    ]
    windows_df = rules.summarize_resignation_windows(
        log_df, create_employees_df(spark)
    ).select("period", "sessions", "mb_per_active_day")
    assert sorted(windows_df.collect()) == [("before", 1, 1.0), ("final_week", 3, 7.0)]


def test_application_rules_fall_back_from_department_to_default_to_approved_list(spark):
    approved_df = create_small_table(
        spark,
        [{"department": "Finance", "application": "Sheets"}],
        schemas.APPROVED_APPS,
    )
    pdf_apps = [{"application": "Reader"}, {"department": "IT", "application": "Shell"}]
    file_type_apps_df = create_small_table(
        spark, [{"extension": "pdf", **row} for row in pdf_apps], schemas.FILE_TYPE_APPS
    )
    accesses = [
        ("Finance", "a.pdf", "Reader"),
        ("Finance", "a.pdf", "Sheets"),
        ("IT", "a.pdf", "Reader"),
    ]
    accesses += [
        ("IT", "a.pdf", "Shell"),
        ("Finance", "a.zip", "Sheets"),
        ("Finance", "a.zip", "sheets"),
    ]
    log_df = make_log(
        spark,
        [
            make_session(department=dept, files_accessed=file, application_used=app)
            for dept, file, app in accesses
        ],
    )
    assert sorted(
        row.log_id
        for row in rules.find_unapproved_applications(log_df, approved_df).collect()
    ) == [0, 20, 30, 50]
    mismatches_df = rules.find_file_application_mismatches(
        log_df, file_type_apps_df, approved_df
    )
    assert sorted(row.log_id for row in mismatches_df.collect()) == [10, 20, 50]


def test_assigns_most_specific_scenario_and_computes_metrics_per_rule(spark):
    night_fields = {
        **SENSITIVE_FILE_ACCESS,
        "login_time": "01:00:00",
        "data_transferred_mb": 600.0,
    }
    noon_fields = {**SENSITIVE_FILE_ACCESS, "data_transferred_mb": 100.0}
    labelled_cases = [
        (night_fields, 1),
        (noon_fields, 1),
        (noon_fields, 0),
        (noon_fields, None),
        ({}, 1),
        ({}, 1),
    ]
    log_df = make_log(
        spark,
        [make_session(**fields, is_anomaly=label) for fields, label in labelled_cases],
    )
    lookup_tables = (make_small_catalog(spark), create_employees_df(spark))

    scenarios_df = rules.with_scenarios(
        log_df.filter("is_anomaly = 1"), *lookup_tables, rules.usual_locations(log_df)
    )
    shares = {
        row.scenario: row.share_pct
        for row in compute_scenario_breakdown(scenarios_df).collect()
        if row.sessions
    }
    assert shares == {
        "odd_hour_download": 25,
        "outside_dept_access": 25,
        "unmatched": 50,
    }
    quality_df = compute_rule_quality(
        rules.find_scenario_matches(log_df, *lookup_tables), log_df
    ).filter("hits > 0")
    assert sorted(
        quality_df.select("scenario", "hits", "precision", "recall").collect()
    ) == [
        ("any", 4, 2 / 3, 0.5),
        ("odd_hour_download", 1, 1.0, 0.25),
        ("outside_dept_access", 4, 2 / 3, 0.5),
    ]
