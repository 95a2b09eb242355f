"""Test features against hand-computed values, and the as-of replay against a full recomputation per session."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from daywatch import schemas
from daywatch.operators.features import (
    WindowFrames,
    with_candidate_features,
    build_daily_features,
)
from daywatch.operators.ordering import MIN_SLICE_ROWS_CONF
from daywatch.operators.replay import compute_features_as_of_arrival
from daywatch.operators.sessions import flag_sessions
from daywatch.sources.tables import create_small_table
from tests.made_up import day, make_log, make_session, make_small_catalog

SPARSE_USER_SESSIONS = [
    make_session(
        date=day(-3),
        login_time="09:00:00",
        data_transferred_mb=10.0,
        usb_connected=True,
        login_location="a",
    ),
    make_session(
        date=day(0), login_time="10:00:00", data_transferred_mb=15.0, login_location="a"
    ),
    make_session(
        date=day(0),
        login_time="11:00:00",
        data_transferred_mb=5,
        login_location="b",
        files_accessed="keys.kdbx",
    ),
    make_session(
        date=day(14),
        login_time="02:00:00",
        data_transferred_mb=60.0,
        usb_connected=True,
        login_location="c",
    ),
    make_session(
        date=day(28),
        login_time="03:00:00",
        data_transferred_mb=30.0,
        login_location="a",
        files_accessed="None",
    ),
]


@pytest.mark.parametrize(
    ("frames", "deviations", "usb", "locations"),
    [
        (WindowFrames.ACTIVE_DAYS, [0, 0.5, 5, 3], [1, 1, 2, 2], [1, 2, 3, 3]),
        (WindowFrames.CALENDAR_DAYS, [0, 0.5, 5, 2], [1, 1, 1, 0], [1, 2, 1, 1]),
    ],
)
def test_active_and_calendar_day_frames_for_sparse_user(
    spark, frames, deviations, usb, locations
):
    features_df = build_daily_features(
        make_log(spark, SPARSE_USER_SESSIONS), make_small_catalog(spark), frames
    )
    actual = features_df.orderBy("date").toArrow().to_pydict()
    assert actual["login_hour_deviation"] == deviations
    assert actual["usb_freq_7day"] == usb
    assert actual["distinct_locations_7day"] == locations
    assert actual["files_outside_role_pct"] == [0, 0.5, 0, 0]
    assert actual["data_transfer_zscore"][2] == pytest.approx(1.388730, abs=1e-6)


def test_intraday_features_update_per_record_against_weekday_baseline(spark):
    weekday_sessions = [
        make_session(date=day(offset), login_time="08:00:00")
        for offset in range(-20, 29)
        if offset % 7 < 5
    ]
    weekday_sessions[-1]["login_time"] = "09:00:00"
    today_sessions = [
        make_session(date=day(29), login_time="12:00:00", files_accessed="keys.kdbx"),
        make_session(date=day(29), login_time="03:00:00"),
        make_session(date=day(29), login_time="15:00:00", files_accessed="keys.kdbx"),
        make_session(date=day(29), user_id="newcomer", files_accessed="keys.kdbx"),
    ]
    sessions_df = flag_sessions(
        make_log(spark, weekday_sessions + today_sessions), make_small_catalog(spark)
    )
    actual = (
        compute_features_as_of_arrival(sessions_df, ["log_id"])
        .orderBy("log_id")
        .tail(4)
    )
    # The 30-day calendar window contains 22 weekdays; login hours for the 21 before today sum to 169.
    assert [row.login_hour_deviation for row in actual] == pytest.approx(
        [83 / 22, 106 / 22, 106 / 22, 0]
    )
    assert [row.files_outside_role_pct for row in actual] == [1, 1 / 2, 2 / 3, 1]
    assert [row.data_transfer_zscore is None for row in actual] == [
        False,
        False,
        False,
        True,
    ]


def reference_features(sessions: list[dict]) -> tuple:
    """Return the hour deviation, z-score, USB count and distinct location count for the date of a user's last session."""
    today = sessions[-1]["date"]
    sessions_by_age = defaultdict(list)
    for row in sessions:
        sessions_by_age[(today - row["date"]).days].append(row)
    totals = {
        age: sum(row["data_transferred_mb"] for row in rows)
        for age, rows in sessions_by_age.items()
    }
    first_hours = {
        age: min(int(row["login_time"][:2]) for row in rows)
        for age, rows in sessions_by_age.items()
        if 0 <= age < 30
    }
    week_sessions = [row for age in range(7) for row in sessions_by_age.get(age, [])]
    hour_diff = abs(first_hours[0] - statistics.mean(first_hours.values()))
    offsets = [total - totals[0] for total in totals.values()]
    zscore = (
        -statistics.mean(offsets) / (statistics.stdev(offsets) + 1e-5)
        if len(totals) > 1
        else None
    )
    usb_count = sum(row["usb_connected"] for row in week_sessions)
    location_count = len({row["login_location"] for row in week_sessions})
    return min(hour_diff, 24 - hour_diff), zscore, usb_count, location_count


COMPARED_FEATURES = (
    "login_hour_deviation",
    "data_transfer_zscore",
    "usb_freq_7day",
    "distinct_locations_7day",
)


def assert_matches_reference(actual: tuple, sessions: list[dict]) -> None:
    np.testing.assert_allclose(
        np.array(actual, float),
        np.array(reference_features(sessions), float),
        rtol=1e-6,
        atol=1e-12,
    )


def shuffled_dates() -> list[dict]:
    rng = random.Random(5)
    return [
        make_session(
            date=day(rng.randrange(70)),
            login_time=f"{rng.randrange(24):02}:00:00",
            data_transferred_mb=rng.uniform(-5, 900),
            usb_connected=rng.random() < 0.3,
            login_location=f"place {rng.randrange(25)}",
        )
        for _ in range(400)
    ]


def large_close_totals() -> list[dict]:
    """Return ten sessions per day, with daily totals near 100 GB that differ by hundredths of a megabyte."""
    return [
        make_session(
            date=day(offset), data_transferred_mb=9876.54 + 0.01 * offset * (index == 9)
        )
        for offset in range(4)
        for index in range(10)
    ]


@pytest.mark.parametrize("slice_rows", [1, 1_000_000], ids=["cut", "whole"])
@pytest.mark.parametrize("make_sessions", [shuffled_dates, large_close_totals])
def test_replay_matches_full_recomputation_after_each_session(
    spark, configure, make_sessions, slice_rows
):
    configure({MIN_SLICE_ROWS_CONF: slice_rows})
    sessions = make_sessions()
    replayed_df = compute_features_as_of_arrival(
        flag_sessions(make_log(spark, sessions)), ["log_id"]
    )
    rows = sorted(replayed_df.select("log_id", *COMPARED_FEATURES).collect())
    assert len(rows) == len(sessions)
    for count, row in enumerate(rows, start=1):
        assert_matches_reference(row[1:], sessions[:count])


@pytest.mark.parametrize("make_sessions", [shuffled_dates, large_close_totals])
def test_candidate_features_are_computed_independently_against_history(
    spark, make_sessions
):
    *history, last_session = make_sessions()
    candidates = [
        {**last_session, "record_id": n, "date": date}
        for n, date in enumerate([last_session["date"], day(-9), day(75)])
    ]
    candidates_df = create_small_table(spark, candidates, schemas.LIVE_ACTIVITY)
    actual_df = with_candidate_features(
        candidates_df, make_log(spark, history), make_small_catalog(spark)
    )
    for row, candidate in zip(
        sorted(actual_df.select("record_id", *COMPARED_FEATURES).collect()),
        candidates,
        strict=True,
    ):
        assert_matches_reference(row[1:], [*history, candidate])
