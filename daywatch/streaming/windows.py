"""Streaming jobs that aggregate records by day, by sliding seven-day window and by alert event."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, datediff, lit, when, window
from pyspark.sql.types import StructType

from daywatch import schemas
from daywatch.functions.clock import utc_date, make_utc_timestamp
from daywatch.functions.sql import aliased_exprs
from daywatch.operators.alerts import EVENT_COLUMNS, aggregate_alert_events
from daywatch.operators.features import WEEK_DAYS
from daywatch.operators.lookups import build_user_filter
from daywatch.operators.profiles import (
    DAILY_SUM_EXPRS,
    MERGE_TOTALS_EXPRS,
    USER_DAY_KEYS,
)
from daywatch.operators.sessions import filter_valid_records, flag_sessions
from daywatch.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from daywatch.sources.incremental import AppendTable, MergeTable, StateTable
from daywatch.sources.storage import list_complete_versions
from daywatch.sources.tables import create_empty_table, read_catalog, create_small_table
from daywatch.streaming.base import (
    QUARANTINED_RECORDS,
    RecordJob,
    StreamJob,
    WriteAction,
)

# A date closes at 00:00 UTC this many days after it begins: the day itself plus a one-day grace period.
CLOSES_AFTER_DAYS = 2
_LATE_REASON = "received after its day closed"

_DAY_TOTALS = schema(
    user_id=STRING,
    date=DATE,
    **{**dict.fromkeys(DAILY_SUM_EXPRS, BIGINT), "total_mb": DOUBLE},
    earliest_login_hour=INT,
)
_DAY_LOCATION_TOTALS = schemas.extend_schema(_DAY_TOTALS, login_location=STRING)
CLOSED_DAYS = schemas.extend_schema(_DAY_TOTALS, distinct_locations=INT)
WEEKLY_WINDOWS = schema(
    user_id=STRING,
    window_start=DATE,
    window_end=DATE,
    sessions=BIGINT,
    total_mb=DOUBLE,
    usb_freq_7day=BIGINT,
    distinct_locations_7day=INT,
)
ALERT_EVENTS = schemas.extend_schema(
    StructType([schemas.ALERTS[name] for name in EVENT_COLUMNS]),
    first_alert_at=TIMESTAMP,
    last_alert_at=TIMESTAMP,
    alert_count=BIGINT,
)


def _is_closed(as_of_date: Column) -> Column:
    return coalesce(datediff(as_of_date, "date") >= CLOSES_AFTER_DAYS, lit(False))


def _aggregate_day_profiles(location_totals: DataFrame) -> DataFrame:
    """Roll up totals per user, day and location into one row per user and day."""
    return location_totals.groupBy(*USER_DAY_KEYS).agg(
        *aliased_exprs(**MERGE_TOTALS_EXPRS, distinct_locations="int(count(*))")
    )


@dataclass(kw_only=True)
class DailyProfilesJob(RecordJob):
    """Write each user-day to `profiles` when it closes; records received after their day closed go to `late`.

    Days close based on *receipt* time. An event-time watermark would let one future-dated record
    close the day for all users, and would silently drop late records. The open days and the clock
    are therefore stored in small state tables, versioned by batch. A record received on time is
    counted even if its file lands after its day closed: the existing user-day row is then updated.

    If `input_ends` is set, a run finishes by flushing the open days to `last_profiles`. If more
    records arrive, the next batch retracts those rows and reopens their days.
    """

    catalog: str
    input_ends: bool = False

    @property
    def profiles(self) -> MergeTable:
        return self._merge_table("profiles", CLOSED_DAYS, *USER_DAY_KEYS)

    @property
    def last_profiles(self) -> AppendTable:
        return self._append_table("last_profiles", CLOSED_DAYS)

    @property
    def late(self) -> AppendTable:
        return self._append_table("late", QUARANTINED_RECORDS)

    @property
    def _open_days(self) -> StateTable:
        return self._state_table("open_days", _DAY_LOCATION_TOTALS)

    @property
    def _closed_days(self) -> MergeTable:
        return self._merge_table("closed_days", _DAY_LOCATION_TOTALS)

    @property
    def _clock(self) -> StateTable:
        return self._state_table("clock", schema(today=DATE))

    def _dates_around(
        self, records: DataFrame, batch: int
    ) -> tuple[datetime.date | None, datetime.date | None]:
        """Return the latest receipt date before and after this batch."""
        previous_clock = self._clock.read(batch - 1).selectExpr(
            "today", "today AS before"
        )
        receipt_dates = records.select(utc_date("received_at").alias("today"))
        return (
            previous_clock.unionByName(receipt_dates, allowMissingColumns=True)
            .selectExpr("max(before)", "max(today)")
            .first()
        )

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        previous_date, latest_date = self._dates_around(records, batch)
        records = records.withColumn(
            "reason", when(_is_closed(utc_date("received_at")), _LATE_REASON)
        )
        on_time_sessions = flag_sessions(
            records.filter("reason IS NULL"), read_catalog(self.spark, self.catalog)
        )
        location_totals = (
            on_time_sessions.select(
                *USER_DAY_KEYS,
                "login_location",
                *aliased_exprs(**DAILY_SUM_EXPRS, earliest_login_hour="login_hour"),
            )
            .unionByName(self._open_days.read(batch - 1))
            .groupBy(*USER_DAY_KEYS, "login_location")
            .agg(*aliased_exprs(**MERGE_TOTALS_EXPRS))
        )
        if self.last_profiles.has("end"):
            self.last_profiles.append(
                create_empty_table(self.spark, CLOSED_DAYS), "end"
            )
        is_closed = _is_closed(lit(latest_date))
        closed_totals = location_totals.filter(is_closed)
        if (
            previous_date is not None
            and (
                delayed_user_filter := build_user_filter(
                    on_time_sessions.filter(_is_closed(lit(previous_date)))
                )
            ).slots
        ):
            reopened_totals = self._closed_days.read(
                batch - 1, delayed_user_filter
            ).join(closed_totals, list(USER_DAY_KEYS), "left_semi")
            closed_totals = (
                closed_totals.unionByName(reopened_totals)
                .groupBy(*USER_DAY_KEYS, "login_location")
                .agg(*aliased_exprs(**MERGE_TOTALS_EXPRS))
            )
        return [
            lambda: self.late.append(records.filter("reason IS NOT NULL"), batch),
            lambda: self.profiles.merge(_aggregate_day_profiles(closed_totals), batch),
            lambda: self._closed_days.merge(location_totals.filter(is_closed), batch),
            lambda: self._open_days.append(location_totals.filter(~is_closed), batch),
            lambda: self._clock.append(
                create_small_table(
                    self.spark, [{"today": latest_date}], self._clock.schema
                ),
                batch,
            ),
        ]

    def finish(self) -> None:
        batches = (
            list_complete_versions(self.spark, f"{self._open_days.path}/batch")
            if self.input_ends
            else []
        )
        if batches:
            self.last_profiles.append(
                _aggregate_day_profiles(self._open_days.read(batches[-1])), "end"
            )

    def result(self) -> DataFrame:
        return self.profiles.read().unionByName(self.last_profiles.read())


@dataclass(kw_only=True)
class WeeklyWindowsJob(StreamJob):
    """Maintain one current row in `weeks` for each user and seven-day window with an accepted record.

    Lateness is unbounded, so windows never expire; a batch updates only the windows its records fall in.
    """

    @property
    def weeks(self) -> MergeTable:
        return self._merge_table("weeks", WEEKLY_WINDOWS, "user_id", "window_start")

    def stream(self) -> DataFrame:
        records = self._without_copies(
            filter_valid_records(self._read(schemas.LIVE_ACTIVITY)), "record_id"
        )
        return (
            records.groupBy(
                "user_id",
                window(make_utc_timestamp("date"), f"{WEEK_DAYS} days", "1 day"),
            )
            .agg(
                *aliased_exprs(
                    sessions="count(*)",
                    total_mb="sum(data_transferred_mb)",
                    usb_freq_7day="count_if(usb_connected)",
                    distinct_locations_7day="size(collect_set(login_location))",
                )
            )
            .withColumns(
                {
                    "window_start": utc_date("window.start"),
                    "window_end": utc_date("window.end") - 1,
                }
            )
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        self.weeks.merge(rows, batch)

    def result(self) -> DataFrame:
        return self.weeks.read()


@dataclass(kw_only=True)
class AlertDeduplicationJob(StreamJob):
    """Deduplicate a stream of alerts into one row per event in `events`, with no time limit between duplicates."""

    @property
    def events(self) -> MergeTable:
        return self._merge_table("events", ALERT_EVENTS, *EVENT_COLUMNS)

    def stream(self) -> DataFrame:
        return aggregate_alert_events(self._read(schemas.ALERTS))

    def process(self, rows: DataFrame, batch: int) -> None:
        self.events.merge(rows, batch)

    def result(self) -> DataFrame:
        return self.events.read()
