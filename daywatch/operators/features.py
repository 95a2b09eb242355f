"""The six behaviour features, which compare each user-day with the same user's other days.

All windows here run over daily profiles, so a window partition has at most one row per calendar day,
regardless of the account's session count.
"""

from enum import Enum

from pyspark.sql import DataFrame

from daywatch import schemas
from daywatch.functions.clock import circular_hour_diff, is_weekend
from daywatch.functions.numeric import safe_ratio, zscore
from daywatch.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    columns,
    aliased_exprs,
    over,
)
from daywatch.operators.lookups import join_computed_lookup, restrict_to_users
from daywatch.operators.profiles import (
    USER_DAY_KEYS,
    build_daily_profiles,
    profiles_of,
    aggregate_visits,
)
from daywatch.operators.sessions import flag_sessions

BASELINE_DAYS = 30
WEEK_DAYS = 7


class WindowFrames(Enum):
    """Whether rolling windows count active days or calendar days. Results differ for users with inactive days."""

    ACTIVE_DAYS = "ROWS"
    CALENDAR_DAYS = "RANGE"

    def last(self, days: int, until: str = "CURRENT ROW") -> str:
        return _user_date_window(
            f"{self.value} BETWEEN {days - 1} PRECEDING AND {until}"
        )


def _user_date_window(frame: str) -> str:
    return over(["user_id"], ["date"], frame)


def with_baseline_features(days: DataFrame) -> DataFrame:
    """Add the four features derived from a day's totals and its `usual_hour`, `mean_mb` and `std_mb` baselines."""
    return days.withColumns(
        columns(
            login_hour_deviation=circular_hour_diff(
                "earliest_login_hour", "usual_hour"
            ),
            data_transfer_zscore=zscore("total_mb", "mean_mb", "std_mb"),
            is_weekend_access=is_weekend("date"),
            files_outside_role_pct=safe_ratio("outside_accesses", "file_accesses"),
        )
    )


def with_features(
    profiles: DataFrame,
    frames: WindowFrames = WindowFrames.ACTIVE_DAYS,
    look_ahead: bool = True,
) -> DataFrame:
    """Add the six features to daily profiles.

    If `look_ahead` is true, the volume baseline covers the user's full history. Otherwise it covers
    only the days up to and including the current row.
    """
    baseline_window = _user_date_window(
        UNBOUNDED_FRAME if look_ahead else CUMULATIVE_FRAME
    )
    week_window = frames.last(WEEK_DAYS)
    days = profiles.withColumns(
        columns(
            usual_hour=f"avg(earliest_login_hour) {frames.last(BASELINE_DAYS)}",
            mean_mb=f"avg(total_mb) {baseline_window}",
            std_mb=f"stddev_samp(total_mb) {baseline_window}",
            usb_freq_7day=f"sum(usb_count) {week_window}",
            distinct_locations_7day=f"size(array_distinct(flatten(collect_list(locations) {week_window})))",
        )
    )
    return with_baseline_features(days)


def build_features_from_profiles(
    profiles: DataFrame,
    frames: WindowFrames = WindowFrames.ACTIVE_DAYS,
    look_ahead: bool = True,
) -> DataFrame:
    """Build the twelve-column features table from daily profiles."""
    return with_features(profiles, frames, look_ahead).selectExpr(
        *schemas.FEATURES.names
    )


def compute_changed_features(profiles: DataFrame) -> DataFrame:
    """Compute features for days with an `is_changed` profile in their rolling window. Other days change only in z-score."""
    is_affected = f"any(is_changed) {WindowFrames.ACTIVE_DAYS.last(BASELINE_DAYS)}"
    return (
        with_features(profiles)
        .withColumns(columns(affected=is_affected))
        .filter("affected")
    )


def build_daily_features(
    activity: DataFrame,
    catalog: DataFrame,
    frames: WindowFrames = WindowFrames.ACTIVE_DAYS,
    look_ahead: bool = True,
    order: str | None = None,
) -> DataFrame:
    """Build features for every user-day from raw sessions. `order` overrides the default append order."""
    return build_features_from_profiles(
        build_daily_profiles(flag_sessions(activity, catalog), order),
        frames,
        look_ahead,
    )


def _volume_moments(direction: str) -> str:
    """Build SQL for the count, mean and sum of squared deviations of daily totals before (ASC) or after (DESC) a day."""
    window = over(["user_id"], [f"date {direction}"], PRECEDING_FRAME)
    return f"""struct(count(total_mb) {window} AS days, coalesce(avg(total_mb) {window}, 0D) AS mean,
                      coalesce(var_pop(total_mb) {window} * count(total_mb) {window}, 0D) AS squares)"""


def _merge_moments(a: str, b: str) -> str:
    """Build SQL that merges the moments of two sets of days. Sums of squares are only added, avoiding cancellation error."""
    weight = f"coalesce(try_divide({b}.days, {a}.days + {b}.days), 0D)"
    delta = f"({b}.mean - {a}.mean)"
    return f"""struct({a}.days + {b}.days AS days, {a}.mean + {delta} * {weight} AS mean,
                      {a}.squares + {b}.squares + {delta} * {delta} * {a}.days * {weight} AS squares)"""


def _summarize_history_by_day(visits: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the history for each user-day in `records`. Days with no logged activity have null totals."""
    requested_days = (
        records.selectExpr(*USER_DAY_KEYS).distinct().selectExpr("*", "true AS asked")
    )
    days = profiles_of(
        visits.unionByName(requested_days, allowMissingColumns=True), asked="any(asked)"
    )
    prior_window = WindowFrames.CALENDAR_DAYS.last(BASELINE_DAYS, until="1 PRECEDING")
    week_window = WindowFrames.CALENDAR_DAYS.last(WEEK_DAYS)
    history_stats = days.select(
        *USER_DAY_KEYS,
        "asked",
        *aliased_exprs(
            logged="struct(total_mb, file_accesses, outside_accesses, earliest_login_hour)",
            days_before=_volume_moments("ASC"),
            days_after=_volume_moments("DESC"),
            earlier_hours=f"coalesce(sum(earliest_login_hour) {prior_window}, 0)",
            earlier_hour_days=f"count(earliest_login_hour) {prior_window}",
            week_usb=f"coalesce(sum(usb_count) {week_window}, 0)",
            week_locations=f"array_distinct(flatten(collect_list(locations) {week_window}))",
        ),
    )
    return history_stats.filter("asked")


def with_candidate_features(
    records: DataFrame, activity: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add calendar-day window features to each valid record, as if it were the only one appended to the log.

    The history is aggregated once per requested user-day, and each record then updates that aggregate
    in constant time, avoiding O(records * history) work.
    """
    visits = restrict_to_users(
        aggregate_visits(flag_sessions(activity, catalog)), records
    )
    days = (
        join_computed_lookup(
            flag_sessions(records, catalog),
            _summarize_history_by_day(visits, records),
            USER_DAY_KEYS,
        )
        .withColumns(
            columns(
                other_days=_merge_moments("days_before", "days_after"),
                total_mb="coalesce(logged.total_mb, 0D) + volume_mb",
                file_accesses="coalesce(logged.file_accesses, 0) + file_accessed",
                outside_accesses="coalesce(logged.outside_accesses, 0) + outside_access",
                earliest_login_hour="least(logged.earliest_login_hour, login_hour)",
                usb_freq_7day="week_usb + usb",
                distinct_locations_7day="size(week_locations) + int(!array_contains(week_locations, login_location))",
            )
        )
        .withColumns(
            columns(
                baseline=_merge_moments(
                    "other_days", "struct(1 AS days, total_mb AS mean, 0D AS squares)"
                )
            )
        )
        .withColumns(
            columns(
                usual_hour="(earlier_hours + earliest_login_hour) / (earlier_hour_days + 1)",
                mean_mb="baseline.mean",
                std_mb="sqrt(try_divide(baseline.squares, baseline.days - 1))",
            )
        )
    )
    return with_baseline_features(days).selectExpr(
        *records.columns, *schemas.FEATURE_NAMES
    )


def compute_current_baselines(profiles: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute each user's baselines as of their latest day. `extra_aggs` adds named SQL aggregates over the user's days."""
    profiles_with_age = profiles.withColumns(
        columns(age=f"datediff(max(date) {over(['user_id'])}, date)")
    )
    week_filter = f"FILTER (WHERE age < {WEEK_DAYS})"
    return profiles_with_age.groupBy("user_id").agg(
        *aliased_exprs(
            **extra_aggs,
            active_days="count(*)",
            last_date="max(date)",
            mean_daily_mb="avg(total_mb)",
            std_daily_mb="stddev_samp(total_mb)",
            mean_login_hour_30day=f"avg(earliest_login_hour) FILTER (WHERE age < {BASELINE_DAYS})",
            usb_freq_7day=f"sum(usb_count) {week_filter}",
            distinct_locations_7day=f"size(array_distinct(flatten(collect_list(locations) {week_filter})))",
        )
    )
