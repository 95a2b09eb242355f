"""Aggregate sessions into one profile per user and day.

Aggregation has two stages. Sessions with the same user, day, reported identity and location are
first pre-aggregated into *visits*. This stage reads every raw row, so it uses only fixed-width
aggregates and runs as a map-side hash aggregate, reducing a hot key to a few rows per day per task.
Visits are then shuffled once by user, and the daily profile and all downstream windows reuse that
partitioning. Visit tables can be unioned directly, which is how the live jobs maintain their history.
"""

from pyspark.sql import DataFrame

from daywatch.functions.numeric import safe_ratio
from daywatch.functions.sql import columns, aliased_exprs
from daywatch.operators.ordering import with_running_totals, repartition_by_keys
from daywatch.operators.sessions import (
    append_order,
    filter_attributable_sessions,
    flag_sessions,
    is_live_activity_table,
)

USER_DAY_KEYS = ("user_id", "date")
REPORTED_IDENTITY_COLUMNS = ("name", "department", "role")

# Maps each daily total to the expression summed over flagged sessions.
DAILY_SUM_EXPRS = {
    "sessions": "1L",
    "total_mb": "coalesce(volume_mb, 0D)",
    "usb_count": "usb",
    "file_accesses": "file_accessed",
    "outside_accesses": "outside_access",
}

# Expressions that merge a day's partial aggregates.
MERGE_TOTALS_EXPRS = {
    **{name: f"sum({name})" for name in DAILY_SUM_EXPRS},
    "earliest_login_hour": "min(earliest_login_hour)",
}

# Counts the sessions that came from live records in a union of historical and live visits.
LIVE_RECORD_COUNT_SQL = "sum(IF(first_seen.received_at IS NULL, 0, sessions))"

PROFILE_COLUMNS = (
    "user_id",
    *REPORTED_IDENTITY_COLUMNS,
    "date",
    *MERGE_TOTALS_EXPRS,
    "locations",
    "is_anomaly",
)


def aggregate_visits(
    sessions: DataFrame, order: str | None = None, **extra_aggs: str
) -> DataFrame:
    """Aggregate flagged sessions into visits. `extra_aggs` adds named SQL aggregates over each visit's sessions.

    `first_seen` is the minimum of `order` within a visit. `order` defaults to the append order.
    """
    return (
        filter_attributable_sessions(sessions)
        .groupBy(*USER_DAY_KEYS, *REPORTED_IDENTITY_COLUMNS, "login_location")
        .agg(
            *aliased_exprs(
                first_seen=f"min({order or append_order(sessions)})",
                **{name: f"sum({expr})" for name, expr in DAILY_SUM_EXPRS.items()},
                earliest_login_hour="min(login_hour)",
                is_anomaly="max(is_anomaly)",
                **extra_aggs,
            )
        )
    )


def aggregate_historical_visits(sessions: DataFrame) -> DataFrame:
    """Aggregate a stored log into visits that can be unioned with live visits. Null arrival times sort first."""
    first_seen = (
        "first_seen"
        if is_live_activity_table(sessions)
        else "struct(timestamp(NULL) AS received_at, first_seen AS id)"
    )
    return aggregate_visits(sessions).withColumns(columns(first_seen=first_seen))


def live_visits(sessions: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate flagged live records into unlabelled visits, using arrival order for `first_seen`."""
    unlabelled = sessions.withColumns(columns(is_anomaly="int(NULL)"))
    return aggregate_visits(
        unlabelled, "struct(received_at, record_id AS id)", **extra_aggs
    )


def profiles_of(visits: DataFrame, rows: int = 0, **extra_aggs: str) -> DataFrame:
    """Aggregate visits into one profile per user-day, taking the first non-null name, department and role.

    `extra_aggs` adds named SQL aggregates over each day's visits. `rows` is the approximate visit count,
    used to size partitions; pass it when it is cheap to obtain.
    """
    return (
        repartition_by_keys(visits, ["user_id"], rows)
        .groupBy(*USER_DAY_KEYS)
        .agg(
            *aliased_exprs(
                **{
                    name: f"min_by({name}, IF({name} IS NULL, NULL, first_seen))"
                    for name in REPORTED_IDENTITY_COLUMNS
                },
                **MERGE_TOTALS_EXPRS,
                locations="sort_array(collect_set(login_location))",
                is_anomaly="max(is_anomaly)",
                **extra_aggs,
            )
        )
        .selectExpr(*PROFILE_COLUMNS, *extra_aggs)
    )


def build_daily_profiles(sessions: DataFrame, order: str | None = None) -> DataFrame:
    """Build one profile per user-day from flagged sessions."""
    return profiles_of(aggregate_visits(sessions, order))


def compute_transfer_baselines(activity: DataFrame) -> DataFrame:
    """Compute each user's daily transfer volume statistics over their active days."""
    sessions = flag_sessions(filter_attributable_sessions(activity))
    daily_totals = sessions.groupBy(*USER_DAY_KEYS).agg(
        *aliased_exprs(total_mb=f"sum({DAILY_SUM_EXPRS['total_mb']})")
    )
    return daily_totals.groupBy("user_id").agg(
        *aliased_exprs(
            active_days="count(*)",
            first_date="min(date)",
            last_date="max(date)",
            mean_daily_mb="avg(total_mb)",
            std_daily_mb="stddev_samp(total_mb)",
            max_daily_mb="max(total_mb)",
        )
    )


def compute_running_day_totals(sessions: DataFrame) -> DataFrame:
    """Compute running totals per user-day in `log_id` order, up to and including each session."""
    totals = with_running_totals(
        filter_attributable_sessions(sessions),
        USER_DAY_KEYS,
        ["log_id"],
        sums=DAILY_SUM_EXPRS,
        minima={"earliest_login_hour": "login_hour"},
    )
    return totals.withColumn(
        "files_outside_role_pct", safe_ratio("outside_accesses", "file_accesses")
    ).selectExpr(
        "log_id",
        *USER_DAY_KEYS,
        *DAILY_SUM_EXPRS,
        "files_outside_role_pct",
        "earliest_login_hour",
    )
