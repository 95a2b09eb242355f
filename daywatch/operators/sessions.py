"""Session-level transformations: flags, durations and validation for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from daywatch.functions.clock import (
    SECONDS_PER_DAY,
    hour_of,
    is_valid_time,
    is_weekend,
    second_of_day,
    make_utc_timestamp,
)
from daywatch.functions.numeric import finite
from daywatch.functions.sql import columns, to_sql_literals, aliased_exprs
from daywatch.functions.text import has_file
from daywatch.operators.lookups import join_stored_lookup
from daywatch.schemas import ACTIVITY_FIELDS

ARRIVAL_ORDER = ("received_at", "record_id")
ODD_HOURS = (23, 0, 1, 2, 3)
SESSION_FEATURES = ("is_odd_hour", "log_data_transferred", "session_duration_mins")


def is_live_activity_table(activity: DataFrame) -> bool:
    """Return whether `activity` comes from a live job's activity table rather than a plain log."""
    return "source_id" in activity.columns


def append_order(activity: DataFrame) -> str:
    """Return the sort expression for append order. In a live table, historical rows have a null arrival time and sort first."""
    return (
        "struct(received_at, source_id AS id)"
        if is_live_activity_table(activity)
        else "log_id"
    )


def time_order(activity: DataFrame) -> list[str]:
    """Return chronological sort keys for a user's sessions. Times sort as strings, nulls last; append order breaks ties."""
    tiebreakers = (
        ["received_at", "source_id"] if is_live_activity_table(activity) else ["log_id"]
    )
    return ["date", "isnull(login_time)", "login_time", *tiebreakers]


def filter_attributable_sessions(activity: DataFrame) -> DataFrame:
    """Keep sessions with a non-null `user_id` and `date`."""
    return activity.filter("user_id IS NOT NULL AND date IS NOT NULL")


def filter_by_user(df: DataFrame, user_id: str) -> DataFrame:
    return df.filter(col("user_id") == user_id)


def ruling_entries(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog to one owner per file, keyed by `files_accessed`. Prefer confidential entries, then the latest."""
    by_file = catalog.filter(has_file("file_name")).groupBy("file_name")
    return by_file.agg(
        *aliased_exprs(entry="max(struct(confidential, entry_id, department))")
    ).selectExpr(
        "file_name AS files_accessed",
        "entry.department AS owner_department",
        "entry.confidential AS confidential",
    )


def flag_sessions(activity: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Add the flags that all features and rules depend on, keeping one row per session.

    Adds `login_hour`, `is_weekend_access`, `file_accessed`, `owner_department`, `confidential`,
    `outside_access`, `usb` and `volume_mb` (null unless the volume is finite). Without a catalog,
    `owner_department` and `confidential` are null.
    """
    if catalog is None:
        enriched = activity.withColumns(
            columns(owner_department="string(NULL)", confidential="boolean(NULL)")
        )
    else:
        enriched = join_stored_lookup(
            activity, catalog, "files_accessed", condense=ruling_entries
        )
    return enriched.withColumns(
        columns(
            login_hour=hour_of("login_time"),
            is_weekend_access=is_weekend("date"),
            file_accessed=has_file("files_accessed").cast("int"),
            outside_access="int(owner_department IS NOT NULL AND owner_department IS DISTINCT FROM department)",
            usb="int(usb_connected IS TRUE)",
            volume_mb=finite("data_transferred_mb"),
        )
    )


def with_durations(activity: DataFrame) -> DataFrame:
    """Add `login_at`, `logout_at`, `overnight` and `session_duration_mins`.

    A logout before the login is on the next day. The length needs two valid times, but no date.
    """
    duration_seconds = f"pmod(_logout - _login, {SECONDS_PER_DAY})"
    return (
        activity.withColumns(
            columns(
                _login=second_of_day("login_time"), _logout=second_of_day("logout_time")
            )
        )
        .withColumns(
            columns(
                login_at=make_utc_timestamp("date", "_login"),
                logout_at=make_utc_timestamp("date", f"_login + {duration_seconds}"),
                overnight="_logout < _login",
                session_duration_mins=f"{duration_seconds} / 60D",
            )
        )
        .drop("_login", "_logout")
    )


def with_session_features(activity: DataFrame) -> DataFrame:
    """Add the `SESSION_FEATURES`. Each is null if its input is an invalid time or a non-finite or non-positive volume."""
    is_odd_hour = f"int(login_hour IN ({to_sql_literals(ODD_HOURS)}))"
    sessions = with_durations(flag_sessions(activity))
    return sessions.withColumns(
        columns(is_odd_hour=is_odd_hour, log_data_transferred="log10(volume_mb)")
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add `reason`, the validation error that prevents scoring a live record, or null if the record is valid."""
    missing_fields = "concat_ws(', ', {})".format(
        ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in ACTIVITY_FIELDS)
    )
    reason = (
        when(expr(f"{missing_fields} <> ''"), expr(f"'missing ' || {missing_fields}"))
        .when(~is_valid_time("login_time"), "login_time is not HH:MM:SS")
        .when(
            finite("data_transferred_mb").isNull(), "data_transferred_mb is not finite"
        )
    )
    return records.withColumn("reason", reason)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep live records with all fourteen required fields, a valid login time and a finite volume."""
    return with_rejection_reason(records).filter("reason IS NULL").drop("reason")


def with_registry_details(activity: DataFrame, employees: DataFrame) -> DataFrame:
    """Enrich sessions with employee registry attributes, which are null for unknown users."""
    registry = employees.selectExpr(
        "user_id",
        "true AS known_user",
        "department AS registry_department",
        "base_location",
        "resignation_date",
    )
    return join_stored_lookup(activity, registry, "user_id").withColumns(
        columns(
            known_user="known_user IS TRUE",
            away_from_base="login_location <> base_location",
        )
    )
