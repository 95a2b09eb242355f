"""Threat rules that flag suspicious individual sessions, independently of any model.

Each rule filters the log before joining, so lookups run on only a small set of candidate sessions.
Labels and reported file sensitivity are ignored; the catalog is the source of truth for confidentiality.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from daywatch.functions.sql import columns, literal, to_sql_literals, aliased_exprs
from daywatch.functions.text import file_extension, has_file
from daywatch.operators.lookups import join_stored_lookup, join_computed_lookup
from daywatch.operators.sessions import ODD_HOURS, flag_sessions

# Ordered from most to least specific. A session that matches several is attributed to the first.
SCENARIOS = (
    "resignation_usb",
    "odd_hour_download",
    "odd_hour_usb",
    "unusual_location",
    "outside_dept_access",
)


@dataclass(frozen=True)
class Thresholds:
    """Per-scenario thresholds: minimum transfer volume in megabytes, plus any hour or day limits."""

    resignation_usb_mb: float = 1000.0
    odd_hour_download_mb: float = 600.0
    odd_hour_usb_mb: float = 500.0
    unusual_location_mb: float = 300.0
    outside_dept_access_mb: float = 100.0
    download_hours: tuple[int, ...] = ODD_HOURS
    usb_hours: tuple[int, ...] = (22, 23, 0, 1, 2, 3, 4)
    final_days: int = 7

    def volume(self, scenario: str) -> float:
        return float(getattr(self, f"{scenario}_mb"))

    def condition(self, scenario: str) -> str:
        """Return the SQL predicate that matches flagged sessions to the scenario."""
        predicates = {
            "resignation_usb": f"usb_connected AND datediff(resignation_date, date) BETWEEN 0 AND {self.final_days}",
            "odd_hour_download": f"confidential AND login_hour IN ({to_sql_literals(self.download_hours)})",
            "odd_hour_usb": f"usb_connected AND login_hour IN ({to_sql_literals(self.usb_hours)})",
            "unusual_location": "confidential AND login_location <> usual_location",
            "outside_dept_access": "confidential AND outside_access = 1",
        }
        return (
            f"volume_mb >= {literal(self.volume(scenario))} AND {predicates[scenario]}"
        )


DEFAULT_THRESHOLDS = Thresholds()


def _filter_large_transfers(
    activity: DataFrame, catalog: DataFrame | None, min_volume_mb: float
) -> DataFrame:
    """Return flagged sessions of at least `min_volume_mb`. Filtering on the raw column allows Parquet predicate pushdown."""
    return flag_sessions(
        activity.filter(f"data_transferred_mb >= {literal(min_volume_mb)}"), catalog
    )


def _select_hits(
    candidates: DataFrame, condition: str, *evidence_exprs: str
) -> DataFrame:
    return candidates.filter(condition).selectExpr(
        "log_id",
        "user_id",
        "date",
        *evidence_exprs,
        "files_accessed",
        "data_transferred_mb",
    )


def get_resigned_employees(employees: DataFrame) -> DataFrame:
    return employees.filter("resignation_date IS NOT NULL").select(
        "user_id", "resignation_date"
    )


def usual_locations(activity: DataFrame) -> DataFrame:
    """Return each user's most frequent login location, breaking ties lexicographically."""
    by_user_location = activity.filter(
        "user_id IS NOT NULL AND login_location IS NOT NULL"
    ).groupBy("user_id", "login_location")
    most_frequent = "min(struct(-count AS rarity, login_location)).login_location"
    return (
        by_user_location.count()
        .groupBy("user_id")
        .agg(*aliased_exprs(usual_location=most_frequent))
    )


def find_odd_hour_downloads(
    activity: DataFrame, catalog: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find late-night bulk downloads of confidential files."""
    candidates = _filter_large_transfers(
        activity, catalog, thresholds.odd_hour_download_mb
    )
    return _select_hits(
        candidates, thresholds.condition("odd_hour_download"), "login_hour"
    )


def find_outside_department_accesses(
    activity: DataFrame, catalog: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find large transfers of confidential files owned by another department."""
    candidates = _filter_large_transfers(
        activity, catalog, thresholds.outside_dept_access_mb
    )
    return _select_hits(
        candidates,
        thresholds.condition("outside_dept_access"),
        "department",
        "owner_department",
    )


def find_unusual_location_transfers(
    activity: DataFrame,
    catalog: DataFrame,
    location_lookup: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find large confidential transfers outside the user's `usual_location`, which is derived from the log by default."""
    location_lookup = (
        usual_locations(activity) if location_lookup is None else location_lookup
    )
    large_transfers = _filter_large_transfers(
        activity, catalog, thresholds.unusual_location_mb
    )
    candidates = join_computed_lookup(large_transfers, location_lookup, "user_id")
    return _select_hits(
        candidates,
        thresholds.condition("unusual_location"),
        "login_location",
        "usual_location",
        "ip_address",
    )


def odd_hour_usb_transfers(
    activity: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find large late-night transfers made with a USB drive connected."""
    candidates = _filter_large_transfers(activity, None, thresholds.odd_hour_usb_mb)
    return _select_hits(candidates, thresholds.condition("odd_hour_usb"), "login_hour")


def find_resignation_usb_copies(
    activity: DataFrame,
    employees: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find very large USB copies in a resigning employee's final week."""
    candidates = join_stored_lookup(
        _filter_large_transfers(activity, None, thresholds.resignation_usb_mb),
        get_resigned_employees(employees),
        "user_id",
    )
    days_left = "datediff(resignation_date, date) AS days_left"
    return _select_hits(
        candidates,
        thresholds.condition("resignation_usb"),
        "resignation_date",
        days_left,
    )


def with_scenarios(
    sessions: DataFrame,
    catalog: DataFrame,
    employees: DataFrame,
    location_lookup: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the `scenarios` that each session matches, most specific first."""
    enriched = join_computed_lookup(
        join_stored_lookup(
            flag_sessions(sessions, catalog),
            get_resigned_employees(employees),
            "user_id",
        ),
        location_lookup,
        "user_id",
    )
    match_exprs = ", ".join(
        f"IF({thresholds.condition(scenario)}, '{scenario}', NULL)"
        for scenario in SCENARIOS
    )
    return enriched.selectExpr(
        *sessions.columns, f"array_compact(array({match_exprs})) AS scenarios"
    )


def find_scenario_matches(
    activity: DataFrame,
    catalog: DataFrame,
    employees: DataFrame,
    location_lookup: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Evaluate all five rules in one pass and return matching sessions with their `scenarios`, most specific first."""
    location_lookup = (
        usual_locations(activity) if location_lookup is None else location_lookup
    )
    candidates = activity.filter(
        f"data_transferred_mb >= {literal(min(map(thresholds.volume, SCENARIOS)))}"
    )
    return with_scenarios(
        candidates, catalog, employees, location_lookup, thresholds
    ).filter("size(scenarios) > 0")


def _filter_application_sessions(activity: DataFrame) -> DataFrame:
    return activity.filter("department IS NOT NULL AND application_used IS NOT NULL")


def find_unapproved_applications(
    activity: DataFrame, approved_apps: DataFrame
) -> DataFrame:
    """Find sessions whose application is not approved for their department."""
    approved_lookup = approved_apps.selectExpr(
        "department", "application AS application_used"
    )
    sessions = join_stored_lookup(
        _filter_application_sessions(activity),
        approved_lookup,
        ["department", "application_used"],
        "left_anti",
    )
    return sessions.select(
        "log_id", "user_id", "date", "department", "application_used"
    )


def _collect_application_sets(
    table: DataFrame, keys: list[str], name: str
) -> DataFrame:
    return table.groupBy(*keys).agg(collect_set("application").alias(name))


def find_file_application_mismatches(
    activity: DataFrame, file_type_apps: DataFrame, approved_apps: DataFrame
) -> DataFrame:
    """Find sessions that opened a file with an application not expected for its type.

    The expected applications are the department's own for that file type, falling back to the
    type's defaults and then to all of the department's approved applications.
    """
    lookups = {
        "own": (
            file_type_apps.filter("department IS NOT NULL"),
            ["extension", "department"],
        ),
        "by_default": (file_type_apps.filter("department IS NULL"), ["extension"]),
        "approved": (approved_apps, ["department"]),
    }
    sessions = _filter_application_sessions(activity).filter(has_file("files_accessed"))
    sessions = sessions.withColumn("extension", file_extension("files_accessed"))
    for name, (lookup_df, join_keys) in lookups.items():
        sessions = join_stored_lookup(
            sessions,
            lookup_df,
            join_keys,
            condense=partial(_collect_application_sets, keys=join_keys, name=name),
        )
    return sessions.filter(
        f"array_contains(coalesce({', '.join(lookups)}), application_used) IS NOT TRUE"
    ).select(
        "log_id",
        "user_id",
        "date",
        "department",
        "files_accessed",
        "extension",
        "application_used",
    )


def find_registry_violations(activity: DataFrame, employees: DataFrame) -> DataFrame:
    """Find sessions with a null user ID, an unregistered user, or a date after the user's resignation."""
    registry = employees.selectExpr("user_id", "true AS registered", "resignation_date")
    violation = """CASE WHEN user_id IS NULL THEN 'missing_user'
                        WHEN registered IS NULL THEN 'unknown_user'
                        WHEN date > resignation_date THEN 'after_resignation' END"""
    return (
        join_stored_lookup(activity, registry, "user_id")
        .selectExpr(
            "log_id",
            "user_id",
            "date",
            "name",
            f"{violation} AS violation",
            "resignation_date",
        )
        .filter("violation IS NOT NULL")
    )


def summarize_resignation_windows(
    activity: DataFrame,
    employees: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return two summary rows per resigned employee, even with no sessions: their `final_week` and the period `before` it."""
    resigned_employees = get_resigned_employees(employees)
    period = f"IF(datediff(resignation_date, date) <= {thresholds.final_days}, 'final_week', 'before')"
    totals = (
        join_stored_lookup(
            flag_sessions(activity), resigned_employees, "user_id", "inner"
        )
        .filter("date <= resignation_date")
        .groupBy("user_id", *aliased_exprs(period=period))
        .agg(
            *aliased_exprs(
                active_days="count(DISTINCT date)",
                sessions="count(*)",
                usb_sessions="sum(usb)",
                total_mb="sum(volume_mb)",
            )
        )
    )
    return (
        resigned_employees.selectExpr(
            "user_id",
            "explode(array('before', 'final_week')) AS period",
            "resignation_date",
        )
        .join(totals, ["user_id", "period"], "left")
        .fillna(0)
        .withColumns(columns(mb_per_active_day="try_divide(total_mb, active_days)"))
    )
