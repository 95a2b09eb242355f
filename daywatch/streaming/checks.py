"""Streaming jobs that join records to stored lookup tables and append the results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from daywatch import schemas
from daywatch.functions.clock import utc_date
from daywatch.operators import rules
from daywatch.operators.lookups import (
    join_computed_lookup,
    restrict_to_users,
    build_user_filter,
)
from daywatch.operators.profiles import USER_DAY_KEYS
from daywatch.operators.sessions import (
    filter_attributable_sessions,
    flag_sessions,
    with_registry_details,
)
from daywatch.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, schema
from daywatch.sources.incremental import AppendTable, MergeTable
from daywatch.sources.tables import read_activity, read_catalog, read_employees
from daywatch.streaming.base import RecordJob, WriteAction
from daywatch.streaming.windows import CLOSES_AFTER_DAYS

ENRICHED_RECORDS = schemas.extend_schema(
    schemas.LIVE_ACTIVITY,
    login_hour=INT,
    file_accessed=INT,
    owner_department=STRING,
    confidential=BOOLEAN,
    outside_access=INT,
    known_user=BOOLEAN,
    registry_department=STRING,
    base_location=STRING,
    resignation_date=DATE,
    away_from_base=BOOLEAN,
)
RULE_HITS = schema(
    record_id=BIGINT,
    scenario=STRING,
    user_id=STRING,
    date=DATE,
    files_accessed=STRING,
    data_transferred_mb=DOUBLE,
)
LATE_RECORDS = schemas.extend_schema(
    schemas.LIVE_ACTIVITY, days_late=INT, reopens_logged_day=BOOLEAN
)


@dataclass(kw_only=True)
class EnrichmentJob(RecordJob):
    """Enrich each record with file ownership and employee registry details, and append it to `enriched`.

    The catalog and registry are reloaded for every batch, so updates take effect immediately.
    """

    catalog: str
    employees: str

    @property
    def enriched(self) -> AppendTable:
        return self._append_table("enriched", ENRICHED_RECORDS)

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        sessions = flag_sessions(records, read_catalog(self.spark, self.catalog))
        employees_df = restrict_to_users(
            read_employees(self.spark, self.employees), records
        )
        return [
            lambda: self.enriched.append(
                with_registry_details(sessions, employees_df), batch
            )
        ]

    def result(self) -> DataFrame:
        return self.enriched.read()


@dataclass(kw_only=True)
class ThreatRulesJob(RecordJob):
    """Append one row to `hits` for each threat scenario that a record matches.

    Usual locations are computed from the `history` log once, on the first run.
    """

    history: str
    catalog: str
    employees: str
    thresholds: rules.Thresholds = rules.DEFAULT_THRESHOLDS

    @property
    def hits(self) -> AppendTable:
        return self._append_table("hits", RULE_HITS)

    @property
    def usual_locations(self) -> MergeTable:
        return self._merge_table(
            "usual_locations", schema(user_id=STRING, usual_location=STRING)
        )

    def prepare(self) -> None:
        self.usual_locations.start_with(
            lambda: rules.usual_locations(read_activity(self.spark, self.history)),
            like=self.employees,
        )

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        user_filter = build_user_filter(records)
        matches = rules.find_scenario_matches(
            records,
            read_catalog(self.spark, self.catalog),
            user_filter.restrict(read_employees(self.spark, self.employees)),
            self.usual_locations.read(users=user_filter),
            self.thresholds,
        )
        return [
            lambda: self.hits.append(
                matches.selectExpr("*", "explode(scenarios) AS scenario"), batch
            )
        ]

    def result(self) -> DataFrame:
        return self.hits.read()


@dataclass(kw_only=True)
class LateRecordsJob(RecordJob):
    """Append to `late` each record received after its day closed, and whether the `history` log has that day."""

    history: str

    @property
    def late(self) -> AppendTable:
        return self._append_table("late", LATE_RECORDS)

    @property
    def logged_days(self) -> MergeTable:
        return self._merge_table("logged_days", schema(user_id=STRING, date=DATE))

    def prepare(self) -> None:
        self.logged_days.start_with(
            lambda: filter_attributable_sessions(
                read_activity(self.spark, self.history)
            )
            .select(*USER_DAY_KEYS)
            .distinct(),
            like=self.history,
        )

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        late_df = records.withColumn(
            "days_late", datediff(utc_date("received_at"), "date")
        )
        late_df = late_df.filter(f"days_late >= {CLOSES_AFTER_DAYS}")
        logged_days_df = self.logged_days.read(
            users=build_user_filter(late_df)
        ).selectExpr("*", "true AS reopens_logged_day")
        flagged_df = join_computed_lookup(
            late_df, logged_days_df, USER_DAY_KEYS
        ).fillna(False, ["reopens_logged_day"])
        return [lambda: self.late.append(flagged_df, batch)]

    def result(self) -> DataFrame:
        return self.late.read()
