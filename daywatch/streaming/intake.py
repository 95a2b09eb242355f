"""Ingestion jobs that validate JSON requests and append records to the activity table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from daywatch import schemas
from daywatch.operators.sessions import is_live_activity_table
from daywatch.schemas import ACTIVITY_FIELDS, STRING
from daywatch.sources.incremental import AppendTable
from daywatch.sources.json_requests import validate_requests
from daywatch.sources.tables import read_activity
from daywatch.streaming.base import RecordJob, StreamJob, WriteAction

REJECTED_REQUESTS = schemas.extend_schema(
    schemas.ACTIVITY_REQUESTS, status=STRING, bad_fields=ArrayType(STRING)
)


def history_to_activity_rows(activity: DataFrame) -> DataFrame:
    """Convert historical sessions to rows of the combined activity table."""
    if is_live_activity_table(activity):
        return activity
    return activity.selectExpr(
        "'log' AS origin", "log_id AS source_id", "timestamp(NULL) AS received_at", "*"
    )


def records_to_activity_rows(records: DataFrame) -> DataFrame:
    """Convert accepted records to combined activity rows. `is_anomaly` is null because no analyst has labeled them."""
    return records.selectExpr(
        "'live' AS origin", "record_id AS source_id", "*", "int(NULL) AS is_anomaly"
    )


@dataclass(kw_only=True)
class RequestValidationJob(StreamJob):
    """Validate JSON requests, write valid ones to `accepted` and quarantine the rest with their body and reason.

    `accepted` uses the live activity schema, with `request_id` as `record_id`.
    """

    @property
    def accepted(self) -> AppendTable:
        return self._append_table("accepted", schemas.LIVE_ACTIVITY)

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table("quarantine", REJECTED_REQUESTS)

    def stream(self) -> DataFrame:
        return validate_requests(
            self._without_copies(self._read(schemas.ACTIVITY_REQUESTS), "request_id")
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        records = rows.selectExpr("*", "request_id AS record_id")
        self._sort_out(
            records, batch, "status = 'accepted'", self.accepted, self.quarantine
        )

    def result(self) -> DataFrame:
        """Return the validation result of every request, with typed fields for the accepted ones."""
        accepted = self.accepted.read().selectExpr(
            "record_id AS request_id",
            "received_at",
            "'accepted' AS status",
            "array() AS bad_fields",
            *ACTIVITY_FIELDS
        )
        return (
            self.quarantine.read()
            .drop("body")
            .unionByName(accepted, allowMissingColumns=True)
        )


@dataclass(kw_only=True)
class ActivityAppendJob(RecordJob):
    """Append every accepted record to an `activity` table initialized from the `history` log."""

    history: str

    @property
    def activity(self) -> AppendTable:
        return self._append_table("activity", schemas.COMBINED_ACTIVITY)

    def prepare(self) -> None:
        self._copy_history()

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        return [lambda: self.activity.append(records_to_activity_rows(records), batch)]

    def result(self) -> DataFrame:
        return self.activity.read()

    def _copy_history(self) -> int | None:
        """Initialize `activity` from `history` and return the row count, or None if it is already initialized."""
        return self.activity.start_with(
            lambda: history_to_activity_rows(read_activity(self.spark, self.history))
        )
