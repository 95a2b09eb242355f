"""Reporting and export jobs for analysts and auditors. `scored` is the path to the scoring job's output table."""

from pyspark.sql import DataFrame, SparkSession

from daywatch import schemas
from daywatch.models.store import load_model
from daywatch.operators import console
from daywatch.operators.alerts import alert_feed
from daywatch.operators.documents import render_documents
from daywatch.operators.features import build_daily_features
from daywatch.operators.ordering import (
    SlicePlan,
    scoped_partition_sizing,
    estimate_num_partitions,
)
from daywatch.operators.payloads import (
    build_payload_summaries,
    payload_pieces,
    plan_session_slices,
)
from daywatch.operators.reports import incident_reports
from daywatch.operators.sessions import filter_by_user
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import (
    append_csv,
    read_activity,
    read_alerts,
    read_catalog,
    read_csv,
    read_table,
    write_json,
)
from daywatch.sources.text_files import write_text_files
from daywatch.sources.user_folders import UserFolder
from daywatch.workspace import materialize

PLAIN_PAYLOAD_SETTING = "spark.daywatch.plainPayloadRows"
DEFAULT_PLAIN_PAYLOAD_ROWS = 100_000

_DOCUMENT_SCHEMA = schemas.schema(user_id=schemas.STRING, document=schemas.STRING)


class UnknownUserError(LookupError):
    """Raised when a report is requested for a user with no scored days."""


def _build_reports(
    spark: SparkSession, scored: str, activity: str, user_id: str | None
) -> DataFrame:
    days = read_table(spark, scored, schemas.SCORED_DAYS)
    sessions = read_activity(spark, activity)
    if user_id is not None:
        days = filter_by_user(days, user_id)
        sessions = filter_by_user(sessions, user_id)
        if days.isEmpty():
            raise UnknownUserError(f"Unknown user {user_id!r}")
    return incident_reports(days, sessions)


def _publish(records: DataFrame, output: str, user_id: str | None) -> DataFrame:
    folder = UserFolder(records.sparkSession, output)
    if user_id is None:
        folder.write(records)
    else:
        folder.replace_user(user_id, records)
    return folder.read(records.schema, user_id)


def write_incident_reports(
    spark: SparkSession,
    scored: str,
    activity: str,
    output: str,
    user_id: str | None = None,
) -> DataFrame:
    """Write incident report records for one user or all users, overwriting previous versions."""
    return _publish(_build_reports(spark, scored, activity, user_id), output, user_id)


def write_incident_documents(
    spark: SparkSession,
    scored: str,
    activity: str,
    output: str,
    user_id: str | None = None,
) -> DataFrame:
    """Write printable audit documents for one user or all users, overwriting previous versions."""
    return _publish(
        render_documents(_build_reports(spark, scored, activity, user_id)),
        output,
        user_id,
    )


def read_incident_document(spark: SparkSession, documents: str, user_id: str) -> str:
    """Read one user's HTML audit document from the `documents` folder."""
    row = UserFolder(spark, documents).read(_DOCUMENT_SCHEMA, user_id).first()
    if row is None:
        raise UnknownUserError(f"Unknown user {user_id!r}")
    return row.document


def export_incident_documents(spark: SparkSession, documents: str, output: str) -> int:
    """Export each stored audit document to an HTML file named after its user, and return the file count."""
    # The hash prevents collisions between IDs that differ only in case or in characters invalid in file names.
    file_name_sql = "left(regexp_replace(user_id, '[^A-Za-z0-9]', '-'), 64) || '-' || left(sha2(user_id, 256), 16) || '.html'"
    documents_df = UserFolder(spark, documents).read(_DOCUMENT_SCHEMA)
    return write_text_files(
        documents_df.selectExpr(f"{file_name_sql} AS file_name", "document AS text"),
        output,
    )


def export_payloads(
    spark: SparkSession,
    scored: str,
    activity: str,
    output: str,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Write every user's scored days and raw sessions as JSON, and return a summary of each payload.

    JSON is roughly 30 times the size of the Parquet log, so all but small exports are gzip-compressed.
    """
    days = read_table(spark, scored, schemas.SCORED_DAYS)
    sessions = read_activity(spark, activity)
    slices = slices or plan_session_slices(days, sessions)
    row_count = slices.rows
    num_buckets = estimate_num_partitions(spark, row_count)
    compressed = row_count > int(
        spark.conf.get(PLAIN_PAYLOAD_SETTING, str(DEFAULT_PLAIN_PAYLOAD_ROWS))
    )
    with scoped_partition_sizing(spark, row_count):
        chunks = payload_pieces(days, sessions, tasks=num_buckets, slices=slices)
        UserFolder(spark, output).write_gathered(chunks, num_buckets, compressed)
    return build_payload_summaries(days, sessions)


def export_alert_feed(spark: SparkSession, alerts: str, output: str) -> DataFrame:
    """Write alerts as JSON Lines, newest first across files in name order. A missing table yields an empty feed."""
    feed = materialize(alert_feed(read_alerts(spark, alerts)))
    write_json(feed, output)
    return feed


def export_alert_csv(spark: SparkSession, alerts: str, output: str) -> DataFrame:
    """Append alerts to the auditors' CSV alert log, creating it if needed, and return the full log."""
    append_csv(read_alerts(spark, alerts), output)
    return read_csv(spark, output, schemas.ALERTS)


def list_users(spark: SparkSession, features: str) -> DataFrame:
    """List the monitored users in a stored features table, sorted by ID."""
    return console.build_user_directory(read_features(spark, features)).orderBy(
        "user_id"
    )


def look_up_user(
    spark: SparkSession,
    user_id: str,
    activity: str,
    catalog: str,
    model: str,
    model_type: str | None = None,
) -> DataFrame:
    """Return one user's sessions with recomputed daily risk scores. Only that user's rows are read."""
    sessions = filter_by_user(read_activity(spark, activity), user_id)
    days = load_model(spark, model, model_type).score(
        build_daily_features(sessions, read_catalog(spark, catalog))
    )
    return console.build_user_timeline(sessions, days, user_id)
