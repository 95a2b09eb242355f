"""Review jobs over the `activity` and `features` tables maintained by a streaming job.

Days are scored on demand, so no scored table has to be kept up to date. A static log and
a batch job's features table are also supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daywatch.models.store import load_model
from daywatch.operators.console import build_all_timelines
from daywatch.operators.documents import render_documents
from daywatch.operators.payloads import payload_pieces, plan_session_slices
from daywatch.operators.reports import incident_reports, select_report_sessions
from daywatch.operators.sessions import filter_by_user
from daywatch.plans.reporting import (
    UnknownUserError,
    export_payloads,
    write_incident_reports,
)
from daywatch.plans.scoring import score_features
from daywatch.session import run_concurrently
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import JSON_OPTIONS, read_activity, write_json
from daywatch.sources.user_folders import UserFolder
from daywatch.streaming.scoring import LiveScoringJob
from daywatch.workspace import materialize


def _check_user_exists(days: DataFrame, user_id: str, unknown_ok: bool) -> bool:
    user_exists = not days.isEmpty()
    if not (user_exists or unknown_ok):
        raise UnknownUserError(f"Unknown user {user_id!r}")
    return user_exists


def fresh_payload(
    spark: SparkSession,
    user_id: str,
    activity: str,
    features: str,
    model: str,
    output: str,
    model_type: str | None = None,
    unknown_ok: bool = False,
) -> DataFrame:
    """Score one user's days, overwrite `output` with their JSON payload, and read its chunks back.

    Raises `UnknownUserError` if the user has no dated sessions. With `unknown_ok`, the payload is empty instead.
    """
    days = read_features(spark, features, user_id)
    sessions = filter_by_user(read_activity(spark, activity), user_id)
    scored = materialize(load_model(spark, model, model_type).score(days))
    _check_user_exists(scored, user_id, unknown_ok)
    # Materialize the sessions so that counting, sampling and sorting don't each rescan the full log.
    chunks = payload_pieces(scored, materialize(sessions))
    write_json(chunks, output)
    return spark.read.schema(chunks.schema).options(**JSON_OPTIONS).json(output)


def fresh_report(
    spark: SparkSession,
    user_id: str,
    activity: str,
    features: str,
    model: str,
    output: str,
    model_type: str | None = None,
    unknown_ok: bool = False,
) -> DataFrame:
    """Score one user's days, overwrite their audit document under `output`, and return the report record.

    Raises `UnknownUserError` if the user has no dated sessions. With `unknown_ok`, writes nothing and returns no rows.
    """
    days = read_features(spark, features, user_id)
    sessions = filter_by_user(read_activity(spark, activity), user_id)
    risk_model = load_model(spark, model, model_type)
    # Materialize the sessions so that counting, optional sampling and ranking don't each rescan the full log.
    report_sessions = materialize(select_report_sessions(sessions))
    report = materialize(
        incident_reports(materialize(risk_model.score(days)), report_sessions)
    )
    if _check_user_exists(report, user_id, unknown_ok):
        UserFolder(spark, output).replace_user(user_id, render_documents(report))
    return report.withColumn("model_type", lit(risk_model.model_type))


def ingest_and_review(
    spark: SparkSession,
    source: str,
    history: str,
    catalog: str,
    model: str,
    output: str,
    model_type: str | None = None,
) -> DataFrame:
    """Run the streaming job on the available records, then refresh all timelines, payloads and reports.

    Writes `scored`, `payloads` and `reports` under `output`, alongside the streaming job's tables. A rerun overwrites
    those three and ingests only new files. Returns every session in the updated log with its current daily risk score.
    """
    paths = {
        "source": source,
        "history": history,
        "catalog": catalog,
        "model": model,
        "output": output,
    }
    job = LiveScoringJob(spark=spark, model_type=model_type, **paths)
    job.run()
    scored = f"{output}/scored"
    activity = job.activity.path
    days = score_features(spark, job.features.path, model, scored, model_type)
    sessions = read_activity(spark, activity)
    slices = plan_session_slices(days, sessions)
    run_concurrently(
        spark,
        lambda: export_payloads(spark, scored, activity, f"{output}/payloads", slices),
        lambda: write_incident_reports(spark, scored, activity, f"{output}/reports"),
    )
    return build_all_timelines(sessions, days, slices)
