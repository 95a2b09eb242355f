"""Command-line interface: one subcommand per job, with the job's parameters exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators.rules import Thresholds
from daywatch.plans import (
    exploration,
    features,
    ingestion,
    rebuild,
    reporting,
    review,
    scoring,
    training,
)
from daywatch.queries.index import all_queries
from daywatch.session import build_session
from daywatch.sources.tables import write_table
from daywatch.streaming import checks, intake, windows
from daywatch.streaming import scoring as live
from daywatch.streaming.base import StreamJob


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a query by name over a data folder, and show its result or write it as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    return write_table(result_df, output) if output else result_df


COMMANDS: dict[str, Callable] = {
    "import-logs": ingestion.import_logs,
    "csv-features": ingestion.build_feature_files,
    "features": features.build_features,
    "explore": exploration.explore,
    "train": training.train_and_select,
    "score-sessions": training.find_anomalous_sessions,
    "score": scoring.score_features,
    "rebuild": rebuild.rebuild,
    "recalibrate": scoring.recalibrate,
    "evaluate-records": scoring.evaluate_records,
    "evaluate-request": scoring.evaluate_request,
    "backfill-alerts": scoring.backfill_alerts,
    "users": reporting.list_users,
    "timeline": reporting.look_up_user,
    "alert-feed": reporting.export_alert_feed,
    "alert-csv": reporting.export_alert_csv,
    "user-payload": review.fresh_payload,
    "user-report": review.fresh_report,
    "ingest-and-review": review.ingest_and_review,
    "payloads": reporting.export_payloads,
    "reports": reporting.write_incident_reports,
    "documents": reporting.write_incident_documents,
    "print-document": reporting.read_incident_document,
    "export-documents": reporting.export_incident_documents,
    "live": live.LiveScoringJob,
    "live-requests": live.RequestScoringJob,
    "live-alerts": live.LiveAlertsJob,
    "live-features": live.FeatureUpdateJob,
    "live-baselines": live.BaselineUpdateJob,
    "live-validate": intake.RequestValidationJob,
    "live-append": intake.ActivityAppendJob,
    "live-enrich": checks.EnrichmentJob,
    "live-rules": checks.ThreatRulesJob,
    "live-late": checks.LateRecordsJob,
    "live-days": windows.DailyProfilesJob,
    "live-weeks": windows.WeeklyWindowsJob,
    "live-dedupe-alerts": windows.AlertDeduplicationJob,
    "query": run_query,
}


def thresholds(text: str) -> Thresholds:
    """Parse rule thresholds from a JSON object; omitted fields keep their defaults."""
    return Thresholds(**json.loads(text))


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    Thresholds: {
        "type": thresholds,
        "help": 'a JSON object, such as {"odd_hour_usb_mb": 250}',
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daywatch", description="User-behaviour risk analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options.pop("command")]
    master = options.pop("master")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("daywatch").setLevel(logging.INFO)
    try:
        result = job(spark=build_session(master), **options)
        if isinstance(result, StreamJob):
            result = result.run()
    except (FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(1, f"daywatch: {error}\n")
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=40)
    elif result is not None:
        print(result)
