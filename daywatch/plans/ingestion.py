"""Jobs that ingest raw CSV logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daywatch import schemas
from daywatch.functions.sql import columns
from daywatch.operators.features import build_daily_features
from daywatch.sources.csv_logs import CSV_COLUMNS, parse_lines, read_lines, with_log_ids
from daywatch.sources.tables import (
    read_catalog,
    read_csv,
    read_optional_table,
    overwrite_writer,
    write_csv,
    write_table,
)


@dataclass(frozen=True)
class LoadedLog:
    """The activity and quarantine tables, read back from storage after a load."""

    activity: DataFrame
    quarantine: DataFrame


def load_lines(lines: DataFrame, output: str) -> LoadedLog:
    """Parse CSV lines into `table=activity` under `output`, routing rejects and their reasons to `table=quarantine`.

    Both tables are written in one pass. Any previous load is overwritten, so reruns create no duplicates.
    """
    parsed = parse_lines(lines)
    routed = parsed.withColumns(
        columns(
            line="IF(reason IS NULL, NULL, line)",
            table="IF(reason IS NULL, 'activity', 'quarantine')",
        )
    )
    overwrite_writer(routed).partitionBy("table").parquet(output)

    def read_partition(table: str, *column_names: str) -> DataFrame:
        return read_optional_table(
            lines.sparkSession,
            f"{output}/table={table}",
            parsed.selectExpr(*column_names).schema,
        )

    return LoadedLog(
        read_partition("activity", "line_id", "source_file", *CSV_COLUMNS),
        read_partition("quarantine", "source_file", "line_id", "reason", "line"),
    )


def import_logs(spark: SparkSession, logs: str, output: str) -> None:
    """Convert a folder of CSV session logs to the Parquet log that downstream jobs read.

    The log is written to `output/activity_log.parquet`, with each file sorted by user to enable data
    skipping on user lookups. Loaded sessions and quarantined lines are written to `output/sessions`.
    """
    loaded = load_lines(read_lines(spark, logs), f"{output}/sessions")
    activity_log = with_log_ids(loaded.activity).selectExpr(*schemas.ACTIVITY_LOG.names)
    write_table(
        activity_log.sortWithinPartitions("user_id", "date"),
        f"{output}/activity_log.parquet",
    )


def build_feature_files(
    spark: SparkSession, logs: str, catalog: str, output: str
) -> DataFrame:
    """Build CSV feature files from a folder of CSV session logs.

    The features are written to `output/features`, then read back and returned. Loaded sessions and
    quarantined lines are written to `output/sessions`.
    """
    loaded = load_lines(read_lines(spark, logs), f"{output}/sessions")
    write_csv(
        build_daily_features(
            loaded.activity, read_catalog(spark, catalog), order="line_id"
        ),
        f"{output}/features",
    )
    return read_csv(spark, f"{output}/features", schemas.FEATURES)
