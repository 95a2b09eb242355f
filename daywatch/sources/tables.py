"""Readers and writers for Parquet, CSV and JSON tables with fixed schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daywatch import schemas
from daywatch.sources.storage import exists, is_csv_path, is_file, get_stored_columns

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Escape quotes by doubling them and disable trimming, so any string round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Overwrite the whole directory and write a _SUCCESS marker, regardless of cluster defaults.
_REPLACE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_INPUT_SCHEMAS = {
    "activity_log": schemas.ACTIVITY_LOG,
    "live_activity": schemas.LIVE_ACTIVITY,
    "activity_requests": schemas.ACTIVITY_REQUESTS,
    "activity_csv_lines": schemas.ACTIVITY_CSV_LINES,
    "alert_log": schemas.ALERTS,
    "employees": schemas.EMPLOYEES,
    "file_catalog": schemas.FILE_CATALOG,
    "approved_apps": schemas.APPROVED_APPS,
    "file_type_apps": schemas.FILE_TYPE_APPS,
    "risk_models": schemas.RISK_MODELS,
    "forest_trees": schemas.FOREST_TREES,
}


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables, each stored under its standard name as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), _INPUT_SCHEMAS[name])


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _scan_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Read a Parquet file or directory with `schema`. Return the DataFrame and the names of any missing columns."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    df = spark.read.schema(schema).parquet(path)
    stored_columns = get_stored_columns(df)
    missing = (
        []
        if stored_columns is None
        else [name for name in schema.names if name.lower() not in stored_columns]
    )
    return df.selectExpr(*(f"`{name}`" for name in schema.names)), missing


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the schema's columns from a Parquet file or directory. Raise if the table or a column is missing."""
    df, missing = _scan_parquet(spark, path, schema)
    if missing:
        raise ValueError(f"The table at {path} lacks {', '.join(missing)}")
    return df


def read_optional_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the path does not exist."""
    return (
        read_table(spark, path, schema)
        if exists(spark, path)
        else create_empty_table(spark, schema)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with headers. Fail on a missing path, header mismatch or malformed record."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False, multiLine=True
    )


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read a session log, or the combined activity table that a streaming job has built from one.

    The combined table also has `origin`, `source_id` and `received_at`, and its live rows have a null `log_id`.
    """
    log_df, log_missing = _scan_parquet(spark, path, schemas.ACTIVITY_LOG)
    if not log_missing:
        return log_df
    combined_df, combined_missing = _scan_parquet(
        spark, path, schemas.COMBINED_ACTIVITY
    )
    if combined_missing:
        raise ValueError(
            f"The table at {path} lacks {', '.join(min(combined_missing, log_missing, key=len))}"
        )
    return combined_df.selectExpr("IF(origin = 'log', source_id, NULL) AS log_id", "*")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FILE_CATALOG)


def build_catalog(
    spark: SparkSession,
    regular_files: Mapping[str, Sequence[str]],
    confidential_files: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Build a file catalog from per-department lists of regular and confidential files."""
    entries = [
        {
            "file_name": file_name,
            "department": department,
            "confidential": is_confidential,
        }
        for is_confidential, files_by_department in (
            (False, regular_files),
            (True, confidential_files),
        )
        for department, file_names in files_by_department.items()
        for file_name in file_names
    ]
    rows = [{"entry_id": entry_id, **entry} for entry_id, entry in enumerate(entries)]
    return create_small_table(spark, rows, schemas.FILE_CATALOG)


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.EMPLOYEES)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alert table from Parquet or CSV. Return an empty DataFrame if it does not exist yet."""
    if is_csv_path(spark, path):
        return read_csv(spark, path, schemas.ALERTS)
    return read_optional_table(spark, path, schemas.ALERTS)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single file as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so express the file name as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path).selectExpr(*schema.names)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its target, so reruns are idempotent."""
    return df.write.mode("overwrite").options(**_REPLACE_OPTIONS)


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite a Parquet table."""
    overwrite_writer(df).parquet(path, partitionBy=list(partition_by) or None)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files that each have a header."""
    overwrite_writer(df).options(**_CSV_OPTIONS).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append CSV files with headers to a directory.

    Timestamps are written in UTC with second precision; null, NaN and "" are written as empty fields.
    """
    exprs = (
        f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    )
    writer = df.selectExpr(*exprs).write.mode("append").options(**_CSV_OPTIONS)
    writer.csv(path, timestampFormat="yyyy-MM-dd HH:mm:ss", emptyValue="")


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a directory with JSON Lines files, keeping null fields."""
    overwrite_writer(df).options(**JSON_OPTIONS).json(path)
