"""Read and parse raw CSV session logs.

Logs are read line by line and validated with native expressions. Spark's CSV reader would silently
accept an unclosed quote, and cannot distinguish an unlabelled line (valid) from a truncated one (invalid).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from daywatch import schemas
from daywatch.functions.clock import strict_date
from daywatch.functions.numeric import finite
from daywatch.functions.sql import aliased_exprs
from daywatch.operators.lookups import join_computed_lookup
from daywatch.operators.ordering import with_running_totals
from daywatch.sources.storage import exists
from daywatch.workspace import materialize

CSV_COLUMNS = (*schemas.ACTIVITY_FIELDS, "is_anomaly")

# Matches a field and its trailing comma. A field is either quoted (inner quotes doubled) or has no leading quote.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_HEADER_PATTERN = r'\A(?:user_id|"user_id")(?:,|\z)'
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as text, with columns `line_id`, `source_file` and `line`.

    `line_id` sorts in input order, by file name and then position in the file. It is a struct rather
    than a line number, so that a large file can be read by many tasks in a single pass.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"No CSV logs at {folder}")
    position_sql = "_metadata.file_name AS file, _metadata.file_block_start AS block, monotonically_increasing_id() AS row"
    return spark.read.text(folder).selectExpr(
        f"struct({position_sql}) AS line_id",
        "_metadata.file_name AS source_file",
        "value AS line",
    )


def with_log_ids(sessions_df: DataFrame) -> DataFrame:
    """Add a numeric `log_id`, increasing in input order, to materialized rows from `read_lines`.

    Only per-block sizes are shuffled; a row's ID is its position in its file block plus the sizes of all preceding blocks.
    """
    keyed_df = sessions_df.selectExpr("*", "line_id.file", "line_id.block")
    blocks_df = keyed_df.groupBy("file", "block").agg(
        *aliased_exprs(first_row="min(line_id.row)", last_row="max(line_id.row)")
    )
    offsets_df = with_running_totals(
        materialize(blocks_df),
        [],
        ["file", "block"],
        sums={"last_id": "last_row - first_row + 1"},
    )
    joined_df = join_computed_lookup(keyed_df, offsets_df, ["file", "block"])
    return joined_df.selectExpr(
        "last_id - (last_row - line_id.row) AS log_id", *sessions_df.columns
    )


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _cast_field(name: str, value_sql: str) -> Column:
    """Cast a string expression to the field's type, returning null for invalid values."""
    match name:
        case "date":
            return strict_date(value_sql)
        case "data_transferred_mb":
            return finite(
                f"try_cast(regexp_substr({value_sql}, r'{_DECIMAL_PATTERN}') AS DOUBLE)"
            )
        case "usb_connected":
            return expr(
                rf"try_cast(regexp_substr({value_sql}, r'(?i)\A(?:true|false)\z') AS BOOLEAN)"
            )
        case "is_anomaly":
            return expr(f"CASE {value_sql} WHEN '0' THEN 0 WHEN '1' THEN 1 END")
    return expr(value_sql)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the 15 typed columns and a rejection `reason`, which is null for valid lines.

    Empty lines and headers are dropped. The label is optional, and empty fields become null.
    """
    unquoted_sql = ", ".join(
        _unquote_sql(f"get(fields, {index})") for index in range(len(CSV_COLUMNS))
    )
    # Generator expressions stop downstream filters from re-evaluating the split for every column they reference.
    split_df = (
        lines_df.filter(f"line <> '' AND line NOT RLIKE r'{_HEADER_PATTERN}'")
        .selectExpr(
            "*",
            f"explode(array(regexp_extract_all(line || ',', r'{_NEXT_FIELD_PATTERN}', 1))) AS fields",
        )
        .selectExpr("*", f"explode(array(array({unquoted_sql}))) AS texts")
    )
    field_exprs = {
        name: f"nullif(get(texts, {index}), '')"
        for index, name in enumerate(CSV_COLUMNS)
    }
    cast_errors_sql = " ".join(
        f"WHEN {name} IS NULL AND {field_exprs[name]} IS NOT NULL THEN 'unfit {name}'"
        for name in ("date", "data_transferred_mb", "usb_connected", "is_anomaly")
    )
    reason_sql = f"""CASE WHEN array_join(fields, ',') <> line THEN 'unclosed quote'
                      WHEN size(fields) NOT IN (14, 15) THEN size(fields) || ' fields' {cast_errors_sql} END"""
    typed_df = split_df.withColumns(
        {name: _cast_field(name, value_sql) for name, value_sql in field_exprs.items()}
    )
    return typed_df.selectExpr(
        *lines_df.columns, *CSV_COLUMNS, f"{reason_sql} AS reason"
    )
