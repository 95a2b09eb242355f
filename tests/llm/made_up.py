"""Test data and helpers for the corpus tests. All texts, languages, insults and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daywatch.operators.lookups import BROADCAST_BYTES_CONF
from daywatch.operators.ordering import MIN_SLICE_ROWS_CONF

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Settings that force small inputs through the code paths for very large tables.
LARGE_INPUT_SETTINGS = {
    MIN_SLICE_ROWS_CONF: 10,
    BROADCAST_BYTES_CONF: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two\tWORDS \n",
    "12 34 !!",
    "ÄÖÜ Straße İ no break wide \x00 \x1c ▁mark 😀 漢字かな",
    "x" * 5000,
]

# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "fingerprint",
    "root",
    "id",
    "rows",
    "stays",
    "version",
    "start",
    "spans",
    "n_words",
    "size",
    "key",
    "row",
    "position",
    "weights",
    "part",
    "block",
    "shard",
    "length",
    "tokens",
    "found",
    "pieces",
    "draw",
    "a.b",
)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, filling missing trailing values with null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in _CONFLICTING_COLUMNS))


def random_text(
    rng: random.Random, word_count: int, syllables: str = "ka lo mi ter nus va ped ori"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
