"""DataFrame utilities shared by several operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from daywatch.operators.lookups import get_broadcast_limit
from daywatch.workspace import materialize

# Width of the bitmap's word index: about half a million 64-bit words, or 12 MB as rows.
_BITMAP_WORD_BITS = 19


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its estimated size is within the broadcast limit.

    Row size is estimated as eight bytes per column plus `variable_bytes` for strings and arrays. Larger
    DataFrames use a shuffle join; since they are read straight from storage, AQE can split skewed keys.
    """
    df = materialize(df)
    row_bytes = coalesce(lit(variable_bytes), lit(0)) + 8 * (len(df.columns) + 1)
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= get_broadcast_limit(df) else df


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `doc_id` may be in `ids` and rows whose id definitely is not.

    This keeps non-matching texts out of a later join. Membership is tested with a fixed-size broadcast
    bitmap (a single-hash Bloom filter), so the false positive rate grows with the number of ids.
    """

    def get_bitmap_slot(doc_id: Column) -> tuple[Column, Column]:
        id_hash = xxhash64(doc_id.try_cast("long"))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(id_hash, lit(64)).cast("int")
        )
        return shiftrightunsigned(id_hash, 64 - _BITMAP_WORD_BITS), bit_mask

    slots = ids.select(*get_bitmap_slot(col("doc_id"))).toDF("word", "bit")
    bitmap = broadcast(slots.groupBy("word").agg(bit_or("bit").alias("bits")))
    word_index, bit_mask = get_bitmap_slot(df["doc_id"])
    is_set = (word_index == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `kernel` to each group, which must fit in one task's memory."""
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left_groups, right_groups = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(kernel, schema)


def get_qualified_columns(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an escaped reference bound to `df`, which stays unambiguous after a join."""
    return {name: df[f"`{name.replace('`', '``')}`"] for name in df.columns}


def sum_arrays(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of a DataFrame's only column, which must hold at least one array of doubles."""
    return df.select(Summarizer.sum(array_to_vector(df[0]))).first()[0].toArray()
