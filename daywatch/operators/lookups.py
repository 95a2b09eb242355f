"""Joins from a large, skewed table to a lookup table of unknown size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

BROADCAST_BYTES_CONF = "spark.daywatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_IN_LIST_USERS = 100
# Number of hash slots for user IDs. Each bucket of a stored table covers a set of slots.
USER_SLOTS = 4096
USER_SLOT_EXPR = f"pmod(hash(user_id), {USER_SLOTS})"
_ROW_OVERHEAD_BYTES = 16

JoinKeys = str | Sequence[str] | Column


def user_bucket(user_id: Column, num_buckets: Column) -> Column:
    """Return a user's hash bucket within a directory of per-user records."""
    return pmod(xxhash64(user_id), num_buckets).cast("int")


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit in bytes for the DataFrame's Spark session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table's decoded size is within the broadcast limit.

    Small files can be much larger once decompressed, so the data is scanned unless the files already exceed the limit.
    """
    limit = get_broadcast_limit(df)
    if int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > limit:
        return False
    size_exprs = (
        f"8 + coalesce(octet_length(string(`{name}`)), 0)" for name in df.columns
    )
    return (
        df.selectExpr(f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)").first()[0]
        <= limit
    )


def _join(facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str) -> DataFrame:
    return facts.join(lookup, on if isinstance(on, (str, Column)) else list(on), how)


def join_stored_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join `facts` to a stored lookup table, using `condense` to reduce it to one row per join key if needed.

    A lookup within the broadcast limit is reduced in one task and broadcast. A larger one is never broadcast,
    regardless of Spark's file size estimate; it is joined as in `join_computed_lookup`.
    """
    if is_broadcastable(lookup):
        return _join(facts, broadcast(condense(lookup.coalesce(1))), on, how)
    return _join(facts, condense(lookup).hint("rebalance").hint("merge"), on, how)


def join_computed_lookup(
    facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join `facts` to a computed lookup with one row per join key, without sending a hot key to a single task.

    Adaptive query execution uses the lookup's runtime size to either broadcast it or split skewed partitions.
    Skew join handling requires both sides to come directly from a shuffle, so the lookup is rebalanced
    to discard any partitioning left by an aggregation on the same key.
    """
    return _join(facts, lookup.hint("rebalance"), on, how)


@dataclass(frozen=True)
class UserFilter:
    """A set of users, stored as an ID list or a DataFrame depending on size, for filtering history without a shuffle."""

    slots: Sequence[int]
    few: Sequence[str] | None
    many: DataFrame | None = None

    def restrict(self, history: DataFrame) -> DataFrame:
        """Filter `history` to these users.

        A small set becomes a pushed-down IN predicate, so Parquet statistics can skip most of a table sorted by
        user. A larger set is semi-joined, and broadcast if it fits. Spark pushes either below an aggregation by user,
        so pass pre-aggregated history: if the set is too large to broadcast, only aggregated rows are shuffled.
        """
        if self.few is not None:
            return history.filter(col("user_id").isin(list(self.few)))
        return history.join(self.many, "user_id", "left_semi")


def build_user_filter(records: DataFrame) -> UserFilter:
    """Build a filter for the distinct users in `records`."""
    users = records.select("user_id").distinct()
    agg_exprs = (
        "count(*)",
        f"sum(octet_length(user_id) + {_ROW_OVERHEAD_BYTES})",
        f"collect_set({USER_SLOT_EXPR})",
    )
    user_count, size_bytes, slots = users.selectExpr(*agg_exprs).first()
    if user_count <= MAX_IN_LIST_USERS:
        return UserFilter(slots, [row.user_id for row in users.collect()])
    return UserFilter(
        slots,
        None,
        (
            broadcast(users)
            if size_bytes <= get_broadcast_limit(users)
            else users.hint("rebalance")
        ),
    )


def build_single_user_filter(spark: SparkSession, user_id: str) -> UserFilter:
    return UserFilter(
        spark.sql(
            f"SELECT {USER_SLOT_EXPR} FROM VALUES (:id) t(user_id)", {"id": user_id}
        ).first(),
        [user_id],
    )


def restrict_to_users(history: DataFrame, records: DataFrame) -> DataFrame:
    """Filter `history` to the users present in `records`."""
    return build_user_filter(records).restrict(history)
