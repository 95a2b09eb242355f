"""Parquet tables written incrementally, one micro-batch at a time.

Each batch writes to its own partition directory and overwrites it on retry. Writes are therefore
idempotent: a batch that Structured Streaming replays after a failure produces no duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import count, takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from daywatch.functions.sql import over
from daywatch.operators.lookups import (
    USER_SLOT_EXPR,
    USER_SLOTS,
    UserFilter,
    join_stored_lookup,
)
from daywatch.schemas import BIGINT, INT, extend_schema
from daywatch.sources.storage import (
    CreatedVersionTracker,
    list_complete_versions,
    is_complete,
    size_in_bytes,
)
from daywatch.sources.tables import create_empty_table, read_optional_table, write_table

BUCKET_SETTING = "spark.daywatch.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024 * 1024

BEFORE_FIRST_BATCH = -1
_COMPACTION_RATIO = 0.25
_MAX_PENDING_BATCHES = 500
_BUCKET_COUNTS = [1 << power for power in range(USER_SLOTS.bit_length())]


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, partitioned by the `batch` that added each row."""

    spark: SparkSession
    path: str
    schema: StructType

    def start_with(self, rows: Callable[[], DataFrame]) -> int | None:
        """Write the initial rows and return their count, or None if the table is already initialized."""
        if self.has("start"):
            return None
        observation = Observation()
        self.append(rows().observe(observation, F.count("*").alias("rows")), "start")
        return observation.get["rows"]

    def append(self, rows: DataFrame, batch: int | str) -> None:
        write_table(rows.selectExpr(*self.schema.names), f"{self.path}/batch={batch}")

    def has(self, batch: int | str) -> bool:
        return is_complete(self.spark, f"{self.path}/batch={batch}")

    def read(self, batch: int | str | None = None) -> DataFrame:
        """Read the whole table or a single batch. Return an empty DataFrame if it has not been written."""
        path = self.path if batch is None else f"{self.path}/batch={batch}"
        return read_optional_table(self.spark, path, self.schema)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, which must exist, including the `batch` partition column."""
        reader = self.spark.read.schema(
            extend_schema(self.schema, batch=BIGINT)
        ).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/batch={batch}" for batch in batches))


@dataclass(frozen=True)
class StateTable(AppendTable):
    """A table where each batch writes a full new version. The previous version is retained only for replays."""

    own_folders: CreatedVersionTracker = field(default_factory=CreatedVersionTracker)

    def append(self, rows: DataFrame, batch: int) -> None:
        self.own_folders.claim(
            self.spark, self.path, f"{self.path}/batch={batch}", batch
        )
        super().append(rows, batch)
        self.own_folders.retire(self.spark, self.path, before=batch - 1)


def _build_bucket_predicate(users: UserFilter) -> str:
    """Build a partition filter on `bucket`. A bitmap string plans much faster than thousands of IN values."""
    user_buckets = {
        num_buckets + slot % num_buckets
        for num_buckets in _BUCKET_COUNTS
        for slot in users.slots
    }
    bitmap = "".join(
        str(int(bucket in user_buckets)) for bucket in range(1, 2 * USER_SLOTS)
    )
    return f"substr('{bitmap}', bucket, 1) = '1'"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table. A batch replaces all earlier rows with the same `keys`, or appends if there are no keys.

    A batch writes only its own rows, to `changes/batch=N`, so its cost is independent of table size.
    Reads apply the changes on top of the latest `snapshots/batch=N`. Every `snapshot_every` batches the table
    may be compacted into a new snapshot, which also deletes what this run wrote before the previous snapshot.

    Each directory is partitioned into user buckets, whose count grows with the table, so reads filtered by user
    can prune partitions. With B buckets, user slot S is in `bucket=<B + S % B>`, so readers do not need to know B.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    snapshot_every: int = 50
    own_folders: CreatedVersionTracker = field(default_factory=CreatedVersionTracker)

    def is_started(self) -> bool:
        return self._latest_snapshot() is not None

    def start_with(
        self, rows: Callable[[], DataFrame], like: str | None = None
    ) -> None:
        """Write the initial snapshot if none exists. The size of the data at path `like` sets the bucket count."""
        if not self.is_started():
            self._write(
                rows(),
                "snapshots",
                BEFORE_FIRST_BATCH,
                size_in_bytes(self.spark, like) if like else 0,
            )

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge the next batch, numbered consecutively from 0. Replaying the latest batch is idempotent."""
        if (
            self._has_changes(batch + 1)
            or batch > 0
            and not self._has_changes(batch - 1)
        ):
            raise ValueError(
                f"Batch {batch} does not follow on {self.path}; was the job's checkpoint replaced?"
            )
        snapshot = self._latest_snapshot()
        if snapshot is not None and snapshot > batch:
            raise ValueError(
                f"Batch {batch} does not follow on the snapshot in {self.path}"
            )
        snapshot_bytes = (
            0
            if snapshot is None
            else size_in_bytes(self.spark, self._folder("snapshots", snapshot))
        )
        self._write(rows, "changes", batch, snapshot_bytes)
        if (batch + 1) % self.snapshot_every == 0 and snapshot != batch:
            self._consider_snapshot(snapshot, snapshot_bytes, batch)

    def read(
        self, up_to: int | None = None, users: UserFilter | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch `up_to` and filtered to `users`. Uncommitted batches are ignored."""
        snapshot = self._latest_snapshot(up_to)
        base = self._read(
            "snapshots", [] if snapshot is None else [snapshot], users
        ).drop("batch")
        pending_batches = self._changes_after(snapshot, up_to)
        if not pending_batches:
            return base
        changes = self._read("changes", pending_batches, users)
        key = struct(*self.keys)
        if self.keys and snapshot is not None:
            changed_keys = changes.select(key.alias("changed"))
            base = join_stored_lookup(
                base,
                changed_keys,
                key == col("changed"),
                "left_anti",
                lambda keys: keys.distinct(),
            )
        if self.keys and len(pending_batches) > 1:
            changes = changes.withColumn(
                "age", expr(f"rank() {over(self.keys, ['batch DESC'])}")
            ).filter("age = 1")
        return base.unionByName(changes.selectExpr(*self.schema.names))

    def changes(self, batch: int) -> DataFrame:
        """Read the rows written by `batch`, which is expected to be the latest batch."""
        return self._read("changes", [batch]).drop("batch")

    def _consider_snapshot(
        self, previous_snapshot: int | None, kept: int, batch: int
    ) -> None:
        """Compact if pending changes are large relative to the snapshot (`kept` bytes) or span too many batches."""
        pending_batches = self._changes_after(previous_snapshot)
        pending_bytes = sum(
            size_in_bytes(self.spark, self._folder("changes", n))
            for n in pending_batches
        )
        if (
            pending_bytes >= kept * _COMPACTION_RATIO
            or len(pending_batches) >= _MAX_PENDING_BATCHES
        ):
            self._write(
                self.read().hint("rebalance"), "snapshots", batch, kept + pending_bytes
            )
            if previous_snapshot is not None:
                self.own_folders.retire(self.spark, self.path, before=previous_snapshot)

    def _latest_snapshot(self, up_to: int | None = None) -> int | None:
        snapshots = list_complete_versions(self.spark, f"{self.path}/snapshots/batch")
        return max(
            (batch for batch in snapshots if up_to is None or batch <= up_to),
            default=None,
        )

    def _changes_after(
        self, snapshot: int | None, up_to: int | None = None
    ) -> list[int]:
        first = 0 if snapshot is None else snapshot + 1
        return list(
            takewhile(
                self._has_changes,
                count(first) if up_to is None else range(first, up_to + 1),
            )
        )

    def _has_changes(self, batch: int) -> bool:
        return is_complete(self.spark, self._folder("changes", batch))

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.path}/{kind}/batch={batch}"

    def _read(
        self, kind: str, batches: Sequence[int], users: UserFilter | None = None
    ) -> DataFrame:
        if not batches:
            return create_empty_table(
                self.spark, extend_schema(self.schema, batch=BIGINT)
            )
        reader = self.spark.read.schema(
            extend_schema(self.schema, batch=BIGINT, bucket=INT)
        )
        df = reader.option("basePath", f"{self.path}/{kind}").parquet(
            *(self._folder(kind, n) for n in batches)
        )
        if users is not None:
            df = users.restrict(df.filter(_build_bucket_predicate(users)))
        return df.selectExpr(*self.schema.names, "batch")

    def _write(self, rows: DataFrame, kind: str, batch: int, table_bytes: int) -> None:
        target_buckets = table_bytes // int(
            self.spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        num_buckets = max(n for n in _BUCKET_COUNTS if n <= max(target_buckets, 1))
        rows = rows.selectExpr(
            *self.schema.names,
            f"{num_buckets} + {USER_SLOT_EXPR} % {num_buckets} AS bucket",
        )
        rows = rows.hint("rebalance", "bucket") if num_buckets > 1 else rows
        self.own_folders.claim(self.spark, self.path, self._folder(kind, batch), batch)
        write_table(
            rows.sortWithinPartitions("bucket", "user_id"),
            self._folder(kind, batch),
            "bucket",
        )
