"""Base classes for streaming jobs: source reading, checkpointing, deduplication and quarantine."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daywatch import schemas
from daywatch.operators.sessions import with_rejection_reason
from daywatch.session import default_settings, run_concurrently
from daywatch.sources.incremental import AppendTable, MergeTable, StateTable
from daywatch.sources.storage import CreatedVersionTracker
from daywatch.sources.tables import stream_table

STATE_SETTINGS = {
    # Evicting expired IDs from state can wait until the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # RocksDB keeps state on executor disk instead of the heap; changelog checkpointing saves only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MIN_ROWS_PER_FILE = 25_000

QUARANTINED_RECORDS = schemas.extend_schema(
    schemas.LIVE_ACTIVITY, reason=schemas.STRING
)

WriteAction = Callable[[], None]


@dataclass(kw_only=True)
class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `source` and store their checkpoint and tables in `output`.

    Without a trigger `interval`, such as "1 minute", the job processes all available input and stops.

    By default every ID stays in the deduplication state, so duplicates are detected however late they arrive. A
    `redelivery_window`, such as "7 days", bounds that state: an ID is evicted that long after it was
    first processed. Records are never dropped for being late. This setting cannot change between runs.

    Every `snapshot_every` batches, merge tables are considered for compaction.
    """

    spark: SparkSession
    source: str
    output: str
    interval: str | None = None
    files_per_batch: int | None = None
    redelivery_window: str | None = None
    snapshot_every: int = 50
    _own_folders: CreatedVersionTracker = field(
        default_factory=CreatedVersionTracker, init=False, repr=False
    )

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `process`."""

    @abstractmethod
    def process(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch. After a failure this is called again with the same rows and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def prepare(self) -> None:
        """Initialize the job's tables. Runs on every start and skips tables that are already initialized."""

    def finish(self) -> None:
        """Write any final output once a run has processed all its input."""

    def start(self) -> StreamingQuery:
        self.prepare()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.output}/checkpoint"
            ).start()

    def run(self) -> DataFrame:
        """Run until the query terminates and return the result."""
        self.start().awaitTermination()
        self.finish()
        return self.result()

    def _read(self, schema: StructType) -> DataFrame:
        return stream_table(self.spark, self.source, schema, self.files_per_batch)

    def _without_copies(self, df: DataFrame, id_column: str) -> DataFrame:
        if self.redelivery_window is None:
            return df.dropDuplicates([id_column])
        watermarked_df = df.selectExpr(
            "*", "current_timestamp() AS seen_at"
        ).withWatermark("seen_at", self.redelivery_window)
        return watermarked_df.dropDuplicatesWithinWatermark([id_column]).drop("seen_at")

    def _sort_out(
        self,
        df: DataFrame,
        batch: int,
        valid_condition: str,
        valid_table: AppendTable,
        invalid_table: AppendTable,
    ) -> None:
        """Route each row to the valid or invalid table, limiting the number of output files by row count."""

        def append_matching(table: AppendTable, condition: str, row_count: int) -> None:
            # Filter in parallel, then repartition only the matching rows, and only if there are few of them.
            filtered_df = df.filter(condition)
            num_files = row_count // MIN_ROWS_PER_FILE + 1
            table.append(
                (
                    filtered_df.repartition(num_files)
                    if num_files < num_partitions
                    else filtered_df
                ),
                batch,
            )

        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        conditions = (valid_condition, f"NOT ({valid_condition})")
        df.persist()
        try:
            counts = df.selectExpr(
                *(f"count_if({condition})" for condition in conditions)
            ).first()
            run_concurrently(
                self.spark,
                *(
                    partial(append_matching, *args)
                    for args in zip((valid_table, invalid_table), conditions, counts)
                ),
            )
        finally:
            df.unpersist()

    def _append_table(self, name: str, schema: StructType) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}", schema)

    def _merge_table(self, name: str, schema: StructType, *keys: str) -> MergeTable:
        return MergeTable(
            self.spark,
            f"{self.output}/{name}",
            schema,
            keys,
            self.snapshot_every,
            self._own_folders,
        )

    def _state_table(self, name: str, schema: StructType) -> StateTable:
        return StateTable(
            self.spark, f"{self.output}/{name}", schema, self._own_folders
        )


@dataclass(kw_only=True)
class RecordJob(StreamJob):
    """Base class for live activity jobs. Each record is written once, to `accepted` or with a reason to `quarantine`.

    Downstream steps read the accepted records back from storage. This gives the planner size statistics
    and lets their joins use adaptive query execution, which Spark disables inside a stateful stream.
    """

    @property
    def accepted(self) -> AppendTable:
        return self._append_table("accepted", schemas.LIVE_ACTIVITY)

    @property
    def quarantine(self) -> AppendTable:
        return self._append_table("quarantine", QUARANTINED_RECORDS)

    @abstractmethod
    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        """Return the write actions for a batch of accepted records. They run concurrently and must be independent."""

    def stream(self) -> DataFrame:
        return with_rejection_reason(
            self._without_copies(self._read(schemas.LIVE_ACTIVITY), "record_id")
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        self._sort_out(rows, batch, "reason IS NULL", self.accepted, self.quarantine)
        self._process_accepted(batch)

    def _process_accepted(self, batch: int) -> None:
        run_concurrently(self.spark, *self.writes(self.accepted.read(batch), batch))
