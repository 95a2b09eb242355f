"""JSON records bucketed by user, so one user can be read or replaced without touching other buckets.

Records are stored in `buckets=N/bucket=B`, where B is the hash of `user_id` modulo N. Because N is part of
the path, readers can prune partitions without any configuration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get_json_object, lit, struct, to_json
from pyspark.sql.types import StructType

from daywatch.operators.lookups import user_bucket
from daywatch.sources.storage import exists
from daywatch.sources.tables import JSON_OPTIONS, overwrite_writer
from daywatch.workspace import materialize

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def _bucket_for_user(user_id: Column) -> Column:
    return user_bucket(user_id, col("buckets"))


def _user_bucket_predicate(user_id: str) -> Column:
    return col("bucket") == _bucket_for_user(lit(user_id))


@dataclass(frozen=True)
class UserFolder:
    """A directory of JSON Lines files, optionally gzipped, in which every record has a top-level `user_id`."""

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Overwrite the whole directory, with one bucket per shuffle partition."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines = self._lines(records, num_buckets)
        # Salt by `piece` to mitigate skew, so one very large user is written by many tasks.
        partition_id = expr("IF(piece = 0, bucket, pmod(hash(bucket, piece), buckets))")
        overwrite_writer(
            lines.repartitionById(num_buckets, partition_id).drop("piece")
        ).partitionBy("buckets", "bucket").text(self.path)

    def write_gathered(
        self, records: DataFrame, num_buckets: int, compressed: bool = False
    ) -> None:
        """Overwrite the whole directory without a shuffle. Each task writes one file per bucket in its partition."""
        writer = overwrite_writer(
            self._lines(records, num_buckets).drop("piece")
        ).options(**_GZIP_OPTIONS if compressed else {})
        writer.partitionBy("buckets", "bucket").text(self.path)

    def replace_user(self, user_id: str, records: DataFrame) -> None:
        """Replace the user's existing records with `records`, rewriting only that user's bucket."""
        existing_df = self._stored()
        if existing_df is None:
            self.write(records)
            return
        other_users_df = existing_df.filter(
            _user_bucket_predicate(user_id)
            & (get_json_object("value", "$.user_id") != user_id)
        )
        user_df = self._lines(
            records, existing_df.select("buckets").first().buckets
        ).drop("piece")
        bucket_df = materialize(other_users_df.unionByName(user_df))
        writer = overwrite_writer(bucket_df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("buckets", "bucket").text(self.path)

    def read(self, schema: StructType, user_id: str | None = None) -> DataFrame:
        """Read all records, or one user's records by scanning only that user's bucket."""
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"No records at {self.path}")
        records = self.spark.read.schema(schema).json(self.path)
        if user_id is not None and "bucket" in records.columns:
            records = records.filter(
                _user_bucket_predicate(user_id) & (col("user_id") == user_id)
            )
        return records.drop("buckets", "bucket")

    def _stored(self) -> DataFrame | None:
        existing_df = (
            self.spark.read.text(self.path) if exists(self.spark, self.path) else None
        )
        return (
            existing_df
            if existing_df is not None and "bucket" in existing_df.columns
            else None
        )

    @staticmethod
    def _lines(records: DataFrame, num_buckets: int) -> DataFrame:
        return records.withColumn("buckets", lit(num_buckets)).select(
            to_json(struct(*records.columns), JSON_OPTIONS).alias("value"),
            "buckets",
            _bucket_for_user(col("user_id")).alias("bucket"),
            col("piece") if "piece" in records.columns else lit(0).alias("piece"),
        )
