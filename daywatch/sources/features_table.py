"""Read features tables written by batch jobs (Parquet or CSV) or maintained by streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daywatch import schemas
from daywatch.functions.numeric import zscore
from daywatch.functions.sql import UNBOUNDED_FRAME, over
from daywatch.operators.lookups import build_single_user_filter
from daywatch.operators.profiles import USER_DAY_KEYS
from daywatch.operators.sessions import filter_by_user
from daywatch.sources.incremental import MergeTable
from daywatch.sources.storage import exists, is_csv_path
from daywatch.sources.tables import read_csv, read_table

# A new record changes the z-score of all that user's days, so streaming jobs store the daily volume instead.
LIVE_FEATURES = schemas.extend_schema(
    StructType(
        [field for field in schemas.FEATURES if field.name != "data_transfer_zscore"]
    ),
    total_mb=schemas.DOUBLE,
)


def read_features(
    spark: SparkSession, path: str, user_id: str | None = None
) -> DataFrame:
    """Read the current rows of a batch or live features table, optionally for one user. Raise if the table is missing."""
    if exists(spark, f"{path}/snapshots"):
        user_filter = (
            None if user_id is None else build_single_user_filter(spark, user_id)
        )
        user_days_df = MergeTable(spark, path, LIVE_FEATURES, USER_DAY_KEYS).read(
            users=user_filter
        )
        user_window = over(["user_id"], ["date"], UNBOUNDED_FRAME)
        zscore_col = zscore(
            "total_mb",
            f"avg(total_mb) {user_window}",
            f"stddev_samp(total_mb) {user_window}",
        )
        return user_days_df.withColumn("data_transfer_zscore", zscore_col).selectExpr(
            *schemas.FEATURES.names
        )
    features_df = (read_csv if is_csv_path(spark, path) else read_table)(
        spark, path, schemas.FEATURES
    )
    return features_df if user_id is None else filter_by_user(features_df, user_id)
