"""Path utilities built on the Hadoop FileSystem API, so they work on any file system Spark uses."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a directory containing CSV files."""
    return glob_exists(spark, path if path.endswith(".csv") else f"{path}/*.csv")


def get_stored_columns(df: DataFrame) -> set[str] | None:
    """Return the lowercase data and partition column names of a Parquet scan's first file.

    Return None if there are no files. This does not trigger a Spark job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    data_columns = [
        file_schema.getFieldName(index) for index in range(file_schema.getFieldCount())
    ]
    partition_columns = [
        segment.partition("=")[0] for segment in files[0].split("/") if "=" in segment
    ]
    return {name.lower() for name in data_columns + partition_columns}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_versions(
    spark: SparkSession, prefix: str, suffix: str = ""
) -> list[int]:
    """List the versions N, in ascending order, for which `<prefix>=N<suffix>` has a `_SUCCESS` marker."""
    file_system, pattern = _get_fs_and_path(spark, f"{prefix}=*{suffix}/_SUCCESS")
    markers = (
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    )
    return sorted(
        int(marker.removesuffix(f"{suffix}/_SUCCESS").rpartition("=")[2])
        for marker in markers
    )


class CreatedVersionTracker:
    """Track the table versions created by the current run, so cleanup never deletes anything else."""

    def __init__(self):
        self._versions: dict[str, dict[str, int]] = defaultdict(dict)

    def claim(
        self, spark: SparkSession, table_path: str, version_path: str, version: int
    ) -> None:
        """Register a version directory that is about to be written, unless it already exists."""
        if not exists(spark, version_path):
            self._versions[table_path][version_path] = version

    def retire(self, spark: SparkSession, table_path: str, before: int) -> None:
        """Delete the table's registered directories for versions older than `before`."""
        versions = self._versions[table_path]
        for version_path in [
            path for path, version in versions.items() if version < before
        ]:
            file_system, hadoop_path = _get_fs_and_path(spark, version_path)
            file_system.delete(hadoop_path, True)
            del versions[version_path]
