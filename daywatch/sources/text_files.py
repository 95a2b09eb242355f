"""Write one named file per row, which Spark's built-in writers do not support."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from daywatch.sources.storage import qualify_path


def write_text_files(df: DataFrame, output_dir: str) -> int:
    """Write each row's `text` to `output_dir/<file_name>` on the executors and return the file count.

    The directory must be on a file system that PyArrow can access. A retried task overwrites the same files.
    """
    uri = qualify_path(df.sparkSession, output_dir).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(root)
        for batch in batches:
            for row in batch.to_pylist():
                with file_system.open_output_stream(
                    f"{root}/{row['file_name']}"
                ) as file:
                    file.write(row["text"].encode())
            yield batch.select(["file_name"])

    return df.mapInArrow(write_partition, "file_name string").count()
