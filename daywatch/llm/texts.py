"""Word tokenization and helpers for running NumPy kernels over text columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)

from daywatch.llm.arrays import iter_chunks

# Words are delimited by ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 for a null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def iter_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate lazily over the texts as UTF-8 bytes."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def apply_chunked_udf(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to a string or array column as an Arrow UDF, in chunks to bound memory usage."""

    @arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_chunks(batch, chunk_size))

    return process_chunks(column)
