"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(key: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    starts = find_run_starts(key)
    return np.arange(len(key)) - np.repeat(starts, np.diff(starts, append=len(key)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or the byte length of each string; 0 for nulls."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_list_array(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), elements
    )


def to_string_array(utf8: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Split a UTF-8 buffer into strings of the given byte lengths."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(utf8)
    )


def to_utf8_buffer(texts: pa.Array) -> np.ndarray:
    """Concatenate all strings into one UTF-8 buffer. The input must not contain nulls."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.string()), np.array([len(texts)])), ""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and each string's length in code points."""
    code_points = np.frombuffer(
        str(to_utf8_buffer(texts), "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def iter_chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield chunks of whole strings or lists, each under `chunk_size` bytes or elements excluding its last value."""
    starts = find_run_starts(lengths_to_offsets(get_lengths(values))[:-1] // chunk_size)
    for start, end in pairwise([*starts, len(values)]):
        yield values.slice(start, end - start)
