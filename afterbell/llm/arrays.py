"""Arrow and NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_ROWS = 2048
_MAX_BATCH_BYTES = 1 << 19
_CACHE_BLOCK_BYTES = 1 << 14


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous (start, end) ranges totalling at most `max_size`, excluding each one's last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // max_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    most_bytes: int = _MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices of at most 2048 rows and about `most_bytes` in `column`, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_size(
            np.maximum(sizes, -(-most_bytes // _MAX_BATCH_ROWS)), most_bytes
        ):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the non-null `texts` and their offsets."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts`, with a newline after each text, and their offsets."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.int32)
    return codes.astype(np.int64), sizes_to_offsets(
        np.array([len(text) + 1 for text in strings])
    )


def build_lowercase_table(codes: np.ndarray) -> np.ndarray:
    """Build a lookup table mapping each code point in `codes` to its lowercase form, or to 0 for non-letters."""
    table = np.bincount(codes)
    distinct_codes = np.flatnonzero(table)
    table[distinct_codes] = [
        ord(char.lower()[0]) * char.isalpha() for char in map(chr, distinct_codes)
    ]
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty string, deterministic across tasks."""
    data, offsets = to_byte_buffer(strings)
    sizes = np.diff(offsets)
    hashes = np.empty(len(strings), np.uint64)
    for start, end in split_by_size(sizes, _CACHE_BLOCK_BYTES):
        indexed_bytes = (
            ranges(0, sizes[start:end]) << 8 | data[offsets[start] : offsets[end]]
        )
        hashes[start:end] = np.add.reduceat(
            mix64(indexed_bytes), offsets[start:end] - offsets[start]
        )
    return hashes
