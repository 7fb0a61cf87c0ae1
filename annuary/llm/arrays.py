"""Executor-side helpers for working with Arrow strings and lists as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 1 << 20


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the byte offsets of strings or the element offsets of lists, rebased to zero."""
    offsets = _offsets(values)
    return offsets.astype(np.int64) - offsets[0]


def get_data_buffer(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    offsets = _offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_ids(sequences: pa.ListArray) -> pa.Array:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    return to_binary_array(
        sequences.flatten().to_numpy().astype("<u4"), 4 * get_offsets(sequences)
    )


def chunk_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into chunks with fewer than ``size`` elements, excluding each chunk's last row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1]))


def slice_batches(
    batches: Iterator[pa.Array], size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Slice batches at row boundaries, preserving order, to keep per-byte work arrays small."""
    for batch in batches:
        for row_slice in chunk_by_size(get_offsets(batch), size):
            yield batch[row_slice]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_lowercase_words(texts: pa.Array, *, with_end: bool = False) -> pa.ListArray:
    """Lowercase A-Z and split each text into words on ASCII whitespace.

    ``with_end`` appends an empty string to each list as an end marker, which no word can equal.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    word_lists = pc.ascii_split_whitespace(padded)
    words = word_lists.flatten()
    offsets = get_offsets(word_lists)
    keep_mask = np.diff(_offsets(words)) > 0
    keep_mask[offsets[1:] - 1] = with_end
    return to_list_array(
        words.filter(keep_mask), offsets_from_sizes(keep_mask)[offsets]
    )


def _offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int32)
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :]
