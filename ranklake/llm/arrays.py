"""Moving between Arrow columns and flat numpy arrays inside a task.

A ragged array is a pair `(values, offsets)`: item `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of a ragged array with these lengths: its item, and its place in that item."""
    return np.repeat(np.arange(len(lengths)), lengths), concat_ranges(
        np.zeros(len(lengths), np.int64), lengths
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as ragged bytes. Nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as a ragged array. Null lists are empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each item of a ragged array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a ragged array into runs of whole items with at most `limit` values. A longer item stands alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = 2**20) -> Iterator[slice]:
    """Cut a text column into runs of about `limit` bytes, which bounds the working memory of a task."""
    return batch_slices(
        lengths_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy()), limit
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: the blank, and tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
