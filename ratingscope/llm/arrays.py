"""Moving texts, keys and ragged arrays between Arrow and NumPy inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

KEY_DTYPE = np.dtype("S16")


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a string or binary column end to end, and the offsets that part them."""
    _, offsets, data = column.buffers()
    is_large = column.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `bytes_of`; `offsets` count elements of `data`, whatever their size."""
    data = np.ascontiguousarray(data)
    buffers = (offsets * data.itemsize).astype(np.int32), data.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A column of lists from their values end to end."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_key_array(column: pa.Array) -> np.ndarray:
    """A column of row keys as an array that sorts like them."""
    return to_byte_buffer(column)[0].view(KEY_DTYPE)


def to_key_column(keys: np.ndarray) -> pa.Array:
    """The inverse of `keys_of`."""
    return to_binary_column(keys, np.arange(len(keys) + 1))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most `size` bytes of `text`, or else with a single row."""
    for batch in batches:
        offsets = to_byte_buffer(batch["text"])[1]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where pieces of the given lengths start when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that are equal in all `columns`."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def group_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of rows by bucket, the buckets in use, and their offsets in that order."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(buckets[order])
    return order, buckets[order[offsets[:-1]]].astype(np.int32), offsets
