"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses many times the input size in memory, so tasks process batches in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size is approximately ``target_size``. Rows are never split."""
    slice_ids = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in slice_by_size(pc.binary_length(texts)):
            yield texts[row_slice]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous byte buffer and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same ``key``, merging across batch boundaries."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        ):
            if pending and keys[start] != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)
