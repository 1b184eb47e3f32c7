"""NumPy and Arrow helpers for the batches that tasks work on.

Lists of lists are kept flat, beside ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds the memory of a task.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For every element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def to_single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def build_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, and the lists' lengths; a null list is empty."""
    column = to_single_chunk(column)
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def build_binary_column(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per list, holding the bytes of its rows of ``records``."""
    record_bytes = records.itemsize * int(np.prod(records.shape[1:]))
    offsets = pa.array(bounds * record_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(records.tobytes())]
    )


def get_column_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and their bounds."""
    column = to_single_chunk(column).cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_row_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges that hold at most ``size`` bytes beyond their last text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = [*np.flatnonzero(mark_run_starts(offsets // size)).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], size)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recut batches that are sorted by ``keys`` so that no group is split; also mark where groups start."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = (
            table
            if pending is None
            else pa.concat_tables([pending, table]).combine_chunks()
        )
        starts = mark_run_starts(*(table[key].to_numpy() for key in keys))
        last = int(np.flatnonzero(starts)[-1])
        if last:
            yield table[:last], starts[:last]
        pending = table[last:]
    if pending is not None:
        yield pending, np.arange(len(pending)) == 0
