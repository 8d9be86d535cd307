"""Array helpers for vectorized text processing on executors."""

import gc
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from playrank.functions.vectors import ArrowColumn, contiguous, to_numpy

MEBIBYTE = 2**20
# Per-row overhead added to the text size, so empty texts also count toward the block size.
ROW_BYTES = 64


def iter_blocks(
    batches: Iterable[pa.RecordBatch], target_size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Release worker memory left by earlier tasks, then yield the task's input via ``rebatch_by_size``."""
    release_memory()
    yield from rebatch_by_size(batches, target_size, column)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_size: int, column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``target_size`` bytes or elements in ``column``. Rows are never split."""
    pending, remaining = [], target_size
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            to_numpy(length_fn(batch[column]).fill_null(0)).astype(np.int64) + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(len(batch), np.searchsorted(offsets, offsets[start] + remaining))
            pending.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Free memory that earlier tasks on a reused worker left in reference cycles and Arrow's memory pool."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def release_memory_once_per_stage() -> None:
    """Call ``release_memory`` once per stage and worker, for short tasks where per-task GC would be too costly."""
    _release_memory_for_stage(TaskContext.get().stageId())


@lru_cache(maxsize=1)
def _release_memory_for_stage(stage: int) -> None:
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges: starts [5, 0] with lengths [2, 3] give [5, 6, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize segments of ``values`` to a binary column, which Spark copies in bulk, not element by element."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contents of a binary or string column as a flat array, along with the row offsets."""
    binary = contiguous(column).cast(pa.large_binary())
    if not len(binary):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    values = np.frombuffer(binary.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
