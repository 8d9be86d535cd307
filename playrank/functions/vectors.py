"""Vector operations on array columns, and executor-side conversions between Arrow and NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    conv,
    exists,
    lit,
    size,
    sqrt,
    substring,
    zip_with,
)

ArrowColumn = pa.Array | pa.ChunkedArray

# Relative floating-point error that a different summation order can introduce in a dot product or norm.
SUMMATION_ERROR = 1e-14


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(dot(vector, vector))


def is_nonzero(vector: Column | str) -> Column:
    """Check whether the vector has any non-zero component."""
    return exists(vector, lambda component: component != 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a non-zero vector to unit length. The norm is repeated into an array so it is computed only once."""
    return zip_with(
        vector, array_repeat(norm(vector), size(vector)), lambda x, l2_norm: x / l2_norm
    )


def contiguous(column: ArrowColumn) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert an Arrow column of scalars to a NumPy array."""
    return contiguous(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix with one row per array."""
    return (
        to_numpy(contiguous(column).flatten())
        .astype(np.float64, copy=False)
        .reshape(len(column), -1)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_bytes(values: np.ndarray) -> pa.Array:
    """Serialize array rows to a binary column, which Spark copies in bulk rather than element by element."""
    values = np.ascontiguousarray(values)
    offsets = pa.py_buffer(np.arange(len(values) + 1) * values[:1].nbytes)
    binary = pa.Array.from_buffers(
        pa.large_binary(), len(values), [None, offsets, pa.py_buffer(values.ravel())]
    )
    return binary.cast(pa.binary())


def from_bytes(column: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialize a column produced by ``to_bytes`` into a flat array."""
    binary = contiguous(column.cast(pa.large_binary()))
    if not len(binary):
        return np.empty(0, dtype)
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :]
    return np.frombuffer(binary.buffers()[2][offsets[0] : offsets[len(binary)]], dtype)


def to_compressed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment of ``values`` between offsets. Scalars are byte-shuffled for better compression."""
    rows = np.ascontiguousarray(values)[:, None].view(np.uint8)
    codec = pa.Codec("zstd", 1)
    segments = (
        (rows[start:stop].T if values.ndim == 1 else rows[start:stop])
        for start, stop in pairwise(offsets)
    )
    buffers = map(np.ravel, segments)
    return pa.array(
        [
            buffer.size.to_bytes(4) + codec.compress(buffer, asbytes=True)
            for buffer in buffers
        ],
        pa.binary(),
    )


def from_compressed(
    column: ArrowColumn, dtype: type, shape: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a column produced by ``to_compressed`` into its values, each of the given ``shape``, and offsets."""
    itemsize = np.dtype((dtype, shape)).itemsize
    codec = pa.Codec("zstd")
    blobs = column.to_pylist()
    offsets = np.cumsum([0, *(int.from_bytes(blob[:4]) // itemsize for blob in blobs)])
    rows = np.empty((offsets[-1], itemsize), np.uint8)
    for blob, (start, stop) in zip(blobs, pairwise(offsets)):
        decompressed = np.frombuffer(
            codec.decompress(blob[4:], (stop - start) * itemsize), np.uint8
        )
        if shape:
            rows[start:stop] = decompressed.reshape(-1, itemsize)
        else:
            for byte_idx, byte_plane in enumerate(decompressed.reshape(itemsize, -1)):
                rows[start:stop, byte_idx] = byte_plane
    return rows.view(dtype).reshape(len(rows), *shape), offsets


def uncompressed_size(compressed: Column | str) -> Column:
    """Read the uncompressed size in bytes from the length prefix written by ``to_compressed``."""
    return conv(F.hex(substring(compressed, 1, 4)), 16, 10).cast("long")


def run_starts(keys: ArrowColumn | np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. The input must be non-empty and contain no nulls."""
    key_changed = (
        keys[1:] != keys[:-1]
        if isinstance(keys, np.ndarray)
        else to_numpy(pc.not_equal(keys[1:], keys[:-1]))
    )
    return np.flatnonzero(np.append(True, key_changed))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of ``values`` by key and return the distinct keys in ascending order with their sums."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    counts = np.diff(starts, append=len(keys))
    sums = values[order[starts]]
    for count in np.unique(counts[counts > 1]):
        group_mask = counts == count
        sums[group_mask] = values[
            order[starts[group_mask, None] + np.arange(count)]
        ].sum(axis=1)
    return keys[order[starts]], sums


def top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the top ``k`` scores per sparse matrix row, ordered by row, descending score, then column."""
    order = np.lexsort((columns, -scores, rows))
    return order[positions_in_runs(np.bincount(rows)) < k]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = run_starts(batch[key])[-1] if batch.num_rows else 0
        if last_run_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending)
