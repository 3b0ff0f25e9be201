"""Executor-side helpers for converting between Arrow batches and NumPy arrays in bounded-size chunks."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even if the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model once to each Python worker. The model's size is fixed by its parameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def release_freed_memory() -> None:
    """Release unused allocator memory to the OS after large temporary arrays have been freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices that each cover about `max_bytes` bytes of text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(count)` for each count: [2, 3] gives [0, 1, 0, 1, 2]."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first item of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the number of items."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and their offsets. Assumes no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy().astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list array. Inverse of `to_matrix`."""
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric `keys` so that no group spans batches. Yield `(batch, group_offsets)`."""
    pending_group = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        pending_group = rows.slice(offsets[-1])
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
