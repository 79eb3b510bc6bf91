"""Task-level helpers: size-bounded Arrow batches, flat arrays of variable-length values, and per-worker caching."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker. A new or restarted worker calls it again.

    A worker reuses its copy of a broadcast variable across tasks, so an empty broadcast list serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about `CHUNK_BYTES` for actions run in this context. Rows are never split.

    The default batch has 10,000 documents, and several copies of it are held at once, in the
    executor's off-heap memory and in the Python worker.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `chunk_bytes` of `text` to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def flatten(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy `dtype` view of string or binary values, along with their offsets."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `flat` between consecutive offsets. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int32)),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays split by a mask, taking from `first` where `is_first` is true and from `second` elsewhere."""
    first_counts = np.cumsum(is_first)
    indices = np.where(
        is_first, first_counts - 1, len(first) + np.arange(len(is_first)) - first_counts
    )
    return pa.concat_arrays([first, second]).take(indices)
