"""Helpers for operators that run NumPy or Arrow code inside their tasks."""

import pickle
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 * 2**20

# Batches move between the JVM and Python workers through off-heap buffers, which grow to fit the largest batch.
TRANSFER_BYTES = 2**20

PAGE_SCHEMA = "page int, numbers binary"
_VALUES_PER_PAGE = 2**14


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _CloudpickleWrapper:
    """Unpickles as the wrapped value. Needed because broadcasts use plain pickle, which omits by-value classes."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        # Pass arrays as out-of-band buffers to avoid an extra copy on both the driver and the workers.
        buffers = []
        pickled = cloudpickle.dumps(self._value, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of data in ``column`` to bound task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def rechunk_table(table: pa.Table) -> pa.Table:
    """Rechunk a table into batches averaging about ``TRANSFER_BYTES``. Rows are never split."""
    rows_per_batch = max(len(table) * TRANSFER_BYTES // max(table.nbytes, 1), 1)
    return pa.Table.from_batches(table.to_batches(rows_per_batch), table.schema)


def release_memory() -> None:
    """Release unused memory held by Arrow's memory pool, which NumPy cannot otherwise reuse."""
    pa.default_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view of ``data``. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_ranges(
    values: pa.Array, offsets: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``offsets``."""
    groups = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(groups, pa.scalar(separator, values.type))


def to_pages(values: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's fixed-size partial aggregate as ``PAGE_SCHEMA`` rows for ``sum_pages``."""
    flat = np.ascontiguousarray(values, np.float64).ravel()
    offsets = np.append(np.arange(0, len(flat), _VALUES_PER_PAGE), len(flat))
    pages = from_byte_buffer(flat.view(np.uint8), offsets * flat.itemsize).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"page": np.arange(len(pages), dtype=np.int32), "numbers": pages}
    )


def sum_pages(pages_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the partial aggregates by page on the executors and collect the result as a single array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_sums = {}
        for batch in batches:
            for page, values in zip(
                batch["page"].to_pylist(), batch["numbers"], strict=True
            ):
                page_sums[page] = page_sums.get(page, 0.0) + np.frombuffer(
                    values.as_buffer()
                )
        for page, total in page_sums.items():
            yield pa.record_batch(
                {"page": pa.array([page], pa.int32()), "numbers": [total.tobytes()]}
            )

    total = np.zeros(shape)
    for page, values in (
        pages_df.repartition("page").mapInArrow(sum_partition, PAGE_SCHEMA).collect()
    ):
        total.ravel()[page * _VALUES_PER_PAGE : (page + 1) * _VALUES_PER_PAGE] = (
            np.frombuffer(values)
        )
    return total


register_pickle_by_value(__name__)
