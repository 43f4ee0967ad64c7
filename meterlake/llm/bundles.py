"""Helpers for shuffling records so small that per-row overhead would exceed the cost of processing them.

Records with the same destination are stored and shuffled as a *bundle*: a single row whose binary columns hold their
concatenated values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from meterlake.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    rechunk_table,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by ``shard``, with one partition per shard."""
    return df.repartitionById(num_shards, "shard").groupBy("shard")


def pack_bundles(table: pa.Table, key_col: str, group_ids: np.ndarray) -> pa.Table:
    """Pack consecutive rows with the same zero-based group id into one bundle, storing the id in ``key_col``."""
    group_ids = group_ids.astype(np.int32)
    starts = np.flatnonzero(np.diff(group_ids, prepend=np.int32(-1)))
    row_offsets = np.append(starts, len(group_ids))
    bundles = {key_col: group_ids[starts]}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_integer(values.type):
            data = values.to_numpy().view(np.uint8)
            byte_offsets = values.type.byte_width * row_offsets
        else:
            data, value_offsets = to_byte_buffer(values.combine_chunks())
            byte_offsets = value_offsets[row_offsets]
        bundles[name] = from_byte_buffer(data, byte_offsets).cast(pa.binary())
    return rechunk_table(pa.table(bundles))


def _bundle_by_shard(table: pa.Table, shard_ids: np.ndarray) -> pa.Table:
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    return pack_bundles(table.take(order), "shard", shard_ids[order])


def hash_partition(table: pa.Table, keys: np.ndarray, num_shards: int) -> pa.Table:
    """Hash-partition rows by their 64-bit ``keys``, returning one bundle per ``shard``."""
    shard_ids = (
        keys.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) >> 32
    ) * np.uint64(num_shards) >> 32
    return _bundle_by_shard(table, shard_ids)


def bundle_integer_rows(df: DataFrame) -> DataFrame:
    """Bundle rows of non-null integers by ``shard``, so grouping sorts bundles instead of individual rows."""
    columns = [name for name in df.columns if name != "shard"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _bundle_by_shard(
                pa.table(batch.select(columns)), batch["shard"].to_numpy()
            ).to_batches()

    return df.mapInArrow(
        pack_batches, ", ".join(["shard int", *(f"{name} binary" for name in columns)])
    )


def unpack_integers(
    bundles: pa.Table, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Unpack a bundled column into a flat integer array."""
    return to_byte_buffer(bundles[column].combine_chunks())[0].view(dtype)


def unpack_binaries(bundles: pa.Table, column: str, lengths: np.ndarray) -> pa.Array:
    """Unpack a bundled column into binary values of the given lengths."""
    return from_byte_buffer(
        unpack_integers(bundles, column, np.uint8), np.append(0, np.cumsum(lengths))
    )
