"""Compare probes with the index entries in their buckets, using tiles of bounded size.

Buckets are hash-partitioned into shards of about one tile each. A shard that is oversized because of a hot bucket is
split into a grid of tiles, each holding a subset of its probes and a subset of its entries. Each probe is therefore
compared with each entry in its bucket exactly once, and no task holds an entire hot bucket. Each tile outputs a
spanning forest of its matches rather than every matching pair.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from meterlake.llm.batches import register_pickle_by_value
from meterlake.llm.corpus import index_range
from meterlake.operators.skew import join_lookup
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialize

register_pickle_by_value(__name__)


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Call ``compare(probes, entries)`` on every tile of ``df``; each side has at most about ``tile_rows`` rows.

    ``df`` needs the columns ``bucket``, ``node`` (unique per bucket and side) and ``is_probe``. It is scanned three
    times, so it should be materialized. Both sides are passed sorted by bucket, and may be empty.
    """
    num_tasks = shuffle_partitions(df.sparkSession)
    num_shards = num_tasks * max(math.ceil(2 * df.count() / tile_rows / num_tasks), 1)
    sharded = df.withColumn("shard", pmod(xxhash64("bucket"), lit(num_shards)))
    is_probe = col("is_probe")
    grid_sizes = sharded.groupBy("shard").agg(
        ceil(count_if(is_probe) / tile_rows).alias("height"),
        ceil(count_if(~is_probe) / tile_rows).alias("width"),
    )
    oversized_shards = materialize(grid_sizes.filter(greatest("height", "width") > 1))
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    salt = pmod(xxhash64("node"), when(is_probe, height).otherwise(width))
    replica = col("other")
    tiled = (
        join_lookup(sharded, oversized_shards, ["shard"], "node", "left")
        .withColumn(
            "other", explode(index_range(when(is_probe, width).otherwise(height)))
        )
        .withColumn(
            "tile",
            when(is_probe, salt * width + replica).otherwise(replica * width + salt),
        )
        .select(
            *df.columns,
            "shard",
            "tile",
            ((col("shard") + col("tile")) % num_tasks).cast("int").alias("task"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        probe_mask = tile["is_probe"].to_numpy()
        order = np.argsort(tile["bucket"].to_numpy(), kind="stable")
        return compare(
            tile.take(order[probe_mask[order]]), tile.take(order[~probe_mask[order]])
        )

    return (
        tiled.repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "tile")
        .applyInArrow(compare_tile, schema)
    )


class SpanningForest:
    """Vectorized union-find over the nodes of one tile."""

    def __init__(self, probes: np.ndarray, entries: np.ndarray):
        self.nodes, indices = np.unique(
            np.concatenate([probes, entries]), return_inverse=True
        )
        self.probe_places = indices[: len(probes)]
        self.entry_places = indices[len(probes) :]
        self._parents = np.arange(len(self.nodes))

    def link(self, probe_rows: np.ndarray, entry_rows: np.ndarray) -> None:
        """Merge the components of each (probe, entry) pair, given as row indices."""
        parents = self._parents
        left = self.probe_places[probe_rows]
        right = self.entry_places[entry_rows]
        while (is_disjoint := parents[left] != parents[right]).any():
            left = parents[left[is_disjoint]]
            right = parents[right[is_disjoint]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents[:] = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each of ``nodes``: the smallest node in its component."""
        return self.nodes[self._parents]
