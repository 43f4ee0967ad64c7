"""Counters for a context-mixing model, stored as a Spark table of bundles covering every context in the corpus.

The most frequent contexts are broadcast. Each shard fetches the remaining contexts it needs through a join, so task
memory does not grow with the corpus and the broadcast size does not affect the counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, pmod, sequence, xxhash64

from meterlake.llm.batches import (
    from_byte_buffer,
    release_memory,
    broadcast_model,
    register_pickle_by_value,
)
from meterlake.llm.bundles import (
    unpack_binaries,
    pack_bundles,
    bundle_integer_rows,
    group_by_shard,
    hash_partition,
    unpack_integers,
)
from meterlake.llm.context_mixing import (
    Counters,
    count_bits,
    distinct_contexts,
    run_starts,
    sorted_distinct,
    sum_by_key,
)
from meterlake.sources.scratch import materialize

register_pickle_by_value(__name__)

_BUNDLES = "shard int, context binary, size binary, followers binary"

# Each rare-context lookup task handles at most about this many shards' worth of requests.
_SHARDS_PER_LOOKUP = 16


@dataclass(frozen=True)
class ContextCounts:
    """Broadcast ``Counters`` for the ``common`` contexts, and a table of ``rare`` ones partitioned into ``shards``."""

    common: Broadcast
    rare: DataFrame
    shards: int


def _pack_counters(counters: Counters) -> pa.Table:
    """Return each ``context`` with its ``followers`` (64-bit ``count << 8 | byte`` values) and their byte ``size``."""
    starts = run_starts(counters.keys >> 8)
    followers = counters.counts << 8 | counters.keys & 0xFF
    contexts = counters.keys[starts] >> 8
    offsets = 8 * np.append(starts, len(followers))
    packed = from_byte_buffer(followers.view(np.uint8), offsets)
    return pa.table(
        {
            "context": contexts,
            "size": np.diff(offsets).astype(np.int16),
            "followers": packed,
        }
    )


def _unpack_counters(bundles: pa.Table, fallback: Counters | None = None) -> Counters:
    keys = np.repeat(
        unpack_integers(bundles, "context") << 8,
        unpack_integers(bundles, "size", np.int16) // 8,
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    followers = unpack_integers(bundles, "followers")[order]
    del order
    release_memory()
    keys |= followers.astype(np.uint8)
    followers >>= 8
    return Counters(keys, followers, fallback)


def count_events(
    rows: DataFrame, shards: int, extract_events: Callable[[pa.Table], Iterable]
) -> DataFrame:
    """Return each distinct ``event`` in the rows with its occurrence count ``n``.

    ``extract_events`` yields windows: arrays of events, or ``(events, counts)`` tuples. Each window's counts are
    hash-partitioned and shuffled as one row per shard instead of one per event.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in extract_events(pa.table(batch)):
                events, counts = (
                    window
                    if isinstance(window, tuple)
                    else np.unique(window, return_counts=True)
                )
                yield from hash_partition(
                    pa.table({"events": events, "counts": counts}), events, shards
                ).to_batches()

    def merge_counts(shard: pa.Table) -> pa.Table:
        events, totals = sum_by_key(
            unpack_integers(shard, "events"), unpack_integers(shard, "counts")
        )
        return pa.table({"event": events, "n": totals})

    partial_counts = rows.mapInArrow(
        count_partition, "shard int, events binary, counts binary"
    )
    return group_by_shard(partial_counts, shards).applyInArrow(
        merge_counts, "event long, n long"
    )


def count_contexts(events: DataFrame, shards: int, common_counts: int) -> ContextCounts:
    """Count each ``event``, weighted by ``n``, in all its contexts. At most ``common_counts`` counts are broadcast."""

    def count_shard(shard: pa.Table) -> pa.Table:
        release_memory()
        packed_counts = _pack_counters(
            count_bits(unpack_integers(shard, "event"), unpack_integers(shard, "n"))
        )
        return hash_partition(
            packed_counts, packed_counts["context"].to_numpy(), shards
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        release_memory()
        partial_counts = _unpack_counters(shard)
        totals = Counters.summed(partial_counts.keys, partial_counts.counts)
        levels = (
            4 * np.log2(np.add.reduceat(totals.counts, run_starts(totals.keys >> 8)))
        ).astype(np.uint8)
        order = np.argsort(levels, kind="stable")
        bundles = pack_bundles(
            _pack_counters(totals).take(order), "level", levels[order]
        )
        return bundles.add_column(
            1, "shard", pa.repeat(shard["shard"][0], len(bundles))
        )

    # Events with the same four preceding bytes share most of their contexts, so co-locate them in one shard.
    shard_id = pmod(
        xxhash64(col("event").bitwiseAND(0xFFFFFFFF << 8)), lit(shards)
    ).cast("int")
    bundled = bundle_integer_rows(
        events.select(
            shard_id.alias("shard"), col("event").cast("long"), col("n").cast("long")
        )
    )
    partial_counts = group_by_shard(bundled, shards).applyInArrow(count_shard, _BUNDLES)
    contexts = materialize(
        group_by_shard(partial_counts, shards).applyInArrow(
            merge_counts, f"level int, {_BUNDLES}"
        )
    )

    level, min_level = col("level"), math.inf
    for value, size in sorted(
        contexts.groupBy(level).agg(F.sum(length("followers"))).collect(), reverse=True
    ):
        if (common_counts := common_counts - size // 8) >= 0:
            min_level = value
    common = broadcast_model(
        events.sparkSession,
        _unpack_counters(contexts.filter(level >= min_level).toArrow()),
    )
    release_memory()
    return ContextCounts(
        common, contexts.filter(level < min_level).drop("level"), shards
    )


def _lookup_contexts(requests: pa.Table, bundles: pa.Table) -> pa.Table:
    """Return the requested contexts found in ``bundles``, bundled by requesting shard (``asker``)."""
    release_memory()
    contexts = unpack_integers(bundles, "context")
    sizes = unpack_integers(bundles, "size", np.int16)
    lookup = pa.table(
        {
            "context": contexts,
            "size": sizes,
            "followers": unpack_binaries(bundles, "followers", sizes),
        }
    )
    indices = pc.index_in(
        pa.array(unpack_integers(requests, "context")), lookup["context"]
    )
    requester_ids = np.repeat(
        requests["asker"].to_numpy(),
        pc.binary_length(requests["context"]).to_numpy() // 8,
    )
    return pack_bundles(
        lookup.take(indices.drop_null()),
        "shard",
        requester_ids[np.asarray(indices.is_valid())],
    )


def _fetch_rare_contexts(
    requests: DataFrame, num_requesters: int, counts: ContextCounts
) -> DataFrame:
    """Join requests to the rare contexts, salting the join if a single task would receive too many requests."""
    replicas = math.ceil(num_requesters / (_SHARDS_PER_LOOKUP * counts.shards))
    salted = requests.withColumn("copy", col("asker") % replicas)
    lookup = counts.rare.withColumn(
        "copy", explode(sequence(lit(0), lit(replicas - 1)))
    )
    shard_id = col("shard") * replicas + col("copy")
    salted, lookup = (
        group_by_shard(df.withColumn("shard", shard_id), counts.shards * replicas)
        for df in (salted, lookup)
    )
    return salted.cogroup(lookup).applyInArrow(_lookup_contexts, _BUNDLES)


def _load_common_counters(common: Broadcast) -> Counters:
    """Release unused Arrow memory, then load the broadcast counters."""
    release_memory()
    return common.value


def apply_with_counters(
    rows: DataFrame,
    shards: int,
    counts: ContextCounts,
    extract_events: Callable[[pa.Table], Iterable[np.ndarray]],
    func: Callable[[pa.Table, Counters], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``shard``, with counters for every context of the events from ``extract_events``."""
    common = counts.common
    rare_shards = counts.shards
    sharded = group_by_shard(rows, shards)

    def build_requests(shard: pa.Table) -> pa.Table:
        common_counters = _load_common_counters(common)
        required = (
            contexts
            for events in extract_events(shard)
            for contexts in distinct_contexts(events)
        )
        missing = sorted_distinct(
            np.concatenate([common_counters.lacking(contexts) for contexts in required])
        )
        requests = hash_partition(pa.table({"context": missing}), missing, rare_shards)
        return requests.append_column(
            "asker", pa.repeat(shard["shard"][0], len(requests))
        )

    def process_shard(shard: pa.Table, fetched: pa.Table) -> pa.Table:
        common_counters = _load_common_counters(common)
        return func(
            shard,
            (
                _unpack_counters(fetched, common_counters)
                if len(fetched)
                else common_counters
            ),
        )

    fetched = _fetch_rare_contexts(
        sharded.applyInArrow(build_requests, "shard int, context binary, asker int"),
        shards,
        counts,
    )
    return sharded.cogroup(group_by_shard(fetched, shards)).applyInArrow(
        process_shard, schema
    )
