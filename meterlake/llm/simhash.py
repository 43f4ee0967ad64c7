"""Near-duplicate document detection using SimHash and the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign each a threshold of at least -1, summing to ``max_distance - m + 1``. Two
fingerprints within ``max_distance`` are then within the threshold on at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint by dynamic programming over estimated
candidate counts: partitions with few candidates get a larger search radius, and those with many are skipped (-1).
Correlated bits are grouped into the same partition to confine skew to a few partitions.

The estimates only affect performance. Every pair within the distance is found and verified on all 64 bits.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, lpad, min_by
from xxhash import xxh64_intdigest

from meterlake.llm.batches import (
    PAGE_SCHEMA,
    to_pages,
    broadcast_model,
    register_pickle_by_value,
    slice_batches,
    sum_pages,
)
from meterlake.llm.corpus import document_key, text_or_empty, join_decisions
from meterlake.llm.tiles import SpanningForest, compare_in_tiles
from meterlake.llm.union_find import connected_components, with_root
from meterlake.operators.skew import join_lookup, with_group_aggregates
from meterlake.sources.scratch import materialize, staged

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 100_000

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

_HISTOGRAM_BITS = 16
_BLOCK_PAIRS = 2**20


def _to_bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    block_size = np.iinfo(np.uint16).max
    for start in range(0, len(hashes), block_size):
        bit_counts += _to_bit_matrix(hashes[start : start + block_size]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``document`` key and SimHash ``fingerprint`` (a signed 64-bit integer) of each row."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            packed = b"".join(
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": np.frombuffer(packed, "<i8"),
                }
            )

    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, texts.select("document").schema.add("fingerprint", "long")
    )


def partition_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> list[np.ndarray]:
    """Greedily group correlated bits into evenly sized partitions. ``cooccurrence`` counts pairs of set bits."""
    means = np.diag(cooccurrence) / count
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence / count - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in map(len, np.array_split(range(FINGERPRINT_BITS), partitions)):
        group = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform fingerprints. Larger inputs get fewer, wider partitions.

    At least one unit of threshold is always left to allocate, so that a skewed partition can be skipped cheaply.
    """

    def estimate_cost(partitions: int) -> float:
        width = FINGERPRINT_BITS // partitions
        budgets = np.array_split(range(max_distance + 1), partitions)
        return sum(_hamming_ball_size(width, len(units) - 1) for units in budgets) * (
            PROBE_COST + count / 2**width
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _value(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return bits[:, group] @ (1 << np.arange(len(group)))


def _split_partition(group: np.ndarray) -> list[np.ndarray]:
    """Split a partition's bits into segments narrow enough for a histogram."""
    return np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each value, as ``[distance, value]``."""
    distribution = np.zeros((max_distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / histogram.sum()
    for bit in range(_HISTOGRAM_BITS):
        distribution[1:] += distribution[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return distribution


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[partition, query]``, given ``costs[partition, threshold + 1, query]``.

    Thresholds range from -1 to ``max_distance`` and sum to ``max_distance + 1 - partitions``.
    """
    partitions, num_options, num_queries = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_options)[:, None]
    for partition in range(1, partitions):
        totals = [
            costs[partition, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_options)
        ]
        choices[partition] = [total.argmin(axis=0) for total in totals]
        min_costs = np.array([total.min(axis=0) for total in totals])
    remaining = np.full(num_queries, num_options - 1)
    allocated = np.zeros((partitions, num_queries), np.int64)
    for partition in reversed(range(partitions)):
        allocated[partition] = choices[partition, remaining, np.arange(num_queries)]
        remaining -= allocated[partition]
    return allocated - 1


class _ProbePlanner:
    """Plans probes from the bit partitions and their histograms, which take a few megabytes for any corpus size."""

    def __init__(
        self,
        groups: list[np.ndarray],
        histograms: np.ndarray,
        count: int,
        max_distance: int,
    ):
        distributions = (
            _distance_distribution(histogram, max_distance) for histogram in histograms
        )
        self._groups = groups
        self._count = count
        self._radii = range(max_distance + 1)
        self._shares = [
            [(segment, next(distributions)) for segment in _split_partition(group)]
            for group in groups
        ]

    def _costs(self, bits: np.ndarray, partition: int) -> np.ndarray:
        """Estimate candidate plus probe cost per threshold, assuming a partition's segments are independent."""
        pmf, *other_pmfs = [
            distribution[:, _value(bits, segment)]
            for segment, distribution in self._shares[partition]
        ]
        for other_pmf in other_pmfs:
            pmf = np.array(
                [
                    (pmf[: radius + 1] * other_pmf[radius::-1]).sum(axis=0)
                    for radius in self._radii
                ]
            )
        probes = np.array(
            [
                [_hamming_ball_size(len(self._groups[partition]), radius)]
                for radius in self._radii
            ],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                self._count * pmf.cumsum(axis=0) + PROBE_COST * probes,
            ]
        )

    def rows(self, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry for every partition, and its probes within the allocated thresholds."""

        def make_batch(
            buckets: np.ndarray, node_ids: np.ndarray, is_probe: bool
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "bucket": buckets,
                    "node": node_ids,
                    "is_probe": np.full(len(node_ids), is_probe),
                }
            )

        bits = _to_bit_matrix(nodes)
        thresholds = allocate_thresholds(
            np.array([self._costs(bits, i) for i in range(len(self._groups))])
        )
        for partition, (group, radii) in enumerate(
            zip(self._groups, thresholds, strict=True)
        ):
            bucket_ids = _value(bits, group) | (partition << (FINGERPRINT_BITS // 2))
            yield make_batch(bucket_ids, nodes, False)
            for distance in range(min(radii.max(), len(group)) + 1):
                masks = np.array(
                    [
                        sum(1 << i for i in flips)
                        for flips in combinations(range(len(group)), distance)
                    ]
                )
                probe_rows = np.flatnonzero(radii >= distance)
                for idx in np.array_split(
                    probe_rows, math.ceil(len(probe_rows) * len(masks) / _BLOCK_PAIRS)
                ):
                    yield make_batch(
                        (bucket_ids[idx, None] ^ masks).ravel(),
                        np.repeat(nodes[idx], len(masks)),
                        True,
                    )


def _fit_probe_planner(
    nodes: DataFrame, count: int, max_distance: int, partitions: int | None
) -> _ProbePlanner:
    def sum_statistic(statistic, shape: tuple[int, int]) -> np.ndarray:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield to_pages(
                sum(
                    (statistic(_to_bit_matrix(b["node"].to_numpy())) for b in batches),
                    np.zeros(shape),
                )
            )

        return sum_pages(nodes.mapInArrow(sum_batches, PAGE_SCHEMA), shape)

    cooccurrence = sum_statistic(
        lambda bits: bits.T.astype(float) @ bits, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    groups = partition_bits(
        cooccurrence, count, partitions or _choose_partition_count(count, max_distance)
    )
    segments = [segment for group in groups for segment in _split_partition(group)]
    bins = 2**_HISTOGRAM_BITS
    histograms = sum_statistic(
        lambda bits: [np.bincount(_value(bits, s), minlength=bins) for s in segments],
        (len(segments), bins),
    )
    return _ProbePlanner(groups, histograms, count, max_distance)


def _verify_candidates(
    probes: pa.Table, entries: pa.Table, max_distance: int
) -> pa.Table:
    """Check every probe against the index entries in its bucket, one block of candidate pairs at a time."""
    probe_nodes = probes["node"].to_numpy()
    entry_nodes = entries["node"].to_numpy()
    entry_buckets = entries["bucket"].to_numpy()
    probe_buckets = probes["bucket"].to_numpy()
    bucket_starts = np.searchsorted(entry_buckets, probe_buckets)
    counts = np.searchsorted(entry_buckets, probe_buckets, "right") - bucket_starts
    pair_offsets = np.cumsum(counts) - counts
    forest = SpanningForest(probe_nodes, entry_nodes)
    for block in np.split(
        np.arange(len(probe_nodes)),
        np.flatnonzero(np.diff(pair_offsets // _BLOCK_PAIRS)) + 1,
    ):
        left = np.repeat(block, counts[block])
        right = (
            bucket_starts[left]
            + np.arange(len(left))
            - (pair_offsets[left] - pair_offsets[left[:1]])
        )
        is_match = (
            np.bitwise_count((probe_nodes[left] ^ entry_nodes[right]).view(np.uint64))
            <= max_distance
        )
        forest.link(left[is_match], right[is_match])
    roots = forest.roots()
    return pa.table({"node": forest.nodes, "root": roots}).filter(forest.nodes != roots)


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Build the union-find forest (``node``, ``root``) from a materialized ``node`` column of distinct fingerprints."""
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 2 <= (partitions or 2) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1}, and the partitions from 2 to {FINGERPRINT_BITS}"
        )
    nodes = nodes.select("node")
    if not (count := nodes.count()):
        return nodes.withColumn("root", col("node"))
    planner = broadcast_model(
        nodes.sparkSession, _fit_probe_planner(nodes, count, max_distance, partitions)
    )

    def generate_bucket_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.value.rows(batch["node"].to_numpy())

    with staged(
        nodes.mapInArrow(
            generate_bucket_rows, "bucket long, node long, is_probe boolean"
        )
    ) as rows:
        edges = compare_in_tiles(
            rows,
            lambda *sides: _verify_candidates(*sides, max_distance),
            "node long, root long",
            tile_rows,
        )
        return connected_components(edges)


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's representative (``leader``), the smallest document key."""
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("document").alias("first")
        )
    )
    components = with_root(nodes, link_fingerprints(nodes, max_distance), "node")
    representatives = with_group_aggregates(
        components, "root", "node", F.min, leader=col("first")
    )
    return materialize(
        representatives.select(col("node").alias("fingerprint"), "leader")
    )


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts get fingerprint zero, which is
    matched like any other. Rows with null ids are matched too; ``component_id`` is null only if every id in the
    component is null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    return join_lookup(
        fingerprints,
        _find_representatives(fingerprints, max_distance),
        ["fingerprint"],
        "document",
    ).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_simhash_duplicates`` component, unchanged.

    Exactly one row is kept per component, even if that id is duplicated.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    representatives = (
        _find_representatives(fingerprints, max_distance)
        .select(col("leader").alias("document"))
        .distinct()
    )
    decisions = materialize(
        fingerprints.groupBy("document").count().join(representatives, "document")
    )
    deduplicated = (
        join_decisions(docs, decisions).filter(col("count") == 1).select("row")
    )
    duplicate_keys = decisions.filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        duplicates = (
            join_decisions(docs, duplicate_keys)
            .filter(isnotnull("count"))
            .groupBy("document")
        )
        deduplicated = deduplicated.union(
            duplicates.agg(min_by("row", col("row").cast("string"))).drop("document")
        )
    return deduplicated.select("row.*")
