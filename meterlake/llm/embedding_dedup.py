"""Near-duplicate embedding detection by cosine similarity, using an inverted multi-index.

Exact duplicates are counted and collapsed first. Each distinct vector is indexed in its cell of the product grid and
probes the nearest cells until the target recall is reached. Candidates are verified in double precision, so there are
no false positives. Tiles emit link counts and spanning forests to avoid materializing every pair in a large cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.batches import broadcast_model, register_pickle_by_value
from meterlake.llm.multi_index import TRAIN_HOLDOUT_RATIO, MultiIndex, normalize_rows
from meterlake.llm.tiles import SpanningForest, compare_in_tiles
from meterlake.llm.union_find import connected_components, with_root
from meterlake.operators.skew import join_lookup, with_group_aggregates
from meterlake.sources.scratch import materialize

register_pickle_by_value(__name__)

_BLOCK_PAIRS = 2**21
_TRAVERSAL_ROWS = 1024
_MIN_ROWS_PER_CELL = 4
_SAMPLE_ROWS_PER_CENTRE = 10


@dataclass(frozen=True)
class Search:
    """Configuration for the similarity search.

    Vectors are linked when their cosine similarity is at least ``threshold``. ``target_recall`` is the recall for pairs
    exactly at that threshold.

    Codebooks are trained on at most ``sample_rows`` distinct vectors, sampled by hash. This supports a grid of
    ``(sample_rows / 10) ** 2`` cells per label, so increase it for labels with over 100 million vectors. An additional
    25% is sampled as a holdout set to calibrate recall.
    """

    threshold: float = 0.98
    target_recall: float = 0.995
    sample_rows: int = 20_000
    tile_rows: int = 30_000
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall <= 1
            and min(self.sample_rows, self.tile_rows) > 0
        ):
            raise ValueError(
                "Threshold and recall must be above 0 and at most 1, and the row counts positive"
            )


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None, fill_value: int = 0
) -> np.ndarray:
    """Convert Arrow lists to matrix rows, padded or truncated to ``width`` (by default, the maximum list length)."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    width = width or lengths.max()
    if (lengths == width).all():
        return values.reshape(-1, width)
    columns = np.arange(width)
    indices = np.minimum(
        (np.cumsum(lengths) - lengths)[:, None] + columns, len(values) - 1
    )
    return np.where(columns < lengths[:, None], values[indices], fill_value)


def _with_content_hash(vectors: DataFrame) -> DataFrame:
    """Key each row by ``content``, a 128-bit hash of its label and vector, or null if the row cannot be linked."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda value: value != 0)
    content_hash = struct(
        *[xxhash64(lit(half), "label", vector).alias(half) for half in ("high", "low")]
    )
    group_key = xxhash64("label", size(vector)).alias("group")
    return vectors.select(
        "vec_id", when(is_valid, content_hash).alias("content"), group_key, vector
    )


def _index_vectors(hashed: DataFrame, config: Search) -> DataFrame:
    """Deduplicate vectors and return each with a ``node`` ID, ``copies`` count, minimum ID and ``cells`` to probe."""
    distinct = materialize(
        hashed.filter(isnotnull("content"))
        .groupBy("content", "group")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
    )
    max_group_size = distinct.groupBy("group").count().agg(F.max("count")).first()[0]
    if not max_group_size:
        return distinct.withColumns(
            {"cells": lit([0]).cast("array<long>"), "node": lit(0).cast("long")}
        )
    sample_key = xxhash64("content", lit(config.seed))
    sample_rows = config.sample_rows + config.sample_rows // TRAIN_HOLDOUT_RATIO
    sample = (
        distinct.orderBy(sample_key)
        .limit(sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    # Index at the median vector length. Other lengths are padded or truncated for cell lookup, but verified unchanged.
    width = max(int(np.median(sample.combine_chunks().value_lengths())), 2)
    n_train = len(sample) - len(sample) // (TRAIN_HOLDOUT_RATIO + 1)
    n_centroids = (
        min(
            math.isqrt(max_group_size // _MIN_ROWS_PER_CELL),
            n_train // _SAMPLE_ROWS_PER_CENTRE,
        )
        + 1
    )
    points = normalize_rows(_to_matrix(sample, width))
    index = broadcast_model(
        hashed.sparkSession,
        MultiIndex.fit(
            points, n_centroids, config.threshold, config.target_recall, config.seed
        ),
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TRAVERSAL_ROWS):
                rows = batch.slice(start, _TRAVERSAL_ROWS)
                cells, counts = index.value.traverse(
                    normalize_rows(
                        _to_matrix(rows["embedding"], index.value.dimensions)
                    )
                )
                yield rows.append_column(
                    "cells",
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), cells),
                )

    with_cells = distinct.mapInArrow(
        assign_cells, distinct.withColumn("cells", lit(None).cast("array<long>")).schema
    )
    return materialize(with_cells.withColumn("node", monotonically_increasing_id()))


def _iter_similarity_blocks(
    probes: pa.Table, entries: pa.Table, threshold: float
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the probe offset, entry offset and match mask for each block within a bucket, excluding self-matches."""
    probe_keys = probes["bucket"].to_numpy()
    entry_keys = entries["bucket"].to_numpy()
    probe_vectors = probes["embedding"].combine_chunks()
    entry_vectors = entries["embedding"].combine_chunks()
    probe_nodes = probes["node"].to_numpy()
    entry_nodes = entries["node"].to_numpy()
    common_keys = np.intersect1d(probe_keys, entry_keys)
    ranges = [
        np.searchsorted(keys, common_keys, side).tolist()
        for keys in (probe_keys, entry_keys)
        for side in ("left", "right")
    ]
    for probe_start, probe_end, entry_start, entry_end in zip(*ranges, strict=True):
        targets = normalize_rows(_to_matrix(entry_vectors[entry_start:entry_end]))
        step = max(_BLOCK_PAIRS // (entry_end - entry_start), 1)
        for start in range(probe_start, probe_end, step):
            rows = slice(start, min(start + step, probe_end))
            is_match = (
                normalize_rows(_to_matrix(probe_vectors[rows])) @ targets.T >= threshold
            )
            is_match &= probe_nodes[rows, None] != entry_nodes[entry_start:entry_end]
            if is_match.any():
                yield start, entry_start, is_match


def _cell_probe_mask(cells: pa.Array, home_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which ``home_cells`` (rows) appear in each list of probed ``cells`` (columns)."""
    unique_cells, inverse = np.unique(home_cells, return_inverse=True)
    probed_cells = cells.flatten().to_numpy()
    probe_indices = np.repeat(np.arange(len(cells)), cells.value_lengths())
    is_home_cell = np.isin(probed_cells, unique_cells)
    mask = np.zeros((len(unique_cells), len(cells)), bool)
    mask[
        np.searchsorted(unique_cells, probed_cells[is_home_cell]),
        probe_indices[is_home_cell],
    ] = True
    return mask[inverse]


def _link_tile(probes: pa.Table, entries: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node with its component ``root`` and number of matching vectors (``links``) in this tile."""
    probe_nodes = probes["node"].to_numpy()
    entry_nodes = entries["node"].to_numpy()
    probe_copies = probes["copies"].to_numpy()
    entry_copies = entries["copies"].to_numpy()
    home_cells = probes["home"].to_numpy()
    cells = entries["cells"].combine_chunks()
    forest = SpanningForest(probe_nodes, entry_nodes)
    link_counts = np.zeros(len(forest.nodes), np.int64)
    for probe_start, entry_start, is_match in _iter_similarity_blocks(
        probes, entries, threshold
    ):
        rows = slice(probe_start, probe_start + is_match.shape[0])
        columns = slice(entry_start, entry_start + is_match.shape[1])
        # Avoid double counting: a pair found in both directions counts only when the smaller node ID is the probe.
        is_match &= (
            probe_nodes[rows, None] < entry_nodes[columns]
        ) | ~_cell_probe_mask(cells[columns], home_cells[rows])
        link_counts[forest.probe_places[rows]] += is_match @ entry_copies[columns]
        link_counts[forest.entry_places[columns]] += probe_copies[rows] @ is_match
        probe_rows, entry_rows = np.nonzero(is_match)
        forest.link(probe_rows + probe_start, entry_rows + entry_start)
    return pa.table(
        {"node": forest.nodes, "root": forest.roots(), "links": link_counts}
    ).filter(link_counts > 0)


def _build_join_side(
    nodes: DataFrame, cell: Column, is_probe: bool, cells: Column
) -> DataFrame:
    with_cell = nodes.select("*", cell.alias("cell"))
    return with_cell.select(
        xxhash64("group", "cell").alias("bucket"),
        lit(is_probe).alias("is_probe"),
        "node",
        "copies",
        "embedding",
        col("cells")[0].alias("home"),
        cells.alias("cells"),
    )


def find_embedding_duplicates(
    vectors: DataFrame, config: Search = Search()
) -> DataFrame:
    """Find near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Expects the columns ``vec_id``, ``embedding`` and ``label``. Only vectors with the same label and length are
    compared. A row is never linked if its label is null or its vector is null, empty, all zeros or contains a null or
    non-finite value. Exact duplicates link to each other. ``component_id`` is the smallest ID in the connected
    component, and rows with that ID are kept. Rows with a null ID can be linked but are never kept.
    """
    hashed = _with_content_hash(vectors)
    nodes = _index_vectors(hashed, config)
    cells = col("cells")
    rows = _build_join_side(nodes, cells[0], False, cells).union(
        _build_join_side(nodes, explode(cells), True, lit(None))
    )
    schema = "node long, root long, links long"
    threshold = config.threshold
    links = materialize(
        compare_in_tiles(
            rows, lambda *sides: _link_tile(*sides, threshold), schema, config.tile_rows
        )
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    with_degrees = nodes.drop("embedding", "cells").join(degrees, "node", "left")
    with_components = with_root(
        with_degrees, connected_components(links.select("node", "root")), "node"
    )
    with_min_id = with_group_aggregates(
        with_components, "root", "node", F.min, leader=col("first")
    )
    n_links = zeroifnull("links") + col("copies") - 1
    component_lookup = materialize(
        with_min_id.select("content", "leader", n_links.alias("n_links"))
    )

    ids = hashed.select("vec_id", "content")
    joined = join_lookup(
        ids.filter(isnotnull("content")), component_lookup, ["content"], "vec_id"
    )
    component_id = coalesce("leader", "vec_id").cast("long")
    return joined.unionByName(
        ids.filter(isnull("content")), allowMissingColumns=True
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _count_recall_links(
    probes: pa.Table, entries: pa.Table, threshold: float
) -> pa.Table:
    probe_homes = probes["home"].to_numpy()
    entry_homes = entries["home"].to_numpy()
    probe_cells = probes["cells"].combine_chunks()
    entry_cells = entries["cells"].combine_chunks()
    true_links = found_links = 0
    for probe_start, entry_start, is_match in _iter_similarity_blocks(
        probes, entries, threshold
    ):
        rows = slice(probe_start, probe_start + is_match.shape[0])
        columns = slice(entry_start, entry_start + is_match.shape[1])
        is_candidate = (
            _cell_probe_mask(entry_cells[columns], probe_homes[rows])
            | _cell_probe_mask(probe_cells[rows], entry_homes[columns]).T
        )
        true_links = true_links + int(is_match.sum())
        found_links = found_links + int((is_match & is_candidate).sum())
    return pa.table({"true_links": [true_links], "found_links": [found_links]})


def measure_recall(
    vectors: DataFrame, config: Search = Search(), every: int = 100
) -> DataFrame:
    """Return one row with ``true_links``, ``found_links`` and their ratio ``recall`` (null if there are no links).

    Ground truth comes from a blockwise brute-force comparison of each vector whose ID is divisible by ``every`` against
    all others with the same label. Links between exact duplicates are excluded because they cannot be missed.
    """
    hashed = _with_content_hash(vectors)
    nodes = _index_vectors(hashed, config)
    cells = col("cells")
    threshold = config.threshold
    queries = nodes.join(
        hashed.filter(col("vec_id") % every == 0).select("content").distinct(),
        "content",
    )
    rows = materialize(
        _build_join_side(nodes, lit(0), False, cells).union(
            _build_join_side(queries, lit(0), True, cells)
        )
    )
    schema = "true_links long, found_links long"
    counts = compare_in_tiles(
        rows,
        lambda *sides: _count_recall_links(*sides, threshold),
        schema,
        config.tile_rows,
    )
    totals = counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts.columns]
    )
    return totals.withColumn("recall", try_divide("found_links", "true_links"))
