"""Tests for multi-index embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from meterlake.llm.embedding_dedup import (
    Search,
    find_embedding_duplicates,
    measure_recall,
)
from meterlake.llm.multi_index import MultiIndex, normalize_rows
from meterlake.llm.queries import embedding_duplicates
from meterlake.llm.tiles import compare_in_tiles
from tests.building import make_df, read_rows
from tests.comparing import assert_rows
from tests.llm.corpora import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    vectors = {
        n: np.array(row[1], float)
        for n, row in enumerate(rows)
        if row[1] and row[2] is not None
    }
    unit_vectors = {
        n: v / math.hypot(*v)
        for n, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }

    def has_edge(a: int, b: int) -> bool:
        comparable = (
            a != b
            and a in unit_vectors
            and b in unit_vectors
            and rows[a][2] == rows[b][2]
        )
        return (
            comparable
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and bool(unit_vectors[a] @ unit_vectors[b] >= 0.98)
        )

    components = reference_connected_components(range(len(rows)), has_edge)
    expected = []
    for n, (vec_id, _, _) in enumerate(rows):
        component_id = min(
            (rows[m][0] for m in components[n] if rows[m][0] is not None), default=None
        )
        n_links = sum(has_edge(n, m) for m in range(len(rows)))
        expected.append(
            (
                vec_id,
                n_links,
                component_id,
                vec_id is not None and vec_id == component_id,
            )
        )
    return expected


def test_handles_dense_clusters_chains_and_invalid_vectors_with_small_tiles(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((200, 16)))
    chain = [
        [math.cos(step * 0.15), math.sin(step * 0.15)] + [0.0] * 14 for step in range(8)
    ]
    vectors = [
        *base.tolist(),
        *rotate_vectors(base[[0] * 90], 0.998, rng).tolist(),
        *[base[1].tolist()] * 40,
        *chain,
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [2.0],
        [1e200, 2e200],
        [1.0] * 40,
    ]
    rows += [
        (1000 + n, vector, 1)
        for n, vector in enumerate([*edge_cases, *edge_cases, [3.0], [1e-200, 2e-200]])
    ]
    rows += [
        (None, vectors[2], 1),
        (2000, vectors[2], 2),
        (2001, vectors[2], None),
        (2002, vectors[2], None),
        rows[3],
    ]
    df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS content", "3 AS group"
    )
    assert_rows(
        find_embedding_duplicates(df, Search(target_recall=1, tile_rows=40)),
        compute_expected_rows(rows),
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = [
        *base,
        *rotate_vectors(base[:1000], 0.9801, rng),
        *rotate_vectors(base[1000:], 0.9799, rng),
    ]
    df = make_df(
        spark, SCHEMA, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    )
    config = Search(sample_rows=500)
    link_counts = np.array(
        [row.n_links for row in sorted(find_embedding_duplicates(df, config).collect())]
    )
    assert (
        link_counts[:1000].mean() > 0.98
        and not link_counts[1000:1500].any()
        and link_counts.max() == 1
    )
    assert_rows(
        measure_recall(df, config, every=1),
        [(2000, int(link_counts.sum()), float(link_counts.sum() / 2000))],
    )


def test_recall_holds_on_holdout_with_ten_training_vectors_per_centroid():
    rng = np.random.default_rng(3)
    train, holdout = np.split(normalize_rows(rng.standard_normal((10_000, 64))), 2)
    index = MultiIndex.fit(train, size=501, threshold=0.98, recall=0.995)
    traversals = map(index.traverse, (holdout, rotate_vectors(holdout, 0.98, rng)))
    left_cells, right_cells = (
        np.split(cells, np.cumsum(counts)[:-1]) for cells, counts in traversals
    )
    assert (
        np.mean(
            [
                left[0] in right or right[0] in left
                for left, right in zip(left_cells, right_cells)
            ]
        )
        > 0.99
    )


def test_traverses_cells_in_distance_order_within_margin():
    rng = np.random.default_rng(2)
    index = MultiIndex(
        rng.standard_normal((7, 3)), rng.standard_normal((5, 4)), margin=6.0
    )
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    queries = rng.standard_normal((50, 7))
    cells, counts = index.traverse(queries)
    for query, visited in zip(queries, np.split(cells, np.cumsum(counts))):
        distances = ((centroids - query) ** 2).sum(axis=1)
        assert visited.tolist() == [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + 6
        ]


def test_hot_bucket_tiling_compares_each_pair_once(spark):
    def count_tile_rows(probes: pa.Table, entries: pa.Table) -> pa.Table:
        return pa.table({"probes": [len(probes)], "entries": [len(entries)]})

    df = spark.range(900).selectExpr(
        "7L AS bucket", "id AS node", "id < 400 AS is_probe"
    )
    tile_sizes = compare_in_tiles(
        df, count_tile_rows, "probes long, entries long", tile_rows=100
    ).collect()
    assert (
        sum(probes * entries for probes, entries in tile_sizes) == 400 * 500
        and max(map(max, tile_sizes)) < 130
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    assert_rows(embedding_duplicates(spark, sample_dir), compute_expected_rows(rows))
