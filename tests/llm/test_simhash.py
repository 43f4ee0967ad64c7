"""Test SimHash fingerprints and duplicate clusters against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterlake.llm.queries import simhash_duplicates
from meterlake.llm.simhash import (
    allocate_thresholds,
    drop_near_duplicates,
    partition_bits,
    link_fingerprints,
    find_simhash_duplicates,
)
from meterlake.llm.union_find import connected_components
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    FORCE_SKEW_SETTINGS,
    Doc,
    make_corpus_df,
    collect_docs,
    reference_connected_components,
    ascii_lower,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def make_hamming_predicate(max_distance: int):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def compute_expected_rows(docs: list[Doc]) -> list[tuple]:
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    components = reference_connected_components(fingerprints, make_hamming_predicate(4))
    id_fp_pairs = [
        (d.doc_id, fp) for d, fp in zip(docs, fingerprints) if d[0] is not None
    ]
    return [
        (
            doc.doc_id,
            f"{fp:016x}",
            min(
                (
                    doc_id
                    for doc_id, other_fp in id_fp_pairs
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc, fp in zip(docs, fingerprints)
    ]


def test_finds_and_drops_near_duplicates_with_edge_cases(spark):
    long_text = generate_text(1, 3000)
    docs = [
        *make_edge_case_docs(),
        Doc(1, long_text),
        Doc(2, f"{long_text} more"),
        Doc(3, "Two  WORDS"),
        Doc(4, "two\nwords"),
    ]
    expected = compute_expected_rows(docs)
    assert (2, 1) in [(doc_id, component) for doc_id, _, component in expected]
    assert_rows(find_simhash_duplicates(make_corpus_df(spark, docs)), expected)
    canonical_docs = {
        doc
        for doc, (doc_id, _, component) in zip(docs, expected)
        if doc_id == component
    }
    assert collect_docs(drop_near_duplicates(make_corpus_df(spark, docs))) == Counter(
        canonical_docs
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 2), (6, 3), (1, 5)]
)
def test_links_match_reference_with_dense_clusters_chains_and_constant_bits(
    spark, distance, partitions
):
    rng = random.Random(distance)

    def flip_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [flip_bits(2**63 + 12345, rng.randint(0, 5)) for _ in range(400)]
    for _ in range(300):
        base = rng.getrandbits(rng.choice([30, 64]))
        fingerprints += [
            base,
            neighbor := flip_bits(base, distance),
            flip_bits(neighbor, distance),
            flip_bits(base, distance + 1),
        ]
    nodes = sorted(set(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    links_df = link_fingerprints(
        make_df(spark, "node long", zip(nodes)).coalesce(2),
        distance,
        partitions,
        tile_rows=1500,
    )
    components = reference_connected_components(nodes, make_hamming_predicate(distance))
    assert_rows(
        links_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, query].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = partition_bits(bits.T @ bits, len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4)) and sorted(
        np.concatenate(partitions)
    ) == list(range(64))


def test_connected_components_on_shuffled_chain_and_skewed_star_graph(spark, configure):
    configure(FORCE_SKEW_SETTINGS)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(100, 300)],
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)


def test_empty_corpus(spark):
    assert find_simhash_duplicates(make_corpus_df(spark, [])).collect() == []
    assert not collect_docs(drop_near_duplicates(make_corpus_df(spark, [])))


def test_query_on_sample_data(spark, sample_dir):
    assert_rows(
        simhash_duplicates(spark, sample_dir),
        compute_expected_rows(read_sample_docs(sample_dir)),
    )
