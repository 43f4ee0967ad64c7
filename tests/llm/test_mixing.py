"""Test that source targets match a Python reference and sampled word counts are within one document of them."""

import math
from collections import Counter

from meterlake.llm.mixing import mix_sources, plan_mix
from meterlake.llm.queries import MIX_CONFIG, source_mix
from tests.building import make_df
from tests.by_hand import group_rows
from tests.comparing import assert_rows
from tests.llm.corpora import (
    FORCE_SKEW_SETTINGS,
    Doc,
    make_corpus_df,
    collect_docs,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
    split_words,
)


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            active_weights.values()
        )
        if not (
            over_cap := [
                source
                for source, weight in active_weights.items()
                if weight * scale > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: weight * scale for source, weight in active_weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del active_weights[source]


def assert_follows_recipe(plan: list, docs: list[Doc]) -> None:
    by_source = group_rows(docs, lambda doc: doc.source)
    sizes = {
        source: sum(len(split_words(doc.text)) for doc in source_docs)
        for source, source_docs in by_source.items()
    }
    targets = compute_expected_targets(sizes)
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert_rows([row[:4] for row in plan], expected)
    for source, rows in group_rows(plan, lambda row: row.source).items():
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
        assert all(
            row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
            for row in rows
        )
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(spark, configure):
    sources = ["hot"] * 8 + ["", "Z", "é", "😀", "￿"]
    docs = [
        Doc(n, generate_text(n, 5 + n % 40), source=sources[n % len(sources)])
        for n in range(600)
    ]
    docs += [*make_edge_case_docs(), Doc(700, "", source="wordless")]
    plan = plan_mix(make_corpus_df(spark, docs), **MIX_CONFIG).collect()
    assert_follows_recipe(plan, docs)

    configure(
        FORCE_SKEW_SETTINGS
        | {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    copies = {
        (row.doc_id, row.size, row.source): row.copies
        for row in plan
        if row.doc_id != 9006
    }
    mixed = collect_docs(mix_sources(make_corpus_df(spark, docs[::-1]), **MIX_CONFIG))
    assert mixed.total() == sum(row.copies for row in plan)
    assert all(
        mixed[d] == copies[d.doc_id, len(split_words(d.text)), d.source]
        for d in docs
        if d.doc_id != 9006
    )


def test_mix_respects_weights_dataframe_and_seed(spark):
    docs_df = make_corpus_df(
        spark, [Doc(n, "two words", source="abc"[n % 3]) for n in range(120)]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("unused", 9.0)]
    )
    mixes = [
        collect_docs(mix_sources(docs_df, weights_df, budget=1 / 3, seed=seed))
        for seed in (0, 1)
    ]
    assert [Counter(doc.source for doc in mix.elements()) for mix in mixes] == [
        {"a": 30, "b": 10}
    ] * 2
    assert mixes[0] != mixes[1]


def test_empty_corpus(spark):
    assert not collect_docs(mix_sources(make_corpus_df(spark, []), **MIX_CONFIG))


def test_query_on_sample_data(spark, sample_dir):
    assert_follows_recipe(
        source_mix(spark, sample_dir).collect(), read_sample_docs(sample_dir)
    )
