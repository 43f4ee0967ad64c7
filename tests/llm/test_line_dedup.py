"""Tests for line deduplication against a brute-force pairwise reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from meterlake.llm import line_dedup
from meterlake.llm.line_dedup import LineMatchConfig, dedup_lines, dedup_lines_report
from meterlake.llm.queries import deduplicated_lines
from tests.building import make_df
from tests.llm.corpora import (
    FORCE_SKEW_SETTINGS,
    Doc,
    make_corpus_df,
    collect_docs,
    reference_connected_components,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
    split_words,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def is_jaccard_similar(left: set[str], right: set[str]) -> bool:
    if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
        return False
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def get_nonblank_lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if split_words(line)]


def reference_dedup(docs: list[Doc]) -> Counter:
    shingle_sets = {
        line: shingles(line) for doc in docs for line in get_nonblank_lines(doc.text)
    }
    components = reference_connected_components(
        list(shingle_sets),
        lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b]),
    )
    seen_lines = set()
    deduped_docs = {}
    for doc in sorted(set(docs), key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        retained_lines = []
        for line in (doc.text or "").split("\n"):
            retained_lines += [] if line in seen_lines else [line]
            seen_lines |= components.get(line, set())
        deduped_docs[doc] = doc._replace(text=doc.text and "\n".join(retained_lines))
    return Counter(deduped_docs[doc] for doc in docs)


def replace_words(line: str, *positions: int) -> str:
    return " ".join(
        f"#{position}#" if position in positions else word
        for position, word in enumerate(line.split())
    )


def test_handles_exact_near_and_transitive_duplicates_and_edge_cases(spark):
    base_line = generate_text(1, 60)
    words = generate_text(2, 200).split()
    docs = [
        Doc(n, f"{generate_text(100 + n, 12)}\n\nMenu\n{replace_words(base_line, n)}\n")
        for n in range(50)
    ]
    docs += [Doc(100 - n, " ".join(words[3 * n : 3 * n + 90])) for n in range(20)]
    docs += [
        Doc(200, "Menu"),
        Doc(201, "menu\nMenu \nx\nx\n \n \nMenu"),
        Doc(202, replace_words(base_line, *range(0, 60, 6))),
    ]
    docs += [*make_edge_case_docs(), Doc(None, "Menu\nonly here")]
    assert collect_docs(dedup_lines(make_corpus_df(spark, docs))) == reference_dedup(
        docs
    )


def test_matches_non_pivot_pairs_in_hot_buckets_and_pairs_at_exact_threshold(
    spark, configure, monkeypatch
):
    configure(FORCE_SKEW_SETTINGS)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_IDS", 0)
    shared_prefix = generate_text(3, 60)
    chars = "".join(map(chr, range(0x1F600, 0x1F600 + 58)))
    docs = [
        Doc(n, f"{shared_prefix} {generate_text(n // 2, 25)}{'!' * (n % 2)}")
        for n in range(10, 210)
    ]
    # A Jaccard similarity of 40/50 is exactly at the threshold; 40/51 is below it.
    docs += [
        Doc(1, f"{chars[:57]}\n{chars[:47]}"),
        Doc(2, f"{chars[::-1]}\n{chars[::-1][:47]}"),
    ]
    expected = reference_dedup(docs)
    assert (
        expected[Doc(1, chars[:57])] == expected[docs[-1]] == expected[Doc(11, "")] == 1
    )
    hot_bucket_config = LineMatchConfig(bands=3, rows_per_band=1, tile_lines=30)
    assert (
        collect_docs(dedup_lines(make_corpus_df(spark, docs), hot_bucket_config))
        == expected
    )


def test_verifies_each_pair_once_and_skips_sketches_for_isolated_pairs(
    spark, monkeypatch
):
    original_verify = line_dedup._verified
    pair_counts = Counter()
    sketched_lines = set()

    def verify_spy(pairs_df, sketches_df, config):
        pair_counts.update(
            frozenset((row.one, row.other)) for row in pairs_df.distinct().collect()
        )
        sketched_lines.update(row.text for row in sketches_df.collect() if row.sketch)
        return original_verify(pairs_df, sketches_df, config)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    cluster_lines = [
        replace_words(generate_text(50, 60), position) for position in range(0, 60, 10)
    ]
    docs = [
        Doc(n, f"{generate_text(n, 60)}\n{replace_words(generate_text(n, 60), 30)}")
        for n in range(20)
    ] + [Doc(50, "\n".join(cluster_lines))]
    assert collect_docs(dedup_lines(make_corpus_df(spark, docs))) == reference_dedup(
        docs
    )
    assert set(pair_counts.values()) == {1} and sketched_lines == set(cluster_lines)


def test_isolated_pairs_with_repeated_shingles_match_at_exact_threshold(spark):
    pattern = "".join(map(chr, range(0x4E00, 0x4E28)))
    suffix = "abcdefghijk"
    # The repeated pattern always has 40 distinct shingles. 40/50 is exactly at the threshold; 40/51 is below it.
    docs = [
        Doc(1, f"{pattern * 9}\n{pattern * 2}{suffix[:10]}"),
        Doc(2, f"{pattern[::-1] * 9}\n{pattern[::-1] * 2}{suffix}"),
    ]
    actual = collect_docs(
        dedup_lines(make_corpus_df(spark, docs), LineMatchConfig(rows_per_band=1))
    )
    assert actual == reference_dedup(docs) == Counter([Doc(1, pattern * 9), docs[1]])


def test_shingles_respect_multibyte_character_boundaries(spark):
    rng = random.Random(0)
    alphabets = ["abc ", "abcdefgh é", "中文字", "😀😁", "a\x00\x7f\x80ÿ中😀"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (1, 7, 8, 9, 12, 33, 200)
    ]
    lines_df = make_df(spark, "text string", [(text,) for text in texts])
    hashed_rows = lines_df.select(
        "text", line_dedup._shingle_hashes("text", LineMatchConfig())
    ).collect()
    assert {text: len(set(hashes)) for text, hashes in hashed_rows} == {
        text: len(shingles(text)) for text in texts
    }
    assert len({value for _, hashes in hashed_rows for value in hashes}) == len(
        set().union(*map(shingles, texts))
    )


@pytest.mark.parametrize("n_shingles", [30, 50])
def test_short_lines_at_exact_threshold_share_lsh_bucket(spark, n_shingles):
    rng = random.Random(0)
    n_pairs = 5000
    trim_length = n_shingles // 10
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n_shingles + 7))
        for _ in range(n_pairs)
    ]
    rows = list(
        enumerate(
            [
                *[text[trim_length:] for text in texts],
                *[text[:-trim_length] for text in texts],
            ]
        )
    )
    buckets_by_line = defaultdict(set)
    for line, buckets in line_dedup._minhash_signatures(
        make_df(spark, "line long, text string", rows), LineMatchConfig()
    ).collect():
        buckets_by_line[line] |= set(buckets) - {None}
    assert (
        sum(
            bool(buckets_by_line[n] & buckets_by_line[n_pairs + n])
            for n in range(n_pairs)
        )
        / n_pairs
        > 0.995
    )


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_lines_report(make_corpus_df(spark, [])).collect() == []


def test_query_removes_duplicates_and_preserves_unique_lines_on_sample_data(
    spark, sample_dir
):
    input_docs = read_sample_docs(sample_dir)
    rows = deduplicated_lines(spark, sample_dir).collect()
    input_counts = Counter(
        line for doc in input_docs for line in get_nonblank_lines(doc.text)
    )
    output_counts = Counter(
        line for row in rows for line in get_nonblank_lines(row.text)
    )
    assert sorted(row.doc_id for row in rows) == sorted(
        doc.doc_id for doc in input_docs
    )
    assert (
        max(output_counts.values()) == 1
        and sum(row.n_removed for row in rows)
        == input_counts.total() - output_counts.total()
    )
    shingle_sets = {line: shingles(line) for line in input_counts}
    for removed_line in input_counts.keys() - output_counts.keys():
        assert any(
            line != removed_line
            and is_jaccard_similar(shingle_sets[removed_line], line_shingles)
            for line, line_shingles in shingle_sets.items()
        )
