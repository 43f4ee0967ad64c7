"""Tests for exact matching of base license phrases at any position and fuzzy matching of edited notices."""

import random
import re

from meterlake.llm.license_scan import scan_licenses
from meterlake.llm.license_templates import LICENSE_NOTICES, Template
from meterlake.llm.queries import license_labels
from tests.comparing import assert_rows
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    ascii_lower,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
)

LICENSE_PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def base_by_hand(doc: Doc) -> tuple:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(doc.text))
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc.doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_matches_baseline(rows: list, docs: list[Doc]) -> None:
    assert_rows([row[:6] for row in rows], map(base_by_hand, docs))
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_finds_base_phrases_in_random_and_edge_case_docs(spark, tmp_path):
    fragments = [
        "CC ",
        "by-",
        "cc_by ",
        "General Public ",
        "license.",
        "all\n",
        "rights ",
        "RESERVED ",
        "é",
        " ",
        "1",
    ]
    docs = [
        Doc(n, "".join(random.Random(n).choices(fragments, k=n))) for n in range(200)
    ]
    docs += [*make_edge_case_docs(), *[Doc(300, "cc by " * 2000)] * 2]
    make_corpus_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_baseline(license_labels(spark, str(tmp_path)).collect(), docs)


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    words = [f"w{n}" for n in range(30)]
    words_by_doc = {
        1: ["x", "y", *words, *words],
        2: [*words[:10], "put", "in", *words[10:20], *words[21:]],
        3: [*words[:15], *["gap"] * 20, *words[15:]],
        4: [*words[15:], *words[:15]],
        5: [*words[:5], "other", *words[6:]],
        6: words[:12],
    }
    docs_df = make_corpus_df(
        spark,
        [
            Doc(doc_id, " ".join(doc_words))
            for doc_id, doc_words in words_by_doc.items()
        ],
    )
    scanned_df = scan_licenses(
        docs_df, [Template("made-up", " ".join(words).replace("w5", "[w5]"))]
    )
    matches_by_doc = {
        row.doc_id: [(m.start, m.end, m.score) for m in row.matches]
        for row in scanned_df.collect()
    }
    assert matches_by_doc == {
        1: [(2, 32, 1.0), (32, 62, 1.0)],
        2: [(0, 31, 29 / 31)],
        3: [],
        4: [],
        5: [],
        6: [],
    }


def test_detects_every_notice_without_matching_similar_licenses(spark):
    docs = [
        Doc(n, f"{generate_text(n, 9)} {notice.text} {generate_text(n, 9)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    for row in scan_licenses(make_corpus_df(spark, docs), LICENSE_NOTICES).collect():
        expected_label, matched_labels = LICENSE_NOTICES[row.doc_id].label, {
            match.label for match in row.matches
        }
        assert expected_label in matched_labels and all(
            expected_label.startswith(label) for label in matched_labels
        )


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = license_labels(spark, sample_dir).collect()
    assert_matches_baseline(rows, read_sample_docs(sample_dir))
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows
    }
