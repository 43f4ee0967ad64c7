"""Test that secret spans match a Python regex baseline and that verdicts depend on the number of owners.

All credentials in this file are fake.
"""

import hashlib
import random
import re

from meterlake.llm.queries import secret_spans
from meterlake.llm.secret_scan import scan_secrets
from tests.comparing import assert_rows
from tests.llm.corpora import (
    FORCE_SKEW_SETTINGS,
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    read_sample_docs,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def find_baseline_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_matches_baseline(rows: list, docs: list[Doc]) -> None:
    def compute_expected_row(doc: Doc) -> tuple:
        spans = ",".join(find_baseline_spans(doc.text))
        return (
            doc.doc_id,
            *map(spans.count, SECRET_PATTERNS),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )

    without_live_spans = [
        (*row[:5], ",".join(s for s in row.spans.split(",") if "live" not in s))
        for row in rows
    ]
    assert_rows(without_live_spans, map(compute_expected_row, docs))


def test_spans_match_baseline_on_fuzzed_and_edge_case_docs(spark, tmp_path):
    fragments = [
        "token",
        "Password",
        "API_KEY",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "abc",
        "x1Y2z3",
        "AKIA",
    ]
    fragments += ["MADEUP12", "0123456789ab", "token="]
    docs = [
        Doc(n, "".join(random.Random(n).choices(fragments, k=120))) for n in range(300)
    ]
    docs += [*make_edge_case_docs(), *[Doc(400, "é secret: made-up-1 " * 5000)] * 2]
    make_corpus_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_baseline(secret_spans(spark, str(tmp_path)).collect(), docs)


def test_owner_count_distinguishes_examples_from_live_credentials(spark, configure):
    configure(FORCE_SKEW_SETTINGS)
    shared_token = "ghp_" + "MadeUp1" * 4
    private_token = "ghp_" + "MadeUp2" * 4
    docs = [
        Doc(n, f"see {shared_token}", source=owner)
        for n, owner in enumerate(["a", "a", "b", None])
    ]
    docs += [Doc(n, private_token, source="a") for n in [10, *range(10, 40)]]
    docs += [
        Doc(50, "password=changeme"),
        Doc(51, "db://ann:MadeUp34@host.example"),
        Doc(52, "nothing"),
    ]
    findings = {
        row.doc_id: [
            (
                f.kind,
                f.start,
                f.value_start,
                f.end,
                f.n_owners,
                f.n_repositories,
                f.verdict,
            )
            for f in row[1]
        ]
        for row in scan_secrets(make_corpus_df(spark, docs)).collect()
    }
    assert findings[0] == [("service", 4, 8, 36, 3, 4, "example")]
    assert findings[10] == [("service", 0, 4, 32, 1, 30, "live")]
    assert findings[50] == [("assign", 0, 9, 17, 1, 1, "weak")]
    assert findings[51] == [("address", 2, 9, 17, 1, 1, "live")]
    assert findings[52] == []


def test_empty_corpus(spark):
    assert scan_secrets(make_corpus_df(spark, [])).collect() == []


def test_query_on_sample_data_adds_live_spans_without_flagging_clean_docs(
    spark, sample_dir
):
    rows = secret_spans(spark, sample_dir).collect()
    assert_matches_baseline(rows, read_sample_docs(sample_dir))
    assert any("live" in row.spans for row in rows)
    assert all(row.n_assign + row.n_access + row.n_hex for row in rows if row.spans)
