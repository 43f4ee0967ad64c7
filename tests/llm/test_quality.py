"""Test that quality metrics match a Python reference and calibrated cutoffs bound false rejections on unlabelled data.

The low-quality texts are synthetic.
"""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from meterlake.llm.quality import (
    RiskPolicy,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
)
from meterlake.llm.queries import quality_verdicts
from tests.building import make_df, read_rows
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

LABELS_SCHEMA = "doc_id long, quality int"
MEASURED_SCHEMA = "document struct<doc_id: long>, stratum string, severity double, base_failed boolean"


def measures_by_hand(doc: Doc) -> tuple:
    words = split_words(doc.text)
    text = doc.text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def compute_cutoffs(
    spark, strata: dict[str, list[tuple[float, int]]]
) -> dict[str, float]:
    rows = list(
        enumerate(
            (stratum, *sample)
            for stratum, samples in strata.items()
            for sample in samples
        )
    )
    metrics_df = make_df(
        spark,
        MEASURED_SCHEMA,
        [
            ({"doc_id": n}, stratum, severity, False)
            for n, (stratum, severity, _) in rows
        ],
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, quality) for n, (_, _, quality) in rows]
    )
    return {
        row.stratum: row.cutoff
        for row in calibrate_cutoffs(metrics_df, labels_df).collect()
    }


def test_metrics_and_verdicts_with_edge_case_docs_and_labels(spark, configure):
    configure(FORCE_SKEW_SETTINGS)
    fragments = ["a ", "b ", "ab ", "#", "\n", " \n", "😀", "\r"]
    fuzzed_docs = [
        Doc(500 + n, "".join(random.Random(n).choices(fragments, k=2 * n)), "xx")
        for n in range(100)
    ]
    clean_docs = [Doc(n, generate_text(n), None) for n in range(150)]
    low_quality_docs = [
        Doc(200, generate_text(200).replace(" ", "### "), None),
        Doc(201, generate_text(201).upper(), None),
    ]
    docs = [
        *clean_docs,
        *low_quality_docs,
        Doc(202, low_quality_docs[0].text, "unlabelled"),
        Doc(203, generate_text(1, 49)),
        Doc(204, generate_text(1, 50)),
    ]
    docs += fuzzed_docs + make_edge_case_docs()
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *[(n, 1) for n in range(100)],
            (0, 0),
            (1, None),
            (None, 1),
            (777_777, 0),
            (201, 0),
        ],
    )

    rows = evaluate_quality(make_corpus_df(spark, docs), labels_df).collect()
    assert_rows(
        [(*row[:6], row.base_failed) for row in rows], map(measures_by_hand, docs)
    )
    assert {row.doc_id for row in rows if row.kept == row.base_failed} == {200, 201}
    expected_docs = [
        doc
        for doc in docs
        if doc not in low_quality_docs and not measures_by_hand(doc)[-1]
    ]
    assert collect_docs(
        filter_by_quality(make_corpus_df(spark, docs), labels_df)
    ) == Counter(expected_docs)


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 200), (700, 15_000)]
    rows = (
        make_df(spark, "k long, n long", cases)
        .select(binomial_cdf(col("k"), col("n"), 0.05))
        .collect()
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [row[0] for row in rows] == pytest.approx(
        [float(value) for value in expected], rel=1e-8
    )


def test_cutoffs_prioritize_false_rejection_limit_over_accuracy(spark):
    rng = random.Random(0)
    strata = {
        str(scale): [
            (rng.uniform(0, scale), quality) for quality in [1] * 400 + [0] * 900
        ]
        for scale in (1.02, 1.5, 2.2, 3.1, 4.4, 6.3, 9.0)
    }
    true_rates = [
        1 - cutoff / float(stratum)
        for stratum, cutoff in compute_cutoffs(spark, strata).items()
    ]
    assert (
        len(true_rates) == len(strata)
        and 0 < max(true_rates) <= RiskPolicy().max_false_rejection
    )


def test_required_sample_size_grows_with_stratum_count(spark):
    def make_samples(n_good: int) -> list[tuple[float, int]]:
        return [(0.1, 1)] * n_good + [(5.0, 0)]

    # 0.95 ** 59 is just below 0.05, and 0.95 ** 72 is just below 0.05 / 2.
    assert set(compute_cutoffs(spark, {"a": make_samples(59)})) == {"a"}
    assert set(
        compute_cutoffs(spark, {"a": make_samples(71), "b": make_samples(72)})
    ) == {"b"}


def test_empty_corpus_without_labels(spark):
    assert not collect_docs(
        filter_by_quality(make_corpus_df(spark, []), make_df(spark, LABELS_SCHEMA, []))
    )


def test_query_on_sample_data(spark, sample_dir):
    rows = quality_verdicts(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in rows], map(measures_by_hand, read_sample_docs(sample_dir))
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(sample_dir, "labels")
    }
    rejected_counts = Counter(
        quality_by_id.get(row.doc_id)
        for row in rows
        if not row.kept and not row.base_failed
    )
    assert (
        rejected_counts[0] > 10
        and rejected_counts[1] <= 2
        and not any(row.kept and row.base_failed for row in rows)
    )
