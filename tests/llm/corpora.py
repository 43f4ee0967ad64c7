"""Builders and helpers for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.operators.skew import MIN_HOT_ROWS_SETTING
from tests.building import make_df

# Disable automatic broadcast joins and treat even tiny groups as hot keys.
FORCE_SKEW_SETTINGS = {
    MIN_HOT_ROWS_SETTING: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "count",
    "line",
    "lines",
    "words",
    "size",
    "kept",
    "copies",
    "col",
    "value",
    "a.b",
]

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "wu",
    "an",
    "el",
    "ist",
    "or",
    "ung",
    "é",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate one line of random, mostly distinct words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls in each column, empty, blank and long texts, duplicate IDs and rows, and unusual Unicode."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\r\n\v\f\n"),
        Doc(None, generate_text(9004)),
        Doc(None, None, None, None),
        Doc(9005, generate_text(9005), None, None),
        Doc(9006, generate_text(9006)),
        Doc(9006, generate_text(9006)),
        Doc(9006, generate_text(9007)),
        Doc(-5, "Ünï cödé İK ΣΑΣ 😀😀 \x00 é x\u0085y\x1c z\r\nIt's 12,5 中文　   ok"),
        Doc(9008, "\n".join(generate_text(10_000 + n, 400) for n in range(40))),
    ]


def make_corpus_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of documents with ``CONFLICTING_COLUMNS`` appended."""
    docs_df = make_df(
        spark, "doc_id long, text string, lang string, source string", docs
    )
    return docs_df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_docs(df: DataFrame) -> Counter:
    """Count each document in a transformed ``make_corpus_df`` result, asserting its extra columns are unchanged."""
    assert df.columns == [*Doc._fields, *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[4:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(Doc(*row[:4]) for row in rows)


def read_sample_docs(data_dir: str) -> list[Doc]:
    """Read the documents table from a data directory without Spark."""
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_connected_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
