"""Column expressions for tokenizing text, and helpers for joining per-document decisions back to the corpus."""

import string
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Delete each step's shuffle files when it finishes instead of waiting for garbage collection. A job that materializes
# every step then only needs enough disk space for its largest step.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Settings for intermediate tables keyed by hash. Hashes gain nothing from dictionary encoding and no downstream step
# needs them sorted, so prefer a shuffled hash join whenever AQE finds that all partitions on one side are small.
HASHED_TABLE_CONF = {
    "parquet.enable.dictionary": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words matching ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def document_key() -> Column:
    """Build a ``document`` join key that distinguishes documents even when IDs are duplicated or null.

    The key sorts by ID, nulls last. It depends only on row content, so it is deterministic across scans and retries.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    ).alias("document")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left-join ``decisions`` (at most one row per ``document``), nesting the corpus columns in a ``row`` struct.

    Operators compute decisions on narrow tables, so the text is shuffled only once, in this join. Duplicate keys occur
    only for identical documents with the same ID, and AQE splits any resulting skewed partitions.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), document_key() if join_key is None else join_key
    )
    return keyed_docs.join(decisions, "document", "left")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration for jobs that run inside the ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
