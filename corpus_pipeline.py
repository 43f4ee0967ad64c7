"""Pipeline from raw documents to training token ids: filter, deduplicate lines and documents, mix, and tokenize.

    spark-submit --py-files meterlake.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
Stage outputs are materialized to shared storage, so losing an executor never forces a whole stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterlake import build_session
from meterlake.llm.bpe import round_trip
from meterlake.llm.line_dedup import dedup_lines
from meterlake.llm.mixing import mix_sources
from meterlake.llm.quality import filter_by_quality
from meterlake.llm.queries import (
    ENCODING_TOKENIZER,
    MIX_CONFIG,
    read_table,
    with_digests,
)
from meterlake.llm.simhash import drop_near_duplicates
from meterlake.llm.vocabulary import resolve_tokenizer_path
from meterlake.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the calibrated threshold for their language."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines and recompute ``n_chars``. No documents are dropped."""
    return dedup_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Documents emptied by line deduplication form a single cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, token count, and digests of the ids and decoded text."""
    return with_digests(round_trip(docs, resolve_tokenizer_path(ENCODING_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="where to write the result; it must not exist yet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
