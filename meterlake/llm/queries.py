"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meterlake.llm.bpe import round_trip
from meterlake.llm.embedding_dedup import find_embedding_duplicates
from meterlake.llm.license_scan import scan_licenses
from meterlake.llm.line_dedup import dedup_lines_report
from meterlake.llm.lm_scoring import in_fold, score_texts, train_language_model
from meterlake.llm.mixing import plan_mix
from meterlake.llm.quality import evaluate_quality
from meterlake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from meterlake.llm.simhash import find_simhash_duplicates
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.vocabulary import resolve_tokenizer_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
HELD_OUT_FOLD, FOLDS = 2, 7

# Weights 5, 2 and 1 are assigned round-robin. The mix is 1.5 times the corpus, with at most two epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(HELD_OUT_FOLD, FOLDS)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Replace the decoded text in a ``round_trip`` result with SHA-256 digests of the text and the token ids."""
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "token_ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir),
    )
    return with_digests(encoded).drop("token_ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its duplicate group (Hamming distance up to 4)."""
    return find_simhash_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines anywhere in the corpus."""
    return dedup_lines_report(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label, at a cosine similarity threshold of 0.98.

    Returns each vector's match count, its duplicate group, and whether it is the group's representative.
    """
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def _count(items: Column, field: str, value: str) -> Column:
    return size(F.filter(items, lambda item: item[field] == value)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, treating sources as owners and documents as repositories.

    Every match of the three base patterns produces a span. Any candidate classified as live by its ownership also
    produces a span of kind ``live`` over its value, regardless of which pattern matched it.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    kinds = lit([*base_kinds, "live"])
    findings = col("findings")

    def build_span(start: Column, kind: Column, end: Column) -> Column:
        formatted = concat_ws(":", kind, start, end)
        return struct(
            start.alias("start"),
            array_position(kinds, kind).alias("rank"),
            formatted.alias("listed"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(array_distinct(sort_array(spans)["listed"]), ",")

    base = F.filter(findings, lambda finding: finding["kind"].isin(base_kinds))
    live = F.filter(findings, lambda finding: finding["verdict"] == "live")
    base_spans = transform(
        base,
        lambda finding: build_span(finding["start"], finding["kind"], finding["end"]),
    )
    live_spans = transform(
        live,
        lambda finding: build_span(finding["value_start"], lit("live"), finding["end"]),
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(findings, "kind", kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat(base_spans, live_spans)).alias("spans"),
        *[
            _count(findings, "verdict", verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, all detected licenses, and its best match score."""
    matches = col("matches")
    exact_matches = F.filter(matches, lambda match: match["exact"])

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).alias("first_word"),
        array_max(exact_matches["start"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it is kept under cutoffs calibrated per language."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return evaluated.drop("n_lines", "n_capitals")
