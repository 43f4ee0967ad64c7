"""Fuzzy license text detection using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to an index of their template offsets. Each hit votes for a
diagonal, defined as *document position minus template offset*. An exact copy falls on a single diagonal, while each
inserted or deleted word shifts later hits to an adjacent one, so nearby diagonals are merged. Each merged group is then
verified: the span must contain enough of the template's words in order, including all required words.

Documents are scanned once and never shuffled; only the hits are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlake.functions.evaluation import with_columns_no_inline
from meterlake.llm.corpus import index_range, lower_ascii, text_or_empty, split_words
from meterlake.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from meterlake.sources.scratch import materialize

# Applied to lowercased text: matches runs of digits, a-z and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_WORDS = 3
MIN_SCORE = 0.7
MAX_DRIFT = 5

# Limits the size of the broadcast template index, which has one row per word.
MAX_TEMPLATE_WORDS = 500_000


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], gram_words: int, max_drift: int
) -> DataFrame:
    """Return one row per template with its ``words``, ``required`` word offsets, n-gram size and allowed ``drift``."""
    rows, total_words = [], 0
    for template_id, template in enumerate(templates):
        words, required_offsets = [], []
        for segment_index, segment in enumerate(
            re.split(r"[\[\]]", template.text.encode().lower().decode())
        ):
            segment_words = re.findall(LICENSE_WORD_PATTERN, segment)
            if template.exact or segment_index % 2:
                required_offsets += range(len(words), len(words) + len(segment_words))
            words += segment_words
        total_words += len(words)
        if not words or total_words > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        # Keep the drift well below the template length so that consecutive copies are not merged.
        drift = (
            0
            if len(required_offsets) == len(words)
            else min(max_drift, len(words) // 4)
        )
        row = struct(
            lit(template_id).alias("template"),
            lit(template.label).alias("label"),
            lit(template.exact).alias("exact"),
            split(lit(" ".join(words)), " ").alias("words"),
            lit(required_offsets).cast("array<int>").alias("required"),
            lit(min(gram_words, len(words))).alias("k"),
            lit(drift).alias("drift"),
        )
        rows.append(row)
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _ngram_at(start: Column, gram_words: int) -> list[Column]:
    """Return ``k`` words from ``start``, padded with nulls, which both ``xxhash64`` and ``concat_ws`` ignore."""
    return [when(col("k") > i, get("words", start + i)) for i in range(gram_words)]


def _find_ngram_hits(
    docs: DataFrame, templates: DataFrame, gram_words: int
) -> DataFrame:
    """Return all document-template n-gram matches, plus one ``is_header`` row per document with a null template."""
    template_ngram = _ngram_at(col("offset"), gram_words)
    doc_ngram = _ngram_at(col("position"), gram_words)
    ngram_index = templates.withColumn(
        "offset", explode(index_range(size("words") - col("k") + 1))
    ).select(
        "template",
        "offset",
        xxhash64(*template_ngram).alias("hash"),
        concat_ws(" ", *template_ngram).alias("gram"),
    )
    ngram_sizes = sorted(row["k"] for row in templates.select("k").distinct().collect())

    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    ngrams = (
        with_columns_no_inline(
            texts, words=split_words(lower_ascii(col("text")), LICENSE_WORD_PATTERN)
        )
        .withColumn("position", explode(sequence(lit(-1), size("words") - 1)))
        .withColumn("k", explode(lit(ngram_sizes)))
        .withColumn("hash", when(col("position") >= 0, xxhash64(*doc_ngram)))
    )
    is_header = (col("position") < 0) & (col("k") == ngram_sizes[0])
    is_ngram_match = col("gram") == concat_ws(" ", *doc_ngram)
    hits = ngrams.join(broadcast(ngram_index), "hash", "left").filter(
        is_header | is_ngram_match
    )
    n_words = size("words").cast("long").alias("n_words")
    return hits.select(
        "row",
        "doc_id",
        n_words,
        is_header.alias("is_header"),
        "template",
        "position",
        "offset",
        "k",
    )


def _merge_diagonals(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge nearby diagonals into one row per group, with its sorted (position, offset) ``pairs`` of aligned words."""

    def build_pair(i: Column) -> Column:
        return struct(
            (col("position") + i).alias("position"), (col("offset") + i).alias("offset")
        )

    distinct_pairs = array_distinct(flatten(collect_list("pairs")))
    diagonal = col("diagonal")
    diagonals = (
        hits.withColumn("pairs", transform(index_range(col("k")), build_pair))
        .groupBy("row", "template", (col("position") - col("offset")).alias("diagonal"))
        .agg(count("*").alias("votes"), distinct_pairs.alias("pairs"))
        .join(broadcast(templates.select("template", "drift")), "template")
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy(diagonal)
    starts_new_group = coalesce(
        diagonal - lag(diagonal).over(diagonal_window) > col("drift"), lit(True)
    )
    return (
        diagonals.withColumn("is_apart", starts_new_group)
        .withColumn("group", count_if("is_apart").over(diagonal_window))
        .groupBy("row", "template", "group")
        .agg(
            F.sum("votes").alias("votes"),
            sort_array(flatten(collect_list("pairs"))).alias("pairs"),
        )
    )


def _verified(groups: DataFrame, templates: DataFrame, min_score: float) -> DataFrame:
    """Return a ``match`` for each group whose in-order alignment has all required phrases and meets ``min_score``."""

    def extend_chain(chain: Column, pair: Column) -> Column:
        last = element_at(chain, -1)
        is_increasing = (pair["position"] > last["position"]) & (
            pair["offset"] > last["offset"]
        )
        return when(is_increasing, concat(chain, array(pair))).otherwise(chain)

    def satisfies_adjacency(pair: Column, index: Column) -> Column:
        both_required = array_contains("required", pair["offset"]) & array_contains(
            "required", pair["offset"] + 1
        )
        return ~both_required | (
            get("chain", index + 1)["position"] == pair["position"] + 1
        )

    template_len = size("words")
    chain = col("chain")
    candidates = groups.join(broadcast(templates), "template").filter(
        col("votes") * col("k") >= min_score * template_len
    )
    aligned = with_columns_no_inline(
        candidates, chain=aggregate("pairs", F.slice("pairs", 1, 1), extend_chain)
    )
    start = chain[0]["position"].cast("long")
    end = element_at(chain, -1)["position"].cast("long") + 1
    score = size(chain) / greatest(template_len, end - start)
    has_required = size(array_except("required", chain["offset"])) == 0
    is_contiguous = ~array_contains(transform(chain, satisfies_adjacency), False)
    match = struct(
        start.alias("start"), end.alias("end"), "label", "exact", score.alias("score")
    )
    return aligned.filter(has_required & is_contiguous & (score >= min_score)).select(
        "row", match.alias("match")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + LICENSE_NOTICES,
    gram_words: int = NGRAM_WORDS,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and sorted ``matches`` for each row. Null or empty text has no words or matches.

    Each match has zero-based ``start`` and exclusive ``end`` word positions, the template's ``label`` and ``exact``
    flag, and a ``score``: the aligned word count divided by the template or span length, whichever is greater. All
    occurrences are reported, including overlapping ones. ``max_drift`` is the maximum number of words a single edit may
    insert or delete. Templates shorter than ``gram_words`` are treated as a single n-gram.
    """
    if not templates or gram_words < 1 or max_drift < 0 or not 0 < min_score <= 1:
        raise ValueError(
            "Give a template, a positive gram size, a drift from 0 and a score above 0 and up to 1"
        )
    template_table = _build_template_table(
        docs.sparkSession, templates, gram_words, max_drift
    )
    hits = materialize(_find_ngram_hits(docs, template_table, gram_words))
    matches = _verified(
        _merge_diagonals(hits.filter(~col("is_header")), template_table),
        template_table,
        min_score,
    )
    matches_by_doc = matches.groupBy("row").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    report = hits.filter("is_header").join(matches_by_doc, "row", "left")
    return report.select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )
