"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, which determines the expected number of copies per document. Within a source, a
single random offset is added to the cumulative sum of expected copies, and a document is emitted once for each integer
in its interval. Its copy count is therefore the expected value rounded down or up, and the sampling is unbiased.

Documents are sorted by size so that adjacent rounding errors cancel: a source misses its target by less than its
largest document. Cumulative sums run over slices of a narrow table, which spreads a skewed source across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.corpus import (
    WORD_PATTERN,
    document_key,
    index_range,
    text_or_empty,
    join_decisions,
)
from meterlake.operators.ordered import WindowScan, scan_slices
from meterlake.operators.skew import join_lookup
from meterlake.sources.scratch import materialize

Weights = DataFrame | Sequence[float]

# Decimal sums are exact, so copy counts do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(20, 14)"
_OFFSET_STEPS = 10**9


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def _unit_key() -> Column:
    return struct(document_key(), "source").alias("document")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none that is negative")
    rank_scan = WindowScan(
        [], [col("origin.source").asc_nulls_last()], running={"rank": lit(1)}
    )
    cycle = lit([float(weight) for weight in weights])
    return (
        scan_slices(sources, rank_scan)
        .withColumn("weight", cycle[(col("rank") - 1) % len(weights)])
        .drop("rank")
    )


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to rows of ``origin``, ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources (water-filling). Sources reach their caps in order of
    capacity per unit weight, so one scan in that order replaces iterative redistribution: each row computes the fill
    level assuming that exactly the preceding sources are capped, and the maximum level is used.
    """
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    scan = WindowScan(
        [],
        [try_divide(capacity, weight), "origin"],
        running={"room_so_far": capacity, "weight_so_far": weight},
        totals={"all_size": col("source_size"), "all_weight": weight},
    )
    scanned = materialize(scan_slices(sources, scan))
    remaining_words = col("all_size") * float(budget) - (col("room_so_far") - capacity)
    remaining_weight = col("all_weight") - col("weight_so_far") + weight
    fill_level = (
        scanned.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return scanned.select(
        *sources.columns, least(capacity, weight * fill_level).alias("target")
    )


def _plan_copies(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its count of identical ``rows`` and the ``copies`` to emit of each."""
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative and the number of epochs must be positive"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(_unit_key(), _source_key(), word_count.alias("size"))
    units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("rows"))
    )
    unit_words = col("size") * col("rows")
    sources = units.groupBy("origin").agg(F.sum(unit_words).alias("source_size"))
    targets = allocate_source_targets(
        _with_weights(sources, weights), budget, max_epochs
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    with_rates = join_lookup(
        units, targets.withColumn("expected", sampling_rate), ["origin"], "document"
    )

    sort_keys = [unit_words, xxhash64("document", lit(seed)), "document"]
    cumulative = scan_slices(
        with_rates,
        WindowScan(["origin"], sort_keys, running={"so_far": col("expected")}),
    )
    offset = (
        pmod(xxhash64("origin", lit(seed)), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    position = col("so_far") + offset
    return cumulative.withColumn(
        "copies", (floor(position) - floor(position - col("expected"))).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get zero weight, or a list
    assigned round-robin to the sources in code point order. Null is a separate source and sorts last. ``budget`` is
    the size of the mix as a multiple of the corpus. A source with no words gets no copies. Rows with the same id, text
    and source are all counted, and are sampled as one unit. The result is deterministic for a given seed, regardless
    of partitioning.
    """
    units = _plan_copies(docs, weights, budget, max_epochs, seed)
    return units.withColumn("repeat", explode(index_range(col("rows")))).select(
        "document.document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each input row, unchanged, repeated as many times as ``plan_mix`` specifies."""
    copies = materialize(
        _plan_copies(docs, weights, budget, max_epochs, seed).select(
            "document", "copies"
        )
    )
    with_copies = join_decisions(docs, copies, _unit_key())
    return with_copies.select("row", explode(index_range(col("copies")))).select(
        "row.*"
    )
