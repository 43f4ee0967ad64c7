"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule has a nominal limit, and a document's *severity* is its largest ratio of observed value to limit. For each
stratum, such as a language, a severity cutoff is chosen by testing a fixed grid on labelled documents (Angelopoulos et
al., "Learn then Test", 2021). The rules and the grid do not depend on the labels, so the labels act as a holdout set.

A cutoff is *certified* if an exact binomial test rejects the hypothesis that its false rejection rate exceeds
``max_false_rejection``. Cutoffs within a stratum are nested, so testing them from lenient to strict needs no
multiple-testing correction; across strata, a Bonferroni correction is applied. All certified cutoffs hold
simultaneously at the stated confidence, so it is safe to select the one with the fewest misclassifications on the
labels. A stratum with too few labels to certify a cutoff gets none.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    col,
    count,
    desc,
    exp,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    log,
    log1p,
    posexplode,
    regexp_count,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterlake.functions.evaluation import with_columns_no_inline
from meterlake.llm.corpus import (
    WORD_PATTERN,
    document_key,
    index_range,
    text_or_empty,
    join_decisions,
    split_words,
)
from meterlake.operators.skew import join_lookup
from meterlake.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Each rule limits the ratio of two metrics. The values are conventional for web text.
NOMINAL_LIMITS = {
    ("n_symbols", "n_words"): 0.1,
    ("n_dup_lines", "n_lines"): 0.3,
    ("n_repeat_words", "n_words"): 0.25,
    ("n_capitals", "word_chars"): 0.2,
    ("word_chars", "n_words"): 10.0,
    ("n_words", "word_chars"): 1 / 3,
}

# Candidate cutoffs, from 0.5 to 16 times the nominal limits.
CUTOFF_GRID = [2 ** (step / 8) for step in range(-8, 33)]

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


@dataclass(frozen=True)
class RiskPolicy:
    """Settings for cutoff calibration.

    With probability ``confidence``, no stratum's cutoff rejects more than ``max_false_rejection`` of its good
    documents. The guarantee applies to documents that pass the fixed base rules, and assumes that the labelled ones are
    a random sample of their stratum. ``stratum`` is a column name in the corpus; null is a separate stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    limits: dict[tuple[str, str], float] = field(default_factory=NOMINAL_LIMITS.copy)

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "The rejection rate must lie between 0 and 1, and the confidence between 0.5 and 1"
            )


def _sorted_windows(words: Column) -> Column:
    """Return the hash and start index of every word n-gram, sorted so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    return sort_array(
        transform(index_range(size(words) - WINDOW_WORDS + 1), build_ngram)
    )


def _count_repeated_words(hashes: Column, starts: Column) -> Column:
    """Count the words covered by a repeated n-gram. The inputs must be sorted by hash."""
    repeated = F.filter(
        starts,
        lambda _, i: (hashes[i] == get(hashes, i - 1))
        | (hashes[i] == get(hashes, i + 1)),
    )
    positions = transform(
        repeated,
        lambda start: array(*[start + offset for offset in range(WINDOW_WORDS)]),
    )
    return size(array_distinct(flatten(positions)))


def measure_quality(docs: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Compute each row's ``document`` key, ``stratum``, metrics, ``base_failed`` and ``severity`` without a shuffle."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    stratum = struct(col(policy.stratum).alias("name")).alias("stratum")
    df = docs.select(document_key(), stratum, text_or_empty().alias("text"))
    df = with_columns_no_inline(
        df,
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = with_columns_no_inline(df, windows=_sorted_windows(words))
    df = with_columns_no_inline(
        df, contents=col("windows.content"), starts=col("windows.start")
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("contents"), col("starts")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    df = df.select(
        "document",
        "stratum",
        *[metrics[name].cast("long").alias(name) for name in _METRIC_COLUMNS]
    )
    n_words = col("n_words")
    ratios = [
        try_divide(numerator, denominator) / limit
        for (numerator, denominator), limit in policy.limits.items()
    ]
    return df.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "severity": greatest(*ratios, lit(0.0)),
        }
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space to avoid underflow."""
    log_p_zero = trials * log1p(lit(-rate))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return aggregate(
        index_range(successes), initial, add_term, lambda acc: exp(acc["total"])
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return one row per stratum that has a certified ``cutoff``, with the supporting counts and ``p_value``.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null labels are ignored, a document with conflicting
    labels counts as good, and duplicate rows count once.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    eligible = (
        metrics.filter(~col("base_failed"))
        .select("document.doc_id", "stratum", "severity")
        .distinct()
    )
    n_exceeded = size(
        F.filter(lit(CUTOFF_GRID), lambda cutoff: col("severity") > cutoff)
    )
    histogram = materialize(
        eligible.join(doc_labels, "doc_id")
        .groupBy("stratum", "is_good", n_exceeded.alias("exceeded"))
        .count()
    )
    alpha_per_stratum = (1 - policy.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("is_good")
    is_rejected = col("step") < col("exceeded")
    cutoff_counts = (
        histogram.select("*", posexplode(lit(CUTOFF_GRID)).alias("step", "cutoff"))
        .groupBy("stratum", "cutoff")
        .agg(
            count_documents(is_good).alias("good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good).alias("bad"),
            count_documents(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    good = col("good")
    good_rejected = col("good_rejected")
    rate = policy.max_false_rejection
    # At or above the expected count the p-value is at least 0.5, so the cutoff cannot be certified.
    p_value = when(good_rejected < good * rate, binomial_cdf(good_rejected, good, rate))
    certified = cutoff_counts.withColumn("p_value", p_value).filter(
        col("p_value") <= alpha_per_stratum
    )
    window = Window.partitionBy("stratum")
    n_errors = good_rejected + col("bad_kept")
    best = certified.withColumn("fewest", F.min(n_errors).over(window)).filter(
        n_errors == col("fewest")
    )
    # Break ties with the median cutoff, which leaves the widest margin to both good and bad documents.
    is_median = row_number().over(window.orderBy(desc("cutoff"))) == ceil(
        count("*").over(window) / 2
    )
    return (
        best.withColumn("is_middle", is_median)
        .filter("is_middle")
        .drop("fewest", "is_middle")
    )


def _with_quality_verdict(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    metrics = materialize(measure_quality(docs, policy))
    cutoffs = materialize(
        calibrate_cutoffs(metrics, labels, policy).select("stratum", "cutoff")
    )
    within_cutoff = isnull("cutoff") | (col("severity") <= col("cutoff"))
    joined = join_lookup(metrics, cutoffs, ["stratum"], "document", "left")
    return joined.withColumn("kept", ~col("base_failed") & within_cutoff)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``kept``, ``severity`` and its stratum's ``cutoff``.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with more than half of
    their words in repeated trigrams. The cutoff is inclusive. Without labels, only the base rules apply.
    """
    evaluated = _with_quality_verdict(docs, labels, policy)
    return evaluated.select(
        "document.doc_id", *_METRIC_COLUMNS, "base_failed", "kept", "severity", "cutoff"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as kept, unchanged."""
    rejected = _with_quality_verdict(docs, labels, policy).filter(~col("kept"))
    decisions = materialize(
        rejected.select(
            struct("document", "stratum.name").alias("document"), "kept"
        ).distinct()
    )
    join_key = struct(document_key(), col(policy.stratum).alias("name")).alias(
        "document"
    )
    return (
        join_decisions(docs, decisions, join_key).filter(isnull("kept")).select("row.*")
    )
