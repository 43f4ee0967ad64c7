"""Detect credentials, and use ownership to distinguish live secrets from copied examples.

Regex patterns find candidates. Each candidate's value is hashed immediately, and distinct repositories and owners are
counted per hash across the corpus. A value shared by many owners comes from documentation or a template. A
random-looking value confined to one owner is probably a real credential. Plaintext values are never stored, shuffled or
returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meterlake.functions.evaluation import with_columns_no_inline
from meterlake.llm.corpus import text_or_empty
from meterlake.operators.skew import join_lookup
from meterlake.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule that keeps leftmost non-overlapping matches with at least ``min_length`` characters in ``group``.

    The capture group holds the credential's value and must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats: prefixed service tokens, JSON web tokens, bearer headers and passwords in URLs.
TOKEN_DETECTORS = (
    Detector(
        "service",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)([A-Za-z0-9_-]{20,})",
        1,
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer +([A-Za-z0-9._~+/=-]{20,})", 1),
    Detector("address", r"://[^\s:/@]++:([^\s:/@]{6,}+)(?=@)", 1),
)

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10
MIN_DISTINCT_CHARS = 6

# Keywords that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|xxxx"
)


def _looks_random(value: Column) -> Column:
    n_char_classes = sum(
        value.rlike(pattern).cast("int") for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    n_distinct_chars = size(array_distinct(split(value, "")))
    min_distinct = when(n_char_classes > 1, MIN_DISTINCT_CHARS).otherwise(
        2 * MIN_DISTINCT_CHARS
    )
    return (n_distinct_chars >= min_distinct) & ~value.rlike(_PLACEHOLDER_PATTERN)


def _build_match_structs(
    text: Column, matches: Column, detector_index: int, detector: Detector
) -> Column:
    """Build a metadata struct per match. ``advance`` is the distance from the previous match's end to its own end."""

    def build_struct(entry: Column) -> Column:
        gap = entry["gap"]
        match = entry["match"]
        value = entry["value"]
        return struct(
            lit(detector_index).alias("detector"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            when(length(value) >= detector.min_length, sha2(value, 256)).alias(
                "value_sha256"
            ),
            _looks_random(value).alias("looks_random"),
        )

    gaps = F.slice(split(text, detector.pattern), 1, size(matches))
    values = (
        regexp_extract_all(text, lit(detector.pattern), detector.group)
        if detector.group
        else matches
    )
    entries = arrays_zip(gaps, matches, values).cast(
        "array<struct<gap: string, match: string, value: string>>"
    )
    return when(size(matches) > 0, transform(entries, build_struct)).otherwise(array())


def _scan_documents(
    docs: DataFrame, detectors: Sequence[Detector], owner: str, repository: str
) -> DataFrame:
    """Return one row per document with a row id and its ``matches``. This is the only pass over the text."""
    text = col("text")
    df = docs.select(
        "doc_id",
        col(owner).alias("owner"),
        col(repository).alias("repository"),
        text_or_empty().alias("text"),
    )
    match_cols = {
        f"found_{i}": regexp_extract_all(text, lit(det.pattern), 0)
        for i, det in enumerate(detectors)
    }
    matches = concat(
        *[
            _build_match_structs(text, col(f"found_{i}"), i, det)
            for i, det in enumerate(detectors)
        ]
    )
    scanned = with_columns_no_inline(df, **match_cols).select(
        "doc_id", "owner", "repository", matches.alias("matches")
    )
    return materialize(scanned.withColumn("row", monotonically_increasing_id()))


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``value_sha256``, with partial aggregation before every shuffle."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_sha256", "owner").count()
    return per_owner.groupBy("value_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    detectors: Sequence[Detector] = BASE_DETECTORS + TOKEN_DETECTORS,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and then detector.

    A clean, empty or null text has no findings. Each finding has a ``kind``, ``start``, ``value_start`` and exclusive
    ``end`` in code points, ``value_sha256``, ``n_owners``, ``n_repositories`` and a ``verdict``:

    - ``example``: shared by at least ``example_owners`` owners, or by multiple owners across at least
      ``example_repositories`` repositories.
    - ``live``: looks random and is not an example. A single owner's value is never an example, however often it occurs.
    - ``weak``: everything else, such as plain words and placeholders.

    ``owner`` and ``repository`` are column names. Null counts as one owner or repository, and duplicate rows do not
    increase either count.
    """
    scanned = _scan_documents(docs, detectors, owner, repository)
    matches = (
        scanned.select("row", "owner", "repository", posexplode("matches"))
        .select("*", "col.*")
        .drop("col")
    )
    is_candidate = isnotnull("value_sha256")
    match_window = Window.partitionBy("row", "detector").orderBy("pos")
    candidates = matches.withColumn("end", F.sum("advance").over(match_window)).filter(
        is_candidate
    )
    with_counts = join_lookup(
        candidates,
        materialize(count_owners_and_repositories(matches.filter(is_candidate))),
        ["value_sha256"],
        "row",
    )

    n_owners = col("n_owners")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (col("n_repositories") >= example_repositories)
    )
    finding = struct(
        (col("end") - col("length")).alias("start"),
        "detector",
        lit([det.kind for det in detectors])[col("detector")].alias("kind"),
        (col("end") - col("value_length")).alias("value_start"),
        "end",
        "value_sha256",
        "n_owners",
        "n_repositories",
        when(is_example, "example")
        .when(col("looks_random"), "live")
        .otherwise("weak")
        .alias("verdict"),
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("detector")
    )
    findings = with_counts.groupBy("row").agg(sorted_findings.alias("findings"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
