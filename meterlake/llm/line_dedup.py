"""Remove exact and near-duplicate lines from a corpus using MinHash LSH over character shingles.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature, and LSH banding assigns similar
lines to the same buckets. Candidate pairs are verified by the exact Jaccard similarity of their shingle sets,
union-find groups the matches into connected components, and only the first line of each component is kept.

A bucket of two yields one pair; larger buckets are never expanded into all pairs. Their members are first compared with
the most frequent line (the pivot), which connects a cluster of near-duplicates in linear time. Only pairs still in
different components are then considered, using a tiled join and two filters with no false negatives. The resulting
components are the same as if every pair in each bucket had been verified.

Lines are identified by a 64-bit hash. About three collisions are expected among 10^10 distinct lines.
"""

import math
import random
import string
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    encode,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.functions.evaluation import with_columns_no_inline
from meterlake.llm.corpus import (
    HASHED_TABLE_CONF,
    SHUFFLE_CLEANUP_CONF,
    document_key,
    index_range,
    settings,
    join_decisions,
)
from meterlake.llm.union_find import (
    look_up,
    may_have_hot_keys,
    connected_components,
    with_root,
)
from meterlake.operators.skew import detect_hot_keys, join_lookup, with_group_aggregates
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialize, staged

# Maximum number of candidate ids (8 bytes each) to broadcast when fetching their text. Above this, lines are shuffled.
MAX_BROADCAST_IDS = 2_000_000

# More bins would be cheaper, but short lines would leave too many bins empty, causing missed matches.
# Must be a power of two, so that the low bits of a shingle hash select its bin.
_MAX_BINS = 4

_PARITY_WORDS = 16
_HOT_BUCKET_SAMPLE = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if their ``shingle_chars``-character shingle sets have Jaccard similarity of at least ``threshold``.

    A signature has ``bands`` bands of ``rows_per_band`` MinHash values. With the defaults, a pair shares a bucket with
    probability above 0.99 at the threshold, and above 0.999 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    rows_per_band: int = 5
    tile_lines: int = 2000
    seed: int = 0

    def __post_init__(self):
        sizes = self.shingle_chars, self.bands, self.rows_per_band, self.tile_lines
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its corpus location (``place``), ``text`` and hash id (``line``)."""
    exploded = docs.select(document_key(), "text").select(
        "document", posexplode(split("text", "\n"))
    )
    return exploded.filter(ltrim("col", lit(string.whitespace)) != "").select(
        struct("document", "pos").alias("place"),
        col("col").alias("text"),
        xxhash64("col").alias("line"),
    )


def _encode_fixed_width(text: str) -> Column:
    """Encode text as UTF-32 (four bytes per character) so shingles can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _shingle_starts(encoded: Column, matching: LineMatchConfig) -> Column:
    return sequence(
        lit(1),
        greatest(length(encoded) - 4 * matching.shingle_chars + 1, lit(1)),
        lit(4),
    )


def _shingle_hash(encoded: Column, start: Column, matching: LineMatchConfig) -> Column:
    return xxhash64(substring(encoded, start, 4 * matching.shingle_chars))


def _shingle_hashes(text: str, matching: LineMatchConfig) -> Column:
    """Return an array of the text's shingle hashes, including duplicates."""

    def hash_shingles(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded, matching),
            lambda start: _shingle_hash(encoded, start, matching),
        )

    # A lambda copies a binary column on every read. Binding it as an outer lambda's argument avoids the copies.
    return transform(array(_encode_fixed_width(text)), hash_shingles)[0]


def _permute_hash(
    shingle: Column, number: int, n_permutations: int, seed: int
) -> Column:
    """Apply permutation ``number`` of ``n_permutations``. Hashes are already random, so rotate-and-XOR is enough."""
    rotation = 64 * number // n_permutations
    mask = random.Random(f"{seed}/{number}").getrandbits(64) - 2**63
    return (
        shiftleft(shingle, rotation)
        .bitwiseOR(shiftrightunsigned(shingle, 64 - rotation))
        .bitwiseXOR(mask)
    )


def _minhash_signatures(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the LSH ``buckets`` for each distinct line and bin. Shingles are processed in a single codegen loop.

    As in one-permutation hashing (Li et al., 2012), shingles are assigned to bins by hash, so each updates only its
    own bin's MinHash values. Bands are divided evenly among the bins.
    """
    encoded = col("wide")
    shingle = col("shingle")
    n_bins = math.gcd(matching.bands, _MAX_BINS)
    bands_per_bin = matching.bands // n_bins
    min_cols = [f"min_{n}" for n in range(bands_per_bin * matching.rows_per_band)]
    distinct_lines = (
        lines.groupBy("line")
        .agg(first("text").alias("text"))
        .select("line", _encode_fixed_width("text").alias("wide"))
    )
    starts = distinct_lines.withColumn(
        "start", explode(_shingle_starts(encoded, matching))
    )
    shingles = starts.select(
        "line", _shingle_hash(encoded, col("start"), matching).alias("shingle")
    )
    minhashes = shingles.groupBy(
        "line", shingle.bitwiseAND(n_bins - 1).alias("bin")
    ).agg(
        *[
            F.min(_permute_hash(shingle, n, len(min_cols), matching.seed)).alias(name)
            for n, name in enumerate(min_cols)
        ]
    )
    buckets = [
        xxhash64(lit(band), "bin", *min_cols[band::bands_per_bin])
        for band in range(bands_per_bin)
    ]
    return minhashes.select("line", array(*buckets).alias("buckets"))


def _flatten_signatures(signatures: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Expand ``buckets`` into one column per bucket, which is faster to write and read than an array."""
    bands = range(matching.bands // math.gcd(matching.bands, _MAX_BINS))
    return signatures.select(
        "line", *[col("buckets")[band].alias(f"bucket_{band}") for band in bands]
    )


def _small_task_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that fit ``_minhash_signatures`` groups (probed once per character) in a task's fast hash map."""
    return {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            3 * shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return (``bucket``, ``line``) rows for buckets with multiple members. Hot buckets are salted and always kept."""
    members = signatures.select(
        explode(array(*signatures.drop("line").columns)).alias("bucket"), "line"
    )
    # Hot key detection only affects partitioning, so a sample of the lines is enough.
    is_hot = detect_hot_keys(
        members.filter(col("line") % _HOT_BUCKET_SAMPLE == 0), ["bucket"]
    )
    if is_hot is None:
        is_shared = count("*").over(Window.partitionBy("bucket")) > 1
    else:
        salt = when(is_hot, col("line") % shuffle_partitions(signatures.sparkSession))
        is_shared = is_hot | (count("*").over(Window.partitionBy("bucket", salt)) > 1)
    return (
        members.withColumn("is_shared", is_shared).filter("is_shared").drop("is_shared")
    )


def _places(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for every line occurrence, with ``text`` populated only for bucket members."""
    candidate_ids = materialize(
        members.select("line").distinct().withColumn("is_wanted", lit(True))
    )
    if candidate_ids.count() <= MAX_BROADCAST_IDS:
        flagged_lines = lines.join(broadcast(candidate_ids), "line", "left")
    else:
        flagged_lines = join_lookup(lines, candidate_ids, ["line"], "place", "left")
    return flagged_lines.select(
        "place", "line", when(col("is_wanted"), col("text")).alias("text")
    )


def _lines_outside_isolated_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``line`` in the distinct ``pairs``, excluding lines that are paired only with each other."""
    edges = pairs.union(pairs.select("other", "one")).toDF("line", "partner")
    lines = edges.groupBy("line").agg(
        F.min("partner").alias("partner"), (count("*") == 1).alias("has_one")
    )
    window = Window.partitionBy(least("line", "partner"), greatest("line", "partner"))
    return (
        lines.withColumn("is_lone", count_if("has_one").over(window) == 2)
        .filter(~col("is_lone"))
        .select("line")
    )


def _build_sketches(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Build a ``sketch`` per ``line``: its distinct shingle count and a parity bitmap with one bit flip per shingle."""
    with_shingles = with_columns_no_inline(
        texts, shingles=_shingle_hashes("text", matching)
    )
    shingles = with_shingles.select(
        "line", explode(array_distinct("shingles")).alias("shingle")
    )
    bitmap_words = shingles.groupBy(
        "line", (shiftrightunsigned("shingle", 6) % _PARITY_WORDS).alias("word")
    ).agg(
        expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
        count("*").alias("size"),
    )
    parity = [
        bit_xor(when(col("word") == n, col("bits")).otherwise(0))
        for n in range(_PARITY_WORDS)
    ]
    sketch = struct(F.sum("size").alias("size"), array(*parity).alias("parity"))
    return bitmap_words.groupBy("line").agg(sketch.alias("sketch"))


def _passes_sketch_filter(left: Column, right: Column, threshold: float) -> Column:
    """Return false only if the sketches show that the two lines cannot meet the similarity threshold.

    The size difference and the bitmap Hamming distance are both lower bounds on the shingle sets' symmetric difference.
    """
    max_distance = (left["size"] + right["size"]) * (
        (1 - threshold) / (1 + threshold) + 1e-12
    )
    hamming_distance = sum(
        bit_count(left["parity"][n].bitwiseXOR(right["parity"][n]))
        for n in range(_PARITY_WORDS)
    )
    return (F.abs(left["size"] - right["size"]) <= max_distance) & (
        hamming_distance <= max_distance
    )


def _verified(
    pairs: DataFrame, sketched: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Filter materialized (``one``, ``other``) ``pairs`` by the Jaccard threshold. A line's sketch may be null."""
    rows = pairs
    salt_cols = ("other", "one") if may_have_hot_keys(pairs) else (None, None)
    for join_key, alias, salt_col in zip(
        ("one", "other"), "ab", salt_cols, strict=True
    ):
        rows = look_up(
            rows,
            sketched.select("line", struct("text", "sketch")).toDF(join_key, alias),
            join_key,
            salt_col,
        )
    rows = rows.filter(
        coalesce(
            _passes_sketch_filter(col("a.sketch"), col("b.sketch"), matching.threshold),
            lit(True),
        )
    )
    rows = with_columns_no_inline(
        rows,
        of_a=_shingle_hashes("a.text", matching),
        of_b=_shingle_hashes("b.text", matching),
    )
    rows = with_columns_no_inline(rows, common=size(array_intersect("of_a", "of_b")))
    # Counting duplicate shingles gives a lower bound on the similarity, which is enough to confirm most matches.
    lower_bound = col("common") / (size("of_a") + size("of_b") - col("common"))
    similarity = col("common") / size(array_union("of_a", "of_b"))
    return rows.filter(
        (lower_bound >= matching.threshold) | (similarity >= matching.threshold)
    ).select(pairs.columns)


def _with_group_aggregates(
    rows: DataFrame, key: str, member: str | None, agg_func: Callable, **values: Column
) -> DataFrame:
    """Apply ``with_group_aggregates`` salted by ``member`` if given; otherwise use a plain, single-shuffle window."""
    if member:
        return with_group_aggregates(rows, key, member, agg_func, **values)
    return rows.withColumns(
        {
            name: agg_func(value).over(Window.partitionBy(key))
            for name, value in values.items()
        }
    )


def _generate_candidate_pairs(
    members: DataFrame,
    sketched: DataFrame,
    salt_col: str | None,
    matching: LineMatchConfig,
) -> DataFrame:
    """Return same-bucket pairs from different components that pass the sketch filters.

    At least one line in each pair is outside the pivot's component.
    """
    counts = {"outsiders": col("is_outside").cast("int"), "members": lit(1)}
    with_counts = _with_group_aggregates(members, "bucket", salt_col, F.sum, **counts)
    with_counts = with_counts.filter((col("outsiders") > 0) & (col("members") > 1))
    with_counts = materialize(
        with_counts.join(sketched.select("line", "sketch"), "line")
    )
    tile_rows, tile_cols = (
        ceil(col(count_col) / matching.tile_lines) for count_col in counts
    )
    member = struct("line", "root", "is_outside", "sketch")
    line = col("line")
    unmatched_members = with_counts.filter("is_outside").select(
        "bucket",
        pmod(line, tile_rows).alias("row"),
        explode(index_range(tile_cols)).alias("column"),
        member.alias("a"),
    )
    all_members = with_counts.select(
        "bucket",
        explode(index_range(tile_rows)).alias("row"),
        pmod(line, tile_cols).alias("column"),
        member.alias("b"),
    )
    a, b = col("a"), col("b")
    is_new_pair = (a["root"] != b["root"]) & (
        ~b["is_outside"] | (a["line"] < b["line"])
    )
    joined = unmatched_members.join(all_members, ["bucket", "row", "column"])
    pairs = joined.filter(
        is_new_pair
        & _passes_sketch_filter(a["sketch"], b["sketch"], matching.threshold)
    )
    ordered_ids = least("a.line", "b.line"), greatest("a.line", "b.line")
    return pairs.select(*ordered_ids, "a.root", "b.root").toDF(
        "one", "other", "root", "further_root"
    )


def _link_lines(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Build the union-find forest over all verified pairs that share a bucket."""
    ordered_ids = F.min("line").alias("one"), F.max("line").alias("other")
    buckets = materialize(
        members.groupBy("bucket").agg(count("*").alias("size"), *ordered_ids)
    )
    salt_col = "line" if may_have_hot_keys(buckets, "max(size)") else None
    large_bucket_members = look_up(
        members, buckets.filter(col("size") > 2).select("bucket"), "bucket", salt_col
    )

    # Break frequency ties with a per-bucket hash so that pivots vary, which connects more lines in this pass.
    rank = struct("copies", xxhash64("bucket", "line").alias("draw"), "line")
    with_counts = large_bucket_members.join(texts.select("line", "copies"), "line")
    with_pivots = _with_group_aggregates(
        with_counts, "bucket", salt_col, F.max, best=rank
    ).withColumn("pivot", col("best.line"))
    non_pivots = materialize(
        with_pivots.filter(col("line") != col("pivot")).select(
            "bucket", "line", "pivot"
        )
    )
    pivot_pairs = non_pivots.select(least("pivot", "line"), greatest("pivot", "line"))
    pairs = materialize(
        buckets.filter(col("size") == 2)
        .select("one", "other")
        .union(pivot_pairs)
        .distinct()
    )

    # Skip sketches for isolated pairs: a sketch costs as much as a comparison, and their buckets have no other members.
    sketches = _build_sketches(
        texts.join(_lines_outside_isolated_pairs(pairs), "line"), matching
    )
    sketched = materialize(texts.select("line", "text").join(sketches, "line", "left"))
    forest = connected_components(_verified(pairs, sketched, matching))

    with_roots = with_root(
        with_root(non_pivots, forest, "pivot", "pivot_root", member=salt_col),
        forest,
        "line",
    )
    is_outside = col("root") != col("pivot_root")
    flagged_members = materialize(
        with_roots.select("bucket", "line", "root", is_outside.alias("is_outside"))
    )
    candidates = _generate_candidate_pairs(
        flagged_members, sketched, salt_col, matching
    ).dropDuplicates(pairs.columns)
    cross_component_edges = _verified(
        materialize(candidates.join(pairs, pairs.columns, "anti")), sketched, matching
    )
    return connected_components(
        cross_component_edges.select("root", "further_root"), forest
    )


def _find_lines_to_remove(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the line ``positions`` to remove from each ``document``, omitting documents with no removals."""
    spark = docs.sparkSession
    lines = _explode_lines(docs)
    with ExitStack() as stack:
        with settings(spark, _small_task_conf(spark)):
            signatures = stack.enter_context(
                staged(
                    _flatten_signatures(_minhash_signatures(lines, matching), matching)
                )
            )
        members = materialize(_find_shared_buckets(signatures))
    with staged(_places(lines, members)) as occurrences:
        frequency = count("*").alias("copies")
        text = first("text").alias("text")
        texts = materialize(
            occurrences.filter(isnotnull("text")).groupBy("line").agg(frequency, text)
        )
        forest = _link_lines(members, texts, matching)

        exact_duplicates = (
            occurrences.filter(isnull("text"))
            .groupBy("line")
            .agg(frequency)
            .filter(col("copies") > 1)
        )
        clustered_lines = with_root(texts.drop("text"), forest, "line")
        candidates = materialize(
            clustered_lines.unionByName(
                exact_duplicates.withColumn("root", col("line"))
            )
        )
        salt_col = "place" if may_have_hot_keys(candidates, "max(copies)") else None
        with_roots = materialize(
            look_up(occurrences.drop("text"), candidates, "line", salt_col).select(
                "root", "place"
            )
        )
        first_occurrences = with_roots.groupBy("root").agg(
            F.min("place").alias("place")
        )
        removals = with_roots.join(first_occurrences, ["root", "place"], "anti").select(
            "place.*"
        )
        return materialize(
            removals.groupBy("document").agg(collect_set("pos").alias("positions"))
        )


def _rewrite_documents(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text``, original line count ``n_lines`` and ``n_removed``."""
    lines = col("lines")
    positions = col("positions")
    with settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF | HASHED_TABLE_CONF):
        removals = _find_lines_to_remove(docs, matching)
    with_removals = with_columns_no_inline(
        join_decisions(docs, removals), lines=split("row.text", "\n")
    )
    retained_lines = transform(
        array_except(index_range(size(lines)), positions), lambda pos: lines[pos]
    )
    return with_removals.select(
        "row",
        when(positions.isNull(), col("row.text"))
        .otherwise(array_join(retained_lines, "\n"))
        .alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        zeroifnull(array_size(positions)).cast("long").alias("n_removed"),
    )


def dedup_lines_report(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` after ``dedup_lines``, original ``n_lines`` and ``n_removed``."""
    return _rewrite_documents(docs.select("doc_id", "text"), matching).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines, keeping the first in each connected component by ``doc_id`` (nulls last), then position.

    Lines are split on line feeds, and comparison is case- and whitespace-sensitive. Blank lines are always kept. Lines
    shorter than a shingle match only exact duplicates. No rows are dropped: null text stays null, and a text with all
    its lines removed becomes empty. Rows with the same id and text count as one document and are not deduplicated
    against each other.
    """
    return (
        _rewrite_documents(docs, matching)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )
