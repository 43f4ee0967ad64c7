"""Score texts with a context-mixing language model trained on the corpus, alongside a unigram baseline.

Both models use the same tokens: a text's ASCII-lowercased words, followed by an end token. Training counts all tokens
and events and derives per-context counters from the events. Each shard then trains the mixers online, and their weights
are averaged. For scoring, texts are hash-partitioned into shards, each of which fetches the counters it needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    crc32,
    explode,
    floor,
    least,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.batches import (
    PAGE_SCHEMA,
    SLICE_BYTES,
    TRANSFER_BYTES,
    to_pages,
    from_byte_buffer,
    to_byte_buffer,
    rechunk_table,
    release_memory,
    broadcast_model,
    register_pickle_by_value,
    slice_batches,
    sum_pages,
)
from meterlake.llm.bundles import (
    unpack_binaries,
    bundle_integer_rows,
    group_by_shard,
    hash_partition,
    unpack_integers,
)
from meterlake.llm.context_counts import (
    ContextCounts,
    apply_with_counters,
    count_contexts,
    count_events,
)
from meterlake.llm.context_mixing import (
    END,
    PARAMETERS,
    SPACE,
    UNTRAINED,
    Counters,
    Mixer,
    PredictionCache,
    events_in,
    inner_events,
    opening_events,
    sum_by_key,
    windows,
)
from meterlake.llm.corpus import (
    HASHED_TABLE_CONF,
    SHUFFLE_CLEANUP_CONF,
    index_range,
    settings,
    text_or_empty,
)
from meterlake.operators.skew import join_lookup
from meterlake.sources.scratch import materialize, staged

register_pickle_by_value(__name__)

SHARD_EVENTS = 1_000_000
SHARD_BYTES = 8_000_000

# Maximum number of frequent-context counts (16 bytes each) to broadcast. The rest are looked up with a join.
COMMON_COUNTS = 4_000_000

# Maximum number and byte length of frequent tokens to broadcast. The rest are looked up with a join.
COMMON_TOKENS = 500_000
_COMMON_TOKEN_BYTES = 32

# Each task aggregates the partial token counts for this many bytes of input text.
_TOKEN_SHARD_BYTES = 4 * SHARD_BYTES

_MAX_EVENT_PARTS = 2**16

# Texts are processed one slice at a time, so larger batches would only waste JVM and Python worker memory.
_SLICED_TEXTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

# Workers reassemble each shard, so small batches add no cost. Batch size is limited by bytes rather than rows.
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(TRANSFER_BYTES),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TRANSFER_BYTES),
}

# Scoring uses smaller slices because it also holds the model and a prediction cache in memory.
_SCORED_BYTES = SLICE_BYTES // 2

# Per-row overhead in a shard, excluding the text.
_ROW_BYTES = 16

_SCORED = "doc_id long, n_bytes long, bits double, n_tokens long, n_known long, log_counts double, rare array<binary>"

# Translation table that lowercases A-Z and maps all ASCII whitespace to a space.
_FOLDED = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))


@dataclass(frozen=True)
class LanguageModel:
    """Trained model state: token ``counts``, total token count, vocabulary size and the context-mixing model."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    contexts: ContextCounts
    parameters: np.ndarray


def _tokenize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a token byte buffer and text offsets. Each word is followed by one space and each text by ``END``."""
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
    data = np.insert(data, np.repeat(offsets[1:], 2), np.tile([SPACE, END], len(texts)))
    is_token_start = np.append(True, (data[:-1] == SPACE) | (data[:-1] == END))
    data = data[(data != SPACE) | ~is_token_start]
    return data, np.append(0, np.flatnonzero(data == END) + 1)


def _tokens(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode tokens, returning the vocabulary, the token id sequence and the text offsets into it."""
    token_offsets = np.append(0, np.flatnonzero((data == SPACE) | (data == END)) + 1)
    encoded = from_byte_buffer(data, token_offsets).dictionary_encode()
    return (
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        np.searchsorted(token_offsets, offsets),
    )


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each token by mixing every byte with its position and summing the results."""
    data, offsets = to_byte_buffer(tokens)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    terms = (positions << 8 | data).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.add.reduceat(terms ^ terms >> 29, offsets[:-1])


def _estimate_shard_count(texts: DataFrame, shard_bytes: int) -> int:
    return math.ceil(
        (texts.agg(F.sum(length("text") + _ROW_BYTES)).first()[0] or 1) / shard_bytes
    )


def _count_tokens(texts: DataFrame, shards: int) -> DataFrame:
    """Return each distinct ``token`` with its occurrence count ``n``."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slice_batches(batches, "text"):
            tokens, token_ids, _ = _tokens(*_tokenize_to_bytes(batch["text"]))
            counts = np.bincount(token_ids).astype(np.int32)
            partial_counts = pa.table(
                {"token": tokens, "size": pc.binary_length(tokens), "n": counts}
            )
            yield from hash_partition(
                partial_counts, _token_hashes(tokens), shards
            ).to_batches()

    def merge_counts(shard: pa.Table) -> pa.Table:
        tokens = unpack_binaries(
            shard, "token", unpack_integers(shard, "size", np.int32)
        ).dictionary_encode()
        totals = np.bincount(
            tokens.indices.to_numpy(), unpack_integers(shard, "n", np.int32)
        )
        return rechunk_table(
            pa.table(
                {
                    "token": tokens.dictionary.cast(pa.binary()),
                    "n": totals.astype(np.int64),
                }
            )
        )

    sharded_counts = texts.mapInArrow(
        compute_partial_counts, "shard int, token binary, size binary, n binary"
    )
    return group_by_shard(sharded_counts, shards).applyInArrow(
        merge_counts, "token binary, n long"
    )


def _iter_text_windows(
    shard: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    for batch in slice_batches(shard.combine_chunks().to_batches(), "text"):
        data, offsets = _tokenize_to_bytes(batch["text"])
        for start, end in windows(offsets):
            yield data, offsets, start, end


def _iter_text_events(shard: pa.Table) -> Iterator[np.ndarray]:
    return starmap(events_in, _iter_text_windows(shard))


def _iter_token_events(counts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = to_byte_buffer(counts["token"].combine_chunks())
    for start, end in windows(offsets, SHARD_EVENTS):
        events, token_ids = inner_events(data, offsets, start, end)
        yield sum_by_key(events, counts["n"].to_numpy()[token_ids])


def _count_all_events(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Count token-prefix events from the texts and derive the remaining events from the token ``counts``.

    Only a token's first bytes have context that crosses the token boundary.
    """
    text_bytes, token_bytes = counts.agg(
        F.sum(col("n") * length("token")), F.sum(length("token"))
    ).first()
    shards = math.ceil((text_bytes or 1) / SHARD_BYTES)
    prefix_events = count_events(
        texts, shards, lambda rows: starmap(opening_events, _iter_text_windows(rows))
    )
    return prefix_events.unionByName(
        count_events(
            counts, math.ceil((token_bytes or 1) / SHARD_EVENTS), _iter_token_events
        )
    )


def _unpack_shuffled_events(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a shard's bundled events and weights, ordered by the pseudorandom ``draw`` key."""
    order = np.argsort(unpack_integers(shard, "draw"))
    return unpack_integers(shard, "event")[order], unpack_integers(shard, "weight")[
        order
    ].astype(float)


def _fit_mixer(
    events: DataFrame, common_counts: int, shard_events: int
) -> tuple[ContextCounts, np.ndarray]:
    """Train the mixer and return the context counts and parameters.

    Shard assignment and event order are hash-based, so the result is independent of input partitioning.
    """
    n_distinct, total = events.agg(count("*"), F.sum("n")).first()
    shards = max(math.ceil(n_distinct / shard_events), 1)
    n = col("n")
    # Split frequent events into parts so that every shard and training step sees a representative sample of the corpus.
    n_parts = least(
        ceil(n / (4 * (total or 1) / max(n_distinct, 1))), lit(_MAX_EVENT_PARTS)
    )
    shuffle_key = xxhash64("event", "part")
    sharded_events = events.withColumn("part", explode(index_range(n_parts))).select(
        pmod(shuffle_key, lit(shards)).cast("int").alias("shard"),
        shuffle_key.alias("draw"),
        "event",
        floor((n + col("part")) / n_parts).alias("weight"),
    )
    contexts = count_contexts(events.select("event", "n"), shards, common_counts)

    def train_shard(shard: pa.Table, counters: Counters) -> pa.Table:
        mixer = Mixer(counters)
        usage = mixer.learn(*_unpack_shuffled_events(shard))
        return pa.table(to_pages(np.stack([usage * mixer.parameters, usage])))

    bundles = bundle_integer_rows(sharded_events)
    pages = apply_with_counters(
        bundles,
        shards,
        contexts,
        lambda shard: [unpack_integers(shard, "event")],
        train_shard,
        PAGE_SCHEMA,
    )
    weighted_sum, usage = sum_pages(pages, (2, PARAMETERS))
    return contexts, np.divide(
        weighted_sum, usage, out=UNTRAINED.copy(), where=usage > 0
    )


def train_language_model(
    docs: DataFrame,
    *,
    common_counts: int = COMMON_COUNTS,
    shard_events: int = SHARD_EVENTS,
) -> LanguageModel:
    """Train on all rows, including duplicates. All contexts are kept; ``common_counts`` only affects performance."""
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    with settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF | HASHED_TABLE_CONF | _SLICED_TEXTS
    ):
        counts = materialize(
            _count_tokens(texts, _estimate_shard_count(texts, _TOKEN_SHARD_BYTES))
        )
        n_tokens, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
        with staged(_count_all_events(texts, counts)) as events, settings(
            docs.sparkSession, _SMALL_BATCHES
        ):
            contexts, parameters = _fit_mixer(events, common_counts, shard_events)
    return LanguageModel(counts, n_tokens, n_distinct, contexts, parameters)


def _select_common_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short tokens, using the lowest frequency cutoff that yields at most ``limit``."""
    short_tokens = counts.filter(length("token") <= _COMMON_TOKEN_BYTES).withColumn(
        "level", floor(4 * log2("n"))
    )
    min_level = math.inf
    for level, n_tokens in sorted(
        short_tokens.groupBy("level").count().collect(), reverse=True
    ):
        if (limit := limit - n_tokens) >= 0:
            min_level = level
    return (
        short_tokens.filter(col("level") >= min_level)
        .drop("level")
        .toArrow()
        .combine_chunks()
    )


def _sort_by_hash(common: pa.Table) -> pa.Table:
    """Add a token ``hash`` column and sort by it."""
    hashes = pa.chunked_array(
        [_token_hashes(batch["token"]) for batch in common.to_batches(2**14)],
        pa.uint64(),
    )
    return common.append_column("hash", hashes).sort_by("hash").combine_chunks()


def _lookup_common_counts(tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Look up token counts in ``common``, checking only the first entry per hash. Misses get 0 and are joined later."""
    counts = np.zeros(len(tokens), np.int64)
    hashes = _token_hashes(tokens)
    if len(common):
        order = np.argsort(hashes)
        candidates = common.take(
            common["hash"].to_numpy()[:-1].searchsorted(hashes[order])
        )
        counts[order] = (
            candidates["n"].to_numpy()
            * pc.equal(candidates["token"], tokens.take(order)).to_numpy()
        )
    return counts


def _unigram_columns(data: np.ndarray, offsets: np.ndarray, common: pa.Table) -> dict:
    """Return each text's total and common token counts, common-token sum of log10(count + 1), and ``rare`` tokens."""
    tokens, token_ids, text_offsets = _tokens(data, offsets)
    counts = _lookup_common_counts(tokens, common)
    rare_positions = np.flatnonzero((counts == 0)[token_ids])
    rare_offsets = np.searchsorted(rare_positions, text_offsets)
    return {
        "n_tokens": np.diff(text_offsets),
        "n_known": np.diff(text_offsets - rare_offsets),
        "log_counts": np.add.reduceat(
            np.log10(counts + 1.0)[token_ids], text_offsets[:-1]
        ),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.take(token_ids[rare_positions])
        ),
    }


def _slice_by_length(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield evenly sized slices grouped by text length. Texts are scored in lockstep, so similar lengths run faster."""
    sizes = pc.binary_length(shard["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
    order = np.argsort(sizes)
    slice_ids = np.empty_like(sizes)
    total_bytes = sizes.sum()
    slice_ids[order] = (
        (np.cumsum(sizes[order]) - sizes[order])
        * math.ceil(total_bytes / _SCORED_BYTES)
        // total_bytes
    )
    for slice_id in np.unique(slice_ids):
        yield from shard.filter(slice_ids == slice_id).combine_chunks().to_batches()


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    common_tokens: int = COMMON_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``n_bytes``, ``bits_per_byte`` per row.

    Both scores are log10 probabilities of the text's tokens: ``base_score`` under the add-one smoothed unigram model,
    and ``score`` under the context-mixing model, which reads them as ``n_bytes`` bytes. Online updates to the final
    mixer are reset after each text, so rows are scored independently. Null, empty or blank text consists of only the
    end token. A model trained on an empty corpus has an empty vocabulary and scores 8 bits per byte.
    """
    common = broadcast_model(
        docs.sparkSession,
        _sort_by_hash(_select_common_tokens(model.counts, common_tokens)),
    )
    parameters = model.parameters
    prediction_cache = broadcast_model(docs.sparkSession, PredictionCache())

    def score_shard(shard: pa.Table, counters: Counters) -> pa.Table:
        mixer = Mixer(counters, parameters, prediction_cache.value)
        score_batches = []
        for batch in _slice_by_length(shard):
            data, offsets = _tokenize_to_bytes(batch["text"])
            mixer_cols = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "bits": mixer.code_lengths(data, offsets),
            }
            score_batches.append(
                pa.record_batch(
                    mixer_cols | _unigram_columns(data, offsets, common.value)
                )
            )
        return pa.Table.from_batches(score_batches)

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    shards = _estimate_shard_count(texts, shard_bytes)
    sharded_texts = texts.select(
        pmod(xxhash64("doc_id", "text"), lit(shards)).cast("int").alias("shard"), "*"
    )
    raw_scores = apply_with_counters(
        sharded_texts, shards, model.contexts, _iter_text_events, score_shard, _SCORED
    )
    with settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF | HASHED_TABLE_CONF | _SMALL_BATCHES
    ):
        scored = materialize(
            raw_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_counts = join_lookup(
            scored.select("row", explode("rare").alias("token")),
            model.counts,
            ["token"],
            "row",
        )
        aggregations = count("*").alias("more_known"), F.sum(log10(col("n") + 1)).alias(
            "more_logs"
        )
        rare_stats = materialize(rare_counts.groupBy("row").agg(*aggregations))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (
            col("log_counts") + zeroifnull("more_logs") - col("n_tokens") * log_total
        ).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
