"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are split into overlapping chunks, which are distributed across the cluster and encoded with offsets.
Tokenization is unreliable near chunk boundaries, so adjacent chunks are merged inside their overlap, at an offset where
*both* start a pre-token.

The result is exact by induction. The first chunk starts where the text does, so away from its right boundary it is
split the same way as the full text. The pre-tokenizer pattern has no lookbehind, so from a shared start offset the next
chunk is also split the same way, and so on. BPE merges never cross pre-tokens. If adjacent chunks share no start offset
(e.g. inside a very long word), the text is retried with larger overlaps until they do or it fits in a single chunk.
"""

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from meterlake.llm.batches import (
    broadcast_model,
    register_pickle_by_value,
    slice_batches,
)
from meterlake.llm.corpus import text_or_empty
from meterlake.llm.vocabulary import BoundedCache, read_tokenizer, split_pieces
from meterlake.session import shuffle_partitions
from meterlake.sources.scratch import materialize

register_pickle_by_value(__name__)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 128
OVERLAP_GROWTH_FACTOR = 8

# Maximum lookahead of the pre-tokenizer pattern past the end of a pre-token.
_LOOKAHEAD_CHARS = 3

# ``heads`` and ``tails`` map the pre-token start offsets in a chunk's two overlaps to their token index in the chunk.
_TOKEN_STARTS_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_KEY_FIELDS = [("row", pa.int64()), ("chunk", pa.int64())]
_CHUNK_SCHEMA = pa.schema(
    [
        *_CHUNK_KEY_FIELDS,
        ("start", pa.int64()),
        ("is_last", pa.bool_()),
        ("text", pa.string()),
    ]
)
_ENCODED_SCHEMA = pa.schema(
    [
        *_CHUNK_KEY_FIELDS,
        ("last_tokens", pa.int64()),
        ("heads", _TOKEN_STARTS_TYPE),
        ("tails", _TOKEN_STARTS_TYPE),
    ]
)


class _Encoder:
    """Per-worker tokenizer, initialized lazily."""

    def __init__(self, spec: dict):
        self._json = json.dumps(spec)
        self._known = BoundedCache()
        # A chunk boundary may split a special token, so offsets within this margin of a boundary are ignored.
        self._margin = (
            max((len(token["content"]) for token in spec["added_tokens"]), default=0)
            + _LOOKAHEAD_CHARS
        )
        self._normalizes = spec["normalizer"] is not None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    def _count_piece(self, piece: bytes) -> int:
        return len(self._tokenizer.encode(piece.decode(), add_special_tokens=False))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens in texts that fit in a single chunk and therefore need no offsets."""
        pieces, piece_indices, text_offsets = split_pieces(texts)
        counts = np.array(self._known.look_up(pieces, self._count_piece), np.int64)
        return np.diff(
            np.concatenate([[0], np.cumsum(counts[piece_indices])])[text_offsets]
        )

    def encode_chunk(self, chunk: dict, overlap: int) -> dict:
        """Encode a chunk with offsets and add the fields needed to merge it with adjacent chunks."""
        text, start = chunk["text"], chunk["start"]
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        first_tokens = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        starts = {offsets[token_idx][0]: token_idx for token_idx in first_tokens}

        def find_stable_starts(low: int, high: int) -> list[tuple[int, int]]:
            positions = [
                pos
                for pos in range(low + self._margin, high - self._margin)
                if pos in starts
            ]
            # Unicode composition can span any number of combining marks, but never a space.
            return [
                (start + pos, starts[pos])
                for pos in positions
                if not self._normalizes or text[pos - 1] in " \n"
            ]

        return chunk | {
            "last_tokens": len(encoding) if chunk["is_last"] else None,
            "heads": find_stable_starts(0, overlap),
            "tails": find_stable_starts(len(text) - overlap, len(text)),
        }


def _encode_chunks(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Split texts into chunks of ``stride`` plus ``overlap`` characters, then repartition and encode the chunks."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for row_id, text in zip(
                batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                starts = range(0, max(len(text) - overlap, 1), stride)
                for chunk_idx, start in enumerate(starts):
                    values = [
                        row_id,
                        chunk_idx,
                        start,
                        start == starts[-1],
                        text[start : start + stride + overlap],
                    ]
                    yield pa.record_batch([[value] for value in values], _CHUNK_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = [
                encoder.value.encode_chunk(chunk, overlap)
                for chunk in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(encoded, _ENCODED_SCHEMA)

    chunks = texts.select("row", "text").mapInArrow(
        split_into_chunks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(texts.sparkSession), "row", "chunk"
    )
    return materialize(
        repartitioned.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each text's token count, or null if two adjacent chunks share no stable start offset."""
    next_chunks = chunks.select(
        "row", (col("chunk") - 1).alias("chunk"), col("heads").alias("next_heads")
    )
    sync_offset = array_min(array_intersect(map_keys("tails"), map_keys("next_heads")))
    # Each chunk contributes its tokens before the sync offset, minus the next chunk's tokens before that offset.
    contribution = coalesce(
        "last_tokens", col("tails")[sync_offset] - col("next_heads")[sync_offset]
    )
    contributions = chunks.join(next_chunks, ["row", "chunk"], "left").select(
        "row", contribution.alias("share")
    )
    return contributions.groupBy("row").agg(
        when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of merged chunks) for each row.

    The count matches encoding the whole text at once, regardless of chunk and overlap size. No special tokens are
    added; a literal special token in the text counts as one token. Null and empty texts have zero bytes and tokens.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    encoder = broadcast_model(
        docs.sparkSession, _Encoder(read_tokenizer(tokenizer_path))
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_single_chunk = col("n_bytes") <= chunk_chars + overlap_chars

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(encoder.value.count(batch["text"]))
            )

    counts = texts.where(is_single_chunk).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    counts = counts.withColumn("n_chunks", lit(1).cast("long"))

    pending = materialize(
        texts.where(~is_single_chunk).withColumn("row", monotonically_increasing_id())
    )
    overlap = overlap_chars
    is_done = pending.isEmpty()
    while not is_done:
        # Exactness requires a chunk's two sync offsets to be in order, which stride >= overlap guarantees.
        merged = materialize(
            _merge_chunk_counts(
                _encode_chunks(pending, encoder, max(chunk_chars, overlap), overlap)
            )
        )
        aligned = merged.where(isnotnull("n_tokens"))
        failed = merged.where(isnull("n_tokens"))
        counts = counts.unionByName(pending.join(aligned, "row").select(counts.columns))
        if not (is_done := failed.isEmpty()):
            pending = materialize(pending.join(failed, "row", "left_semi"))
            overlap = overlap * OVERLAP_GROWTH_FACTOR
    return counts
