"""Byte-pair encoding and decoding, with forced-boundary splitting.

Every merge produces a vocabulary token, so no merge can span two bytes that are never adjacent in any vocabulary
token. Each pre-token is split at these boundaries; the fragments are encoded independently and their ids
concatenated. Fragments are shorter and repeat more often than words, so most are cache hits.

Token ids are packed into one binary value as little-endian unsigned 32-bit integers, the layout that training loaders
memory-map: ``numpy.frombuffer(token_ids, "<u4")``. Encoding, decoding and round trips each take one shuffle-free pass.
"""

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from tokenizers import Tokenizer

from meterlake.llm.batches import (
    to_byte_buffer,
    concat_binary_ranges,
    broadcast_model,
    register_pickle_by_value,
    slice_batches,
)
from meterlake.llm.corpus import text_or_empty
from meterlake.llm.vocabulary import BoundedCache, read_tokenizer, split_pieces

register_pickle_by_value(__name__)

ID_BYTES = 4


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable Latin-1 bytes represent themselves; the rest count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class Codec:
    """Encodes and decodes Arrow arrays for one tokenizer file. Lookup tables are built lazily, once per worker."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = {
            (self._ids[a], self._ids[b]): (rank, self._ids[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._joinable = {
            pair
            for token in self._ids
            for pair in pairwise(token.removesuffix(self._word_end))
        }
        self._splitter_json = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._decoder = spec["decoder"] and spec["decoder"]["type"]
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"Unsupported decoder: {self._decoder}")
        self._known_pieces = BoundedCache()
        self._known_fragments = BoundedCache()

    @cached_property
    def _splitter(self) -> tuple:
        """The tokenizer's own normalizer and pre-tokenizer, whose Unicode tables determine word boundaries."""
        tokenizer = Tokenizer.from_str(self._splitter_json)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        byte_map = _build_byte_decoder()
        id_to_bytes = {
            idx: (
                bytes(map(byte_map.get, token))
                if self._decoder and set(token) <= byte_map.keys()
                else token.encode()
            )
            for token, idx in (self._ids | self._specials).items()
        }
        return pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def fragments(self, word: str) -> list[str]:
        """Split a byte-level pre-token between symbols that are never adjacent in any vocabulary token."""
        boundaries = [
            i for i, pair in enumerate(pairwise(word), 1) if pair not in self._joinable
        ]
        return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]

    def _merge(self, fragment: str) -> bytes:
        """Apply merges by rank, leftmost first. A trailing space (never a byte symbol) marks the end of a word."""
        symbols = list(fragment.rstrip(" "))
        if fragment.endswith(" "):
            symbols[-1] += self._word_end
        merges = self._merges
        ids = [*map(self._ids.__getitem__, symbols), None]
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))
        heap = [
            (merges[pair], left)
            for left, pair in enumerate(pairwise(ids))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_idx[left]
            if merges.get((ids[left], ids[right])) != merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for start in (prev_idx[left], left):
                if start >= 0 and (
                    merge := merges.get((ids[start], ids[next_idx[start]]))
                ):
                    heapq.heappush(heap, (merge, start))
        merged = [token_id for token_id in ids if token_id is not None]
        return struct.pack(f"<{len(merged)}I", *merged)

    def _encode_piece(self, piece: bytes) -> bytes:
        normalizer, pre_tokenizer = self._splitter
        encoded = []
        for part in filter(
            None, self._special_pattern.split(piece.decode(errors="replace"))
        ):
            if part in self._specials:
                encoded.append(struct.pack("<I", self._specials[part]))
                continue
            fragments = []
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(part) if normalizer else part
            ):
                fragments += self.fragments(word)
                fragments[-1] += " "
            encoded += self._known_fragments.look_up(fragments, self._merge)
        return b"".join(encoded)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        pieces, piece_indices, offsets = split_pieces(texts)
        encoded = pa.array(
            self._known_pieces.look_up(pieces, self._encode_piece), pa.large_binary()
        )
        return concat_binary_ranges(encoded.take(piece_indices), offsets).cast(
            pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        data, offsets = to_byte_buffer(token_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError("Token ids must be packed as 32-bit integers")
        decoded = concat_binary_ranges(
            self._spellings.take(data.view("<u4")),
            offsets // ID_BYTES,
            b"" if self._decoder else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in decoded.to_pylist()], pa.string()
        )


def _apply_codec(
    df: DataFrame, tokenizer_path: str, output_cols: list[str]
) -> DataFrame:
    """Apply the codec to ``(doc_id, value)`` rows, computing each of ``output_cols`` from the previous column."""
    steps = {"token_ids": (Codec.encode, "binary"), "decoded": (Codec.decode, "string")}
    codec = broadcast_model(df.sparkSession, Codec(read_tokenizer(tokenizer_path)))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "value"):
            columns = {"doc_id": batch["doc_id"]}
            value = batch["value"]
            for name in output_cols:
                value = columns[name] = steps[name][0](codec.value, value)
            yield pa.record_batch(columns)
            # Arrow would otherwise retain each slice's temporary buffers, which are ten times the size of its text.
            pa.default_memory_pool().release_unused()

    schema = ", ".join(
        ["doc_id long", *[f"{name} {steps[name][1]}" for name in output_cols]]
    )
    return (
        df.toDF("doc_id", "value")
        .withColumn("doc_id", col("doc_id").cast("long"))
        .mapInArrow(convert_batches, schema)
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (length("token_ids") / ID_BYTES).cast("long")
    )


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    Special tokens are not added, but any that appear in the text map to their ids. Nothing is truncated or padded.
    """
    return _with_token_count(
        _apply_codec(
            docs.select("doc_id", text_or_empty()), tokenizer_path, ["token_ids"]
        )
    )


def decode_tokens(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null decodes to an empty string. Out-of-range ids raise an error, since they indicate a tokenizer mismatch.
    """
    return _apply_codec(
        encoded_df.select("doc_id", coalesce("token_ids", lit(b""))),
        tokenizer_path,
        ["decoded"],
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the ``encode_texts`` columns plus ``decoded``, the text a model actually sees, in a single pass."""
    return _with_token_count(
        _apply_codec(
            docs.select("doc_id", text_or_empty()),
            tokenizer_path,
            ["token_ids", "decoded"],
        )
    )
