"""Read byte-level BPE tokenizer files and split texts into pieces that can be tokenized independently.

Words repeat heavily in a corpus. Splitting texts into word-sized pieces with vectorized operations and tokenizing each
distinct piece once is many times faster than tokenizing the full texts, and produces the same tokens.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from meterlake.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Pre-tokenizer pattern for vocabularies that drop whitespace and use end-of-word markers instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BYTES = np.arange(256)
_IS_GRAPHIC = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_NON_SPACE_LEAD = (_BYTES > 0x20) & ~np.isin(_BYTES, _MULTIBYTE_SPACE_LEAD_BYTES)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to the ``TOKENIZER_DIR`` variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


def _splits_at_spaces(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"]
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
        return False
    if byte_level.get("use_regex", True):
        return not splits and normalizer is None
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return splits == [word_split] and all(step in _WORD_NORMALIZERS for step in steps)


def read_tokenizer(path: str) -> dict:
    """Load a ``tokenizers`` JSON file with truncation, padding and post-processing disabled.

    Raises ``ValueError`` unless splitting at spaces is known to preserve the tokenizer's output.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    model_supported = model.get("type") == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    added_tokens_supported = all(
        token["content"].split() == [token["content"]]
        and not any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        and not (token["normalized"] and spec["normalizer"])
        for token in spec["added_tokens"]
    )
    if not (model_supported and added_tokens_supported and _splits_at_spaces(spec)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer with a supported way of splitting words"
        )
    return spec | {"truncation": None, "padding": None, "post_processor": None}


def split_pieces(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts into dictionary-encoded pieces.

    Returns the distinct pieces, the dictionary index of each occurrence, and the text offsets into those indices.
    A piece starts at a space before a visible character, or at a newline after one. No pre-token spans either boundary.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD[data[1:]]
    is_boundary[text_offsets - 1] = False
    newlines = np.flatnonzero(data == ord("\n"))
    is_boundary[newlines] = _IS_GRAPHIC[data[newlines - 1]]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = from_byte_buffer(data, piece_offsets).dictionary_encode()
    return (
        pieces.dictionary.to_pylist(),
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


class BoundedCache:
    """Caches results for up to ``capacity`` short keys; other keys are recomputed on every lookup.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self, capacity: int = 400_000, max_key_length: int = 48):
        self._known = {}
        self._capacity = capacity
        self._longest_key = max_key_length

    def look_up(self, keys: list, compute: Callable) -> list:
        """Return the result for each key, calling ``compute`` on cache misses."""
        results = list(map(self._known.get, keys))
        for i in [i for i, result in enumerate(results) if result is None]:
            key = keys[i]
            results[i] = compute(key)
            if len(key) <= self._longest_key and len(self._known) < self._capacity:
                self._known[key] = results[i]
        return results
