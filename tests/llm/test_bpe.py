"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.bpe import Codec, decode_tokens, encode_texts, round_trip
from meterlake.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER, bpe_round_trip
from meterlake.llm.vocabulary import read_tokenizer, resolve_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import Doc, make_corpus_df, make_edge_case_docs, read_sample_docs

TOKENIZER_FILES = [ENCODING_TOKENIZER, COUNTING_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "́",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "1",
    "!",
    "😀",
    "</w>",
    "<|",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "\x1c",
    "\u0085",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@cache
def both(name: str) -> tuple[Codec, Tokenizer]:
    return Codec(read_tokenizer(resolve_tokenizer_path(name))), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def reference_encode_decode(name: str, text: str | None) -> tuple[bytes, str]:
    tokenizer = both(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_codec_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    codec = both(name)[0]
    encoded = codec.encode(pa.array(["left out ", *texts])[1:])
    assert list(zip(encoded.to_pylist(), codec.decode(encoded).to_pylist())) == [
        reference_encode_decode(name, t) for t in texts
    ]


def test_splits_words_only_at_byte_pairs_absent_from_vocabulary():
    codec, tokenizer = both(ENCODING_TOKENIZER)
    assert not any("qz" in token for token in tokenizer.get_vocab())
    assert codec.fragments("iraqzone") == ["iraq", "zone"]
    assert codec.fragments("nothing") == ["nothing"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_docs_without_truncation(spark, name):
    docs = [*make_edge_case_docs(), Doc(1, "a" * 50_000)]
    encoded_df = encode_texts(
        make_corpus_df(spark, docs).coalesce(2), resolve_tokenizer_path(name)
    )
    expected = [(doc.doc_id, *reference_encode_decode(name, doc.text)) for doc in docs]
    assert_rows(
        encoded_df, [(doc_id, ids, len(ids) // 4) for doc_id, ids, _ in expected]
    )
    assert_rows(
        decode_tokens(encoded_df, resolve_tokenizer_path(name)),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_handles_empty_corpus_and_null_token_ids(spark):
    path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    assert round_trip(make_corpus_df(spark, []), path).collect() == []
    assert_rows(
        decode_tokens(
            make_df(spark, "doc_id long, token_ids binary", [(1, None)]), path
        ),
        [(1, "")],
    )


def test_rejects_tokenizer_without_pre_tokenizer(tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text())
    (tmp_path / "unsplit.json").write_text(json.dumps(spec | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="supported way of splitting"):
        read_tokenizer(str(tmp_path / "unsplit.json"))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    def compute_expected_row(doc: Doc) -> tuple:
        ids, text = reference_encode_decode(ENCODING_TOKENIZER, doc.text)
        return (
            doc.doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        bpe_round_trip(spark, sample_dir),
        map(compute_expected_row, read_sample_docs(sample_dir)),
    )
