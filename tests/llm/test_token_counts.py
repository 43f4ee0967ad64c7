"""Test that chunked token counts match unchunked tokenization."""

import random

import pytest
from tokenizers import Tokenizer

from meterlake.llm.queries import COUNTING_TOKENIZER, token_counts
from meterlake.llm.token_counts import count_tokens
from meterlake.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import assert_rows
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
)
from tests.llm.test_bpe import TOKENIZER_FILES, EDGE_CASE_FRAGMENTS


def compute_unchunked_counts(tokenizer_name: str, docs: list[Doc]) -> list[tuple]:
    texts = [doc.text or "" for doc in docs]
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(texts, add_special_tokens=False)
    return [
        (doc.doc_id, len(text.encode()), len(encoding))
        for doc, text, encoding in zip(docs, texts, encodings)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_small_chunks_handle_edge_cases_and_words_longer_than_overlap(
    spark, configure, name
):
    configure({"spark.sql.shuffle.partitions": 2})
    fuzzed_docs = [
        Doc(n, "".join(random.Random(n).choices(EDGE_CASE_FRAGMENTS, k=150)))
        for n in range(100, 400)
    ]
    long_word_doc = Doc(
        1, f"{generate_text(1, 200)} {'ab' * 100} {generate_text(2, 200)}"
    )
    single_word_doc = Doc(2, "xy" * 700)
    docs = [
        *make_edge_case_docs(),
        *fuzzed_docs,
        long_word_doc,
        single_word_doc,
        Doc(3, " " * 900 + "x"),
    ]
    rows = count_tokens(
        make_corpus_df(spark, docs).coalesce(2), resolve_tokenizer_path(name), 71, 64
    ).collect()
    assert_rows([row[:3] for row in rows], compute_unchunked_counts(name, docs))
    chunk_counts = {row.doc_id: row.n_chunks for row in rows}
    assert (
        chunk_counts[9008] > 1000
        and 1 < chunk_counts[long_word_doc.doc_id] < 10
        and chunk_counts[single_word_doc.doc_id] == 1
    )


def test_empty_corpus_and_invalid_overlap(spark):
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert count_tokens(make_corpus_df(spark, []), tokenizer_path).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(make_corpus_df(spark, []), tokenizer_path, 10, 11)


def test_query_on_sample_data(spark, sample_dir):
    expected = [
        (*row, row[2] > 512)
        for row in compute_unchunked_counts(
            COUNTING_TOKENIZER, read_sample_docs(sample_dir)
        )
    ]
    assert_rows(token_counts(spark, sample_dir).drop("n_chunks"), expected)
