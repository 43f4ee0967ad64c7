"""Test that each stage's output propagates through the corpus pipeline. All documents are synthetic."""

from collections import Counter

import corpus_pipeline
from meterlake.llm.queries import ENCODING_TOKENIZER
from meterlake.sources.scratch import materialize
from tests.building import make_df
from tests.llm.corpora import Doc, make_edge_case_docs, generate_text
from tests.llm.test_bpe import reference_encode_decode

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, data_dir, docs: list[Doc], labels: list[tuple]) -> str:
    make_df(spark, SCHEMA, [(*doc, None) for doc in docs]).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, "doc_id long, quality int", labels).coalesce(1).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_docs = [
        Doc(n, f"{generate_text(n)}\nShare this page", source="abc"[n % 3])
        for n in range(90)
    ]
    low_quality_doc = Doc(100, generate_text(100).replace(" ", "$$$ "))
    duplicate = Doc(101, clean_docs[5].text)
    near_duplicate = Doc(102, generate_text(6).replace(" ", "  "))
    labels = [*[(doc.doc_id, 1) for doc in clean_docs], (low_quality_doc.doc_id, 0)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [
            *clean_docs,
            low_quality_doc,
            duplicate,
            near_duplicate,
            *make_edge_case_docs(),
        ],
        labels,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, trimmed, deduplicated, mixed, encoded = stage_outputs

    def count_ids(rows: list) -> Counter:
        return Counter(row.doc_id for row in rows)

    assert set(count_ids(filtered)) == {
        *range(90),
        101,
        102,
        None,
        9005,
        9006,
        9008,
    } and count_ids(trimmed) == count_ids(filtered)
    texts = {row.doc_id: row.text for row in trimmed}
    assert (texts[0], texts[1], texts[101], texts[102]) == (
        clean_docs[0].text,
        generate_text(1),
        "",
        near_duplicate.text,
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert count_ids(trimmed) - count_ids(deduplicated) == {102: 1, 9006: 1}
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    expected = Counter(
        (row.doc_id, reference_encode_decode(ENCODING_TOKENIZER, row.text)[0])
        for row in mixed
    )
    assert Counter((row.doc_id, bytes(row.token_ids)) for row in encoded) == expected


def test_empty_input_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
