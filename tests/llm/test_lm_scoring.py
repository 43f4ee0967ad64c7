"""Test unigram baseline scores and the context-mixing model's normalization and held-out performance."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import context_counts, context_mixing, lm_scoring
from meterlake.llm.bundles import hash_partition, unpack_integers
from meterlake.llm.context_counts import (
    apply_with_counters,
    count_contexts,
    count_events,
)
from meterlake.llm.context_mixing import Mixer, PredictionCache, count_bits, events_in
from meterlake.llm.lm_scoring import score_texts, train_language_model
from meterlake.llm.queries import language_model_scores
from tests.comparing import assert_rows
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    ascii_lower,
    make_edge_case_docs,
    generate_text,
    read_sample_docs,
    split_words,
)


def compute_expected_baseline(train_docs: list[Doc], docs: list[Doc]) -> list[tuple]:
    def tokenize(doc: Doc) -> list[str | None]:
        return [*split_words(ascii_lower(doc.text)), None]

    counts = Counter(token for doc in train_docs for token in tokenize(doc))
    total = counts.total() + len(counts) + 1
    return [
        (
            doc.doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 1) / total) for t in tokens),
        )
        for doc, tokens in zip(docs, map(tokenize, docs))
    ]


def pack_texts(*texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


@pytest.fixture(scope="module")
def mixers() -> tuple[Mixer, Mixer]:
    """Return an untrained and a trained mixer that share the same bit counts."""
    data, offsets = pack_texts(generate_text(0, 20_000).encode())
    events = events_in(data, offsets, 0, len(data)).copy()
    event_counts = np.ones(len(data))
    bit_counts = count_bits(events, event_counts)
    trained = Mixer(bit_counts)
    trained.learn(events, event_counts)
    return Mixer(bit_counts), trained


@pytest.mark.parametrize("before", [b"", b"bake l", generate_text(5, 60).encode()])
def test_next_byte_probabilities_sum_to_one(mixers, before):
    bits = mixers[1].code_lengths(
        *pack_texts(before, *[before + bytes([byte]) for byte in range(256)])
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_training_reduces_held_out_code_length(mixers):
    untrained_bits, trained_bits = (
        mixer.code_lengths(*pack_texts(generate_text(1, 2000).encode()))[0]
        for mixer in mixers
    )
    assert trained_bits < 0.97 * untrained_bits


def test_final_mixer_adapts_within_text_and_resets_between_texts(mixers):
    out_of_domain = b"on a bank, evil rats rub some oaks " * 30
    single_bits, doubled_bits, rescored_bits = mixers[1].code_lengths(
        *pack_texts(out_of_domain, out_of_domain * 2, out_of_domain)
    )
    assert (
        doubled_bits - single_bits < 0.98 * single_bits
        and rescored_bits == pytest.approx(single_bits)
    )


def test_scores_are_independent_of_window_size(mixers):
    texts = pack_texts(
        *[generate_text(n, 1 + 150 * n).encode() for n in range(5)], b"ra" * 500
    )
    assert mixers[1].code_lengths(*texts, window_bytes=300) == pytest.approx(
        mixers[1].code_lengths(*texts)
    )


def test_predictions_are_cached_across_windows(mixers, monkeypatch):
    text = generate_text(1, 300).encode()
    original_predict = Mixer._predict
    predicted_events = []

    def spy_predict(self, events, observed_counts, opposite_counts):
        predicted_events.extend(events)
        return original_predict(self, events, observed_counts, opposite_counts)

    monkeypatch.setattr(Mixer, "_predict", spy_predict)
    mixers[1].code_lengths(*pack_texts(*[text] * 10), window_bytes=len(text))
    assert len(predicted_events) < 1.1 * len(set(predicted_events))


@pytest.mark.parametrize("bits", [1, 8, 16])
def test_shared_cache_collisions_do_not_affect_scores(bits):
    data, offsets = pack_texts(generate_text(0, 2000).encode())
    counts = count_bits(events_in(data, offsets, 0, len(data)), np.ones(len(data)))
    cache = PredictionCache(bits)
    for text in [
        bytes(200),
        *[generate_text(n % 4, 200).encode() for n in range(8)],
        bytes(200),
    ]:
        texts = pack_texts(text, text[::-1])
        assert (
            Mixer(counts, memo=cache).code_lengths(*texts).tolist()
            == Mixer(counts).code_lengths(*texts).tolist()
        )


def test_scoring_memory_is_bounded_for_high_cardinality_events(mixers):
    # Random bytes make nearly every event unique.
    texts = pack_texts(*[random.Random(n).randbytes(2000) for n in range(1000)])
    tracemalloc.start()
    try:
        bits = mixers[1].code_lengths(*texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (bits > 7 * 2000).all() and peak_bytes < 150 * 2**20


def test_truncated_windows_do_not_affect_scores(mixers, monkeypatch):
    texts = pack_texts(
        b"",
        generate_text(0, 20_000).encode(),
        *[generate_text(n, 40 * n).encode() for n in range(40)],
        b"",
    )
    expected = mixers[1].code_lengths(*texts)
    monkeypatch.setattr(context_mixing, "_MAX_MISSES", 1)
    assert mixers[1].code_lengths(*texts).tolist() == expected.tolist()


def test_hash_partition_limits_batch_size():
    keys = np.arange(1_000_000)
    partitioned = hash_partition(pa.table({"key": keys}), keys, 300)
    assert max(batch.nbytes for batch in partitioned.to_batches()) < 2**21
    assert partitioned["shard"].to_pylist() == list(range(300))
    assert np.array_equal(np.sort(unpack_integers(partitioned, "key")), keys)


def test_slice_by_length_limits_batch_size_and_preserves_rows():
    texts = [b"a" * (n * 37 % 9000) for n in range(2000)]
    shard = pa.Table.from_batches(
        pa.table({"doc_id": range(2000), "text": texts}).to_batches(300)
    )
    batches = list(lm_scoring._slice_by_length(shard))
    assert max(batch.nbytes for batch in batches) < 2**21
    assert pa.Table.from_batches(batches).sort_by("doc_id") == shard


def test_batched_events_match_per_text_events():
    texts = [
        b"",
        b"a",
        b"long" * 20,
        *[generate_text(n, n % 7).encode() for n in range(6000)],
    ]
    data, offsets = pack_texts(*texts)
    per_text_events = [events_in(*pack_texts(text), 0, len(text)) for text in texts]
    assert (
        events_in(data, offsets, 0, len(data)).tolist()
        == np.concatenate(per_text_events).tolist()
    )


@pytest.mark.parametrize("followers", [1, 24, 25, 256])
def test_bit_counts_are_exact_for_any_next_byte_cardinality(followers):
    byte_counts = {
        byte: 1 + 3 * byte for byte in random.Random(0).sample(range(256), followers)
    }
    [(_, observed_counts, opposite_counts)] = count_bits(
        np.array([*byte_counts]), np.array([*byte_counts.values()])
    ).in_steps(np.arange(256))
    for bit in range(8):
        prefix_counts = Counter(
            byte >> 7 - bit for byte in Counter(byte_counts).elements()
        )
        assert (
            observed_counts[:, bit]
            == [prefix_counts[byte >> 7 - bit] for byte in range(256)]
        ).all()
        assert (
            opposite_counts[:, bit]
            == [prefix_counts[byte >> 7 - bit ^ 1] for byte in range(256)]
        ).all()


@pytest.mark.parametrize("shards", [1, 5])
def test_event_counts_are_exact_across_windows_tasks_and_shards(spark, shards):
    def extract_events(batch):
        return np.array_split((batch["id"].to_numpy() ** 2 % 101 - 50) * (2**57 + 1), 3)

    counts_df = count_events(spark.range(0, 1000, 1, 2), shards, extract_events)
    assert_rows(
        counts_df,
        list(Counter((n**2 % 101 - 50) * (2**57 + 1) for n in range(1000)).items()),
    )


def test_scores_edge_cases_with_multiple_shards_and_rare_token_join(spark):
    train_docs = [
        *make_edge_case_docs(),
        *[Doc(n, generate_text(n)) for n in range(10, 40)],
    ]
    text = generate_text(1, 200)
    docs = [
        *make_edge_case_docs(),
        Doc(1, text),
        Doc(2, "".join(random.Random(0).sample(text, len(text)))),
    ]
    model = train_language_model(
        make_corpus_df(spark, train_docs).coalesce(2), shard_events=8000
    )
    scored = score_texts(
        make_corpus_df(spark, docs).coalesce(2), model, common_tokens=50
    ).collect()
    assert_rows(
        [row[:4] for row in scored], compute_expected_baseline(train_docs, docs)
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits_per_byte[1] < 2.5 and bits_per_byte[2] > 4


def test_context_counts_match_reference():
    def extract_bit_contexts(text: bytes) -> list[tuple]:
        byte_contexts = [
            (b"    " + text[:pos], f"{byte:08b}") for pos, byte in enumerate(text)
        ]
        return [
            (
                kind,
                history[-1 - kind :] if kind < 4 else history.rpartition(b" ")[2],
                bits[:n],
                bits[n] == "1",
            )
            for kind in range(5)
            for n in range(8)
            for history, bits in byte_contexts
        ]

    train_text = generate_text(0, 1500).encode()
    query_text = f"{generate_text(1, 300)} unseen \x00 中文".encode()
    train_events, query_events = (
        events_in(*pack_texts(text), 0, len(text)) for text in (train_text, query_text)
    )
    _, observed_counts, opposite_counts = zip(
        *count_bits(train_events, np.ones(len(train_events))).in_steps(query_events)
    )
    counts = Counter(extract_bit_contexts(train_text))
    assert np.dstack(observed_counts).ravel().tolist() == [
        counts[key] for key in extract_bit_contexts(query_text)
    ]
    assert np.dstack(opposite_counts).ravel().tolist() == [
        counts[*key, not bit] for *key, bit in extract_bit_contexts(query_text)
    ]


def test_unseen_contexts_have_zero_counts_in_large_model(spark):
    # Random ASCII yields millions of bit contexts and shares no bytes with the scored texts' CJK characters.
    rng = random.Random(0)
    train_docs = [
        Doc(n, "".join(map(chr, rng.choices(range(33, 127), k=20_000))))
        for n in range(10)
    ]
    docs = [
        Doc(n, "中" + "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=50 * n))))
        for n in range(1, 5)
    ]
    rows = score_texts(
        make_corpus_df(spark, docs),
        train_language_model(make_corpus_df(spark, train_docs).coalesce(2)),
    ).collect()
    # Only a text's first byte and, in a later block, its end have a known context; their cost is constant across texts.
    excess_bits = [(row.bits_per_byte - 8) * row.n_bytes for row in rows]
    assert np.ptp(excess_bits) < 1e-3


def test_joined_and_broadcast_contexts_produce_same_scores(spark):
    docs_df = make_corpus_df(
        spark, [Doc(n, generate_text(n)) for n in range(30)]
    ).coalesce(2)
    train_df = docs_df.filter("doc_id < 20")
    broadcast_model = train_language_model(train_df, shard_events=4000)
    expected = score_texts(docs_df, broadcast_model).collect()
    assert broadcast_model.contexts.rare.isEmpty()
    for common_counts in (0, 2000):
        model = train_language_model(
            train_df, common_counts=common_counts, shard_events=4000
        )
        assert not model.contexts.rare.isEmpty()
        assert_rows(score_texts(docs_df, model, shard_bytes=6000), expected)


def test_rare_contexts_are_packed_losslessly(spark, monkeypatch):
    events = np.arange(6000) * (2**41 + 2**20 + 77)
    events_df = spark.createDataFrame(pa.table({"event": events, "n": 1 + events % 9}))
    counts = count_contexts(events_df, shards=2, common_counts=0)
    assert counts.rare.count() < 100

    def compute_checksums(shard, counters):
        batches = counters.in_steps(shard["event"].to_numpy())
        checksums = np.concatenate(
            [
                (observed + 2 * opposite).sum(axis=(0, 1))
                for _, observed, opposite in batches
            ]
        )
        return pa.table({"event": shard["event"], "seen": checksums.astype(np.int64)})

    monkeypatch.setattr(context_counts, "_SHARDS_PER_LOOKUP", 1)
    sharded_df = events_df.selectExpr("cast(event % 7 as int) as shard", "event")
    schema = "event long, seen long"
    actual_df = apply_with_counters(
        sharded_df,
        7,
        counts,
        lambda shard: [shard["event"].to_numpy()],
        compute_checksums,
        schema,
    )
    expected = compute_checksums(
        pa.table({"event": events}), count_bits(events, 1 + events % 9)
    )
    assert sorted(actual_df.collect()) == list(zip(*expected.to_pydict().values()))


def test_token_based_event_counts_match_text_event_counts(spark):
    words = ["a", "ab", "abc", "abcd", "\x00", "中文", "long" * 20]
    random_texts = [
        " ".join(random.Random(n).choices(words, k=n % 9)) for n in range(200)
    ]
    table = pa.table(
        {
            "text": [
                text.encode()
                for text in [
                    *random_texts,
                    *(doc.text or "" for doc in make_edge_case_docs()),
                ]
            ]
        }
    )
    texts_df = spark.createDataFrame(table).repartition(2)
    counts_df = lm_scoring._count_all_events(
        texts_df, lm_scoring._count_tokens(texts_df, 3)
    )
    expected = Counter(np.concatenate([*lm_scoring._iter_text_events(table)]).tolist())
    assert sorted(counts_df.collect()) == sorted(expected.items())


def test_opening_events_are_independent_of_chunk_boundaries():
    data, offsets = pack_texts(b"a", b"", b"a b ", generate_text(1, 80).encode())
    chunked_counts = Counter()
    for start in range(0, len(data), 3):
        chunked_counts.update(
            dict(
                zip(
                    *context_mixing.opening_events(
                        data, offsets, start, min(start + 3, len(data))
                    )
                )
            )
        )
    assert chunked_counts == dict(
        zip(*context_mixing.opening_events(data, offsets, 0, len(data)))
    )


def test_deduplication_preserves_all_distinct_contexts():
    rng = np.random.default_rng(0)
    events = rng.choice(
        np.append(rng.integers(-(2**63), 2**63, 200_000), [0] * 50), 500_000
    )
    actual = np.sort(np.concatenate([*context_mixing.distinct_contexts(events)]))
    assert np.array_equal(
        actual, np.unique(np.concatenate([*context_mixing.context_keys(events)]) >> 8)
    )


def test_hash_collisions_do_not_merge_token_counts(monkeypatch):
    monkeypatch.setattr(
        lm_scoring, "_token_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    common_tokens = lm_scoring._sort_by_hash(
        pa.table({"token": [b"a ", b"b "], "n": [5, 7]})
    )
    assert lm_scoring._lookup_common_counts(
        pa.array([b"c ", b"a ", b"b "]), common_tokens
    ).tolist() == [0, 5, 0]


@pytest.mark.parametrize("centre, spread", [(0, 0.1), (0, 15), (4, 3), (-50, 1)])
def test_loss_and_gradient_match_float64_reference(centre, spread):
    rng = np.random.default_rng(0)
    inputs = rng.normal(centre, spread, (5, 3, 1024))
    weights = rng.uniform(0.2, 0.8, (5, 3))
    loss, gradient = context_mixing._loss_and_gradient(
        inputs.astype(np.float32), weights.astype(np.float32)
    )
    probabilities = 1 / (
        1 + np.exp(np.minimum(-(weights[:, :, None] * inputs).sum(axis=1), 20))
    )
    assert loss == pytest.approx(-np.log2(probabilities).sum(axis=1), rel=1e-6)
    assert gradient == pytest.approx(
        (inputs * (1 - probabilities[:, None])).sum(axis=2), rel=1e-5, abs=1e-3
    )


def test_model_trained_on_empty_corpus(spark):
    model = train_language_model(make_corpus_df(spark, []))
    assert score_texts(make_corpus_df(spark, []), model).collect() == []
    [row] = score_texts(make_corpus_df(spark, [Doc(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.bits_per_byte == pytest.approx(8)


def test_query_on_sample_data(spark, sample_dir):
    docs = read_sample_docs(sample_dir)
    scored = language_model_scores(spark, sample_dir).collect()
    train_docs = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 7 != 2]
    assert_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored],
        compute_expected_baseline(train_docs, docs),
    )
    assert {row.doc_id for row in scored if not row.held_out} == {
        doc.doc_id for doc in train_docs
    }
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 2.3
