"""Tests for the Bloom filter against exact counts, and for n-gram scores against a pure-Python reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epipanel.llm import language_model, queries
from epipanel.llm.bloom_filter import LEVEL_COUNTS, LogFrequencyFilter, build_shard
from epipanel.llm.language_model import score_documents, train_ngram_model
from epipanel.llm.packing import RecordPartitioner
from epipanel.llm.queries_sql import WORD_FREQUENCY_SCORES
from tests.helpers import assert_rows_equal, assert_results_equal
from tests.llm.texts import prose, run_sql_on_documents, tokenize_words


def compute_reference_score(text, training_texts, order):
    def tokenize_and_pad(raw_text):
        return [None, *tokenize_words(raw_text), None]

    counts = Counter(
        tuple(tokens[end - size : end + 1])
        for tokens in map(tokenize_and_pad, training_texts)
        for end in range(1, len(tokens))
        for size in range(min(order, end + 1))
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def quantised_count(ngram):
        return LEVEL_COUNTS[counts[tuple(ngram)].bit_length()]

    score, tokens = 0.0, tokenize_and_pad(text)
    for end in range(1, len(tokens)):
        probability = (quantised_count([tokens[end]]) + 1) / total
        for size in range(1, min(order, end + 1)):
            if context_count := quantised_count(tokens[end - size : end]):
                probability = (
                    0.8 * probability
                    + 0.2
                    * quantised_count(tokens[end - size : end + 1])
                    / context_count
                )
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    vocabulary = prose("vocabulary", 40)
    return [
        " ".join(rng.choices(vocabulary, range(40), k=rng.randint(0, 120)))
        for _ in range(60)
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    keys, absent_keys = np.random.default_rng(2).integers(
        0, 2**64, (2, 50_000), np.uint64
    )
    counts = np.random.default_rng(3).zipf(1.5, len(keys))
    bloom = LogFrequencyFilter.of_shard(build_shard(keys, counts, bits_per_entry=10))
    errors = bloom.levels(keys) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (bloom.levels(absent_keys) > 0).mean() < 0.025
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_filter_matches_reference_scores(documents, corpus, order):
    model = train_ngram_model(documents(corpus[:45]), order, bits_per_entry=20_000)
    texts = [*corpus, "never seen before", None]
    expected = [
        (doc_id, compute_reference_score(text, corpus[:45], order))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        score_documents(documents(texts), model).select("doc_id", "score"), expected
    )


@pytest.mark.parametrize(
    ("fan_out", "ngrams"),
    [(1024, 1 << 24), (4, 1)],
    ids=["dealt once", "dealt in levels"],
)
def test_sharded_lookup_and_word_count_join_match_broadcast_scores(
    documents, corpus, monkeypatch, fan_out, ngrams
):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 500)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    docs = documents([*corpus, "never seen before", None])
    broadcast_scores = score_documents(
        docs, train_ngram_model(docs.filter("doc_id < 5"))
    ).toArrow()
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 10)
    monkeypatch.setattr(language_model, "BROADCAST_NGRAMS", ngrams)
    monkeypatch.setattr(language_model, "FAN_OUT", fan_out)
    model = train_ngram_model(docs.filter("doc_id < 5"))
    assert model.n_shards > 3
    assert_results_equal(
        score_documents(docs, model, broadcast_bytes=0),
        broadcast_scores,
        tolerance=1e-12,
    )


def test_sharded_scores_match_broadcast_for_edge_case_rows_and_empty_tables(
    documents, odd_documents
):
    no_docs = documents([])
    blank_docs = documents(["", ""])
    for training_docs, docs in [
        (odd_documents, odd_documents),
        (no_docs, blank_docs),
        (blank_docs, no_docs),
        (blank_docs, blank_docs),
    ]:
        model = train_ngram_model(training_docs)
        assert_results_equal(
            score_documents(docs, model, broadcast_bytes=0),
            score_documents(docs, model).toArrow(),
        )


def test_packs_many_ngram_counts_per_row_at_terabyte_scale():
    partitioner = RecordPartitioner(
        language_model._COUNT, 2 * 10**12 // language_model.SHARD_TEXT_BYTES
    )
    words = prose("block", 100_000)
    rows = language_model._pack_ngram_counts(
        pa.array([" ".join(words)]), 2, partitioner
    )["records"]
    assert len(rows) < len(words) / 100 and sum(map(len, rows)) < 11 * 2 * len(words)


def test_word_order_seen_in_training_scores_higher(documents):
    sentences = [prose(seed, 8) for seed in range(20)]
    model = train_ngram_model(
        documents(
            sum(random.Random(seed).sample(sentences, 5), []) for seed in range(30)
        )
    )
    words = sum(sentences[:6], [])
    ordered, shuffled = (
        score_documents(documents([words, sorted(words)]), model)
        .sort("doc_id")
        .collect()
    )
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and ordered.perplexity < shuffled.perplexity / 10
    )


def test_query_word_frequency_scores_match_reference_sql(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet")
    held_out = pa.array(
        [
            zlib.crc32(str(doc_id).encode()) % 7 == 2
            for doc_id in docs["doc_id"].to_pylist()
        ]
    )
    expected = run_sql_on_documents(
        docs.append_column("held_out", held_out), WORD_FREQUENCY_SCORES
    )
    assert_results_equal(
        queries.language_model_scores(spark, small).select(expected.column_names),
        expected,
        tolerance=1e-10,
    )


def test_each_edge_case_row_gets_a_finite_score(odd_documents, odd_rows):
    scores = score_documents(odd_documents, train_ngram_model(odd_documents))
    token_counts = [(row[0], len(tokenize_words(row[1])) + 1) for row in odd_rows]
    assert_rows_equal(
        scores.select("doc_id", "n_tokens", "n_known"),
        [(doc_id, count, count) for doc_id, count in token_counts],
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_handles_empty_training_or_scoring_input(documents):
    no_docs, docs = documents([]), documents(["a b"])
    assert score_documents(no_docs, train_ngram_model(docs)).collect() == []
    assert_rows_equal(
        score_documents(docs, train_ngram_model(no_docs)), [(0, 3, 0, 0, 0.0, 0.0, 1.0)]
    )
