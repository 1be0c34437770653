"""Tests for SimHash fingerprints and the Hamming index against brute force, and for benchmark decontamination."""

import re

import numpy as np
import pytest

from epipanel.llm import decontamination, queries
from epipanel.llm.decontamination import drop_contaminated, find_benchmark_matches
from epipanel.llm.item_matcher import MatchRules
from epipanel.llm.simhash import HammingIndex, WindowSums
from tests.helpers import assert_rows_equal, assert_results_equal
from tests.llm.texts import replace_random_words, prose, read_texts_by_id


@pytest.fixture(scope="module")
def items(table):
    return lambda texts: table(
        "item_id long, text string",
        [(i, " ".join(words)) for i, words in enumerate(texts)],
    )


@pytest.mark.parametrize(("size", "stride"), [(5, 1), (12, 4), (4096, 4)])
def test_window_fingerprints_match_weighted_majority_vote(size, stride):
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 2**64, 30_001, np.uint64)
    weights = rng.integers(1, 8, 30_001)
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    fingerprints = WindowSums(hashes, weights, stride).fingerprints(size)
    assert len(fingerprints) == (len(hashes) - size) // stride + 1
    for step in (0, 1, len(fingerprints) // 2, len(fingerprints) - 1):
        window = slice(step * stride, step * stride + size)
        assert (
            fingerprints[step]
            == np.packbits(weights[window] @ signs[window] > 0).view(np.uint64)[0]
        )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 400, np.uint64)
    noise = np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)) / 4).view(
        np.uint64
    )
    probes = np.tile(indexed, 5) ^ noise
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        len(expected)
        and HammingIndex(indexed, radius).within_radius(probes).tolist()
        == expected.tolist()
    )


@pytest.fixture(
    params=[decontamination.BLOCK_BYTES, 2000], ids=["one block", "several blocks"]
)
def either_route(request, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", request.param)


def test_finds_verbatim_items_of_any_length_at_any_offset(
    documents, items, either_route
):
    item_words = [
        prose(("item", length), length) for length in (*range(1, 40), 300, 6000)
    ]
    offsets = [*(i % 9 for i in range(len(item_words) - 1)), 30_000]
    contaminated = [
        prose(i, offsets[i]) + item + prose(-i, i % 3)
        for i, item in enumerate(item_words)
    ]
    docs = documents([*contaminated, prose("clean", 900)])
    expected = [
        (i, i, offset, offset + len(item_words[i]), 1.0)
        for i, offset in enumerate(offsets)
    ]
    assert_rows_equal(
        find_benchmark_matches(docs, items(item_words)).drop("text_hash"), expected
    )


def test_matches_lightly_edited_items_but_not_heavily_edited_ones(documents, items):
    item_words = [prose(("item", i), 60) for i in range(100)]
    lightly_edited, heavily_edited = (
        [
            prose(i, 30) + replace_random_words(item, edits, i)
            for i, item in enumerate(item_words)
        ]
        for edits in (2, 12)
    )
    matches = find_benchmark_matches(
        documents(lightly_edited + heavily_edited), items(item_words)
    ).collect()
    assert len(matches) >= 97 and all(
        row.doc_id == row.item_id and 0.8 <= row.similarity < 1 for row in matches
    )


def test_matches_reformatted_item_but_not_shared_instruction(
    documents, items, either_route
):
    instruction = prose("instruction", 50)
    item_words = [instruction + prose(i, 8) for i in range(20)]
    docs = documents(
        ["!!\n".join(item_words[3]).upper(), instruction + prose("own", 40)]
    )
    assert_rows_equal(
        find_benchmark_matches(docs, items(item_words)).select("doc_id", "item_id"),
        [(0, 3)],
    )


def test_finds_items_in_scripts_without_spaces(documents, items):
    # Synthetic items: a Chinese word problem about trains and a Thai question about rivers.
    item_texts = [
        "一列火车每小时行驶八十公里，另一列火车每小时行驶六十公里，三小时后相距多少公里",
        "แม่น้ำสายใดยาวที่สุดในโลก",
    ]
    docs = documents(
        [
            f"例题：{item_texts[0].replace('，', ', ')}？答案略",
            f"คำถาม{item_texts[1]}ครับ",
            item_texts[0][:14] + "，很快",
        ]
    )
    matches = find_benchmark_matches(docs, items([text] for text in item_texts))
    assert_rows_equal(
        matches.select("doc_id", "item_id", "similarity"), [(0, 0, 1.0), (1, 1, 1.0)]
    )


def test_item_below_min_drop_words_is_reported_without_dropping_documents(
    documents, items
):
    docs = documents(["So: who wrote Zorbia? Nobody.", "who wrote it"])
    benchmark = items([["Who", "wrote", "Zorbia"]])
    assert_rows_equal(
        find_benchmark_matches(docs, benchmark).drop("text_hash"), [(0, 0, 1, 4, 1.0)]
    )
    assert drop_contaminated(docs, benchmark).count() == 2
    assert_rows_equal(
        drop_contaminated(docs, benchmark, MatchRules(min_drop_words=3)).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_multi_block_search_scans_once_and_matches_single_block(
    spark, odd_documents, documents, table, monkeypatch
):
    item_words = [prose("stock", i % 25) + prose(("item", i), 5 + i) for i in range(80)]
    texts = [
        *map(" ".join, item_words),
        " ".join(prose("twice", 80)[:30]),
        " ".join(item_words[7]),
        "one",
        "",
        None,
    ]
    benchmark = table(
        "item_id long, text string", [(i or None, text) for i, text in enumerate(texts)]
    )
    copies = [
        prose(i, i % 7)
        + replace_random_words(item_words[7 if i % 3 == 0 else i % 80], i % 4, i)
        for i in range(300)
    ]
    docs = documents([*copies, sum(item_words, [])]).unionByName(
        odd_documents, allowMissingColumns=True
    )
    expected = find_benchmark_matches(docs, benchmark).collect()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for name, value in {
        "BLOCK_BYTES": 3000,
        "MEETING_BYTES": 4000,
        "MAX_FILTER_CELLS": 40,
        "HITS_PER_SALT": 9,
    }.items():
        monkeypatch.setattr(decontamination, name, value)
    assert_rows_equal(
        find_benchmark_matches(docs.mapInArrow(count_rows, docs.schema), benchmark),
        expected,
    )
    assert len(expected) > 200 and rows_read.value == docs.count()
    assert find_benchmark_matches(documents([]), benchmark).collect() == []


def test_query_matches_brute_force_shingle_comparison(spark, small):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("ß", "ss"))
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    doc_shingles = {
        doc_id: extract_shingles(text)
        for doc_id, text in read_texts_by_id(small).items()
    }
    item_shingles = {
        item_id: extract_shingles(text)
        for item_id, text in read_texts_by_id(small, "benchmark").items()
    }
    expected = [
        (d, i)
        for d, doc in doc_shingles.items()
        for i, item in item_shingles.items()
        if len(item & doc) >= 0.8 * len(item)
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_matches(spark, small).select("doc_id", "item_id"), expected
    )


def test_drops_edge_case_rows_by_text_rather_than_id(odd_documents, table, documents):
    leaked = [" ".join(prose(seed, 80)[:30]) for seed in ("twice", "one", "nameless")]
    benchmark = table(
        "item_id long, text string",
        [(None, text) for text in (*leaked, leaked[0], None, "", "one")],
    )
    clean_docs = odd_documents.filter(
        ~odd_documents.text.rlike("|".join(leaked)).eqNullSafe(True)
    )
    assert clean_docs.count() == odd_documents.count() - 4
    assert_results_equal(drop_contaminated(odd_documents, benchmark), clean_docs)
    assert_results_equal(
        drop_contaminated(odd_documents, benchmark.limit(0)), odd_documents
    )
    assert drop_contaminated(documents([]), benchmark).collect() == []
