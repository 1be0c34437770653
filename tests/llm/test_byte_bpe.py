"""Tests that the backtracking BPE encoder matches tiktoken's rank-based merging and round-trips losslessly."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import queries
from epipanel.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_documents,
    encode_documents,
)
from epipanel.llm.word_cache import WordCache
from epipanel.llm.workers import column_to_numpy
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.texts import read_texts_by_id

SPLIT_BOUNDARY_CHARS = "aelst'A1.,-=é×ж語😀  \n\t\x85\u2003\xa0\u3000"


def build_reference_encoder(vocabulary: ByteVocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.from_file(queries.BYTE_VOCABULARY)


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = ByteVocabulary.from_file(request.param)
    return vocabulary, build_reference_encoder(vocabulary)


def assert_encodings_equal(encoders, texts):
    vocabulary, reference_encode = encoders
    token_ids, offsets = vocabulary.encode(pa.array(texts))
    assert [
        token_ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == list(map(reference_encode, texts))


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x24F))
        | st.text()
        | st.text(SPLIT_BOUNDARY_CHARS),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    assert_encodings_equal(encoders, texts)


def test_pretokenization_matches_tiktoken_for_every_code_point():
    """Use a vocabulary in which any byte merges with a following "a" or "1" unless the split pattern separates them."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    probe_vocabulary = ByteVocabulary(
        (
            *byte_tokens,
            *(token + suffix for suffix in (b"a", b"1") for token in byte_tokens),
        )
    )
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    planes = (
        characters[start : start + 0x10000]
        for start in range(0, len(characters), 0x10000)
    )
    for plane in planes:
        assert_encodings_equal(
            (probe_vocabulary, build_reference_encoder(probe_vocabulary)),
            ["a".join(plane), "1".join(plane)],
        )


def test_letter_unknown_to_tiktoken_is_grouped_with_following_apostrophe(encoders):
    assert_encodings_equal(encoders, ["a\u0558's", "1\U00011de0's b\U000323b0'll"])


def test_encoding_matches_tiktoken_for_long_runs_and_concatenated_tokens(encoders):
    words = [token.decode(errors="ignore").strip() for token in encoders[0].tokens]
    runs = [
        unit * repeats
        for unit in ("a", "ab", " ", "=", "0", "\n", "the")
        for repeats in (*range(1, 70), 5000)
    ]
    assert_encodings_equal(
        encoders, [*runs, *map("".join, zip(words[::7], words[3::5])), "<|endoftext|>"]
    )


@pytest.mark.parametrize("slots", [1, 7, 10_000])
def test_cache_is_correct_at_any_size_and_avoids_reencoding_when_large(slots):
    cache_misses = []
    words = [
        " " + "a" * length + suffix
        for length in range(1, 40)
        for suffix in ("", "b", "\0")
    ]
    cache = WordCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or column_to_numpy(uncached, np.uint8),
        slots,
    )
    for text in ("".join(words), "".join(words[::-1]), "", "".join(words)):
        assert bytes(cache.encode(pa.array([text]))[0].tolist()).decode() == text
    assert (cache_misses.count(" ab") == 1) == (slots == 10_000)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(
    odd_documents, odd_rows, documents, vocabulary, packed
):
    decoded = decode_documents(
        encode_documents(odd_documents, vocabulary, packed), vocabulary
    )
    assert_rows_equal(
        decoded.select("doc_id", "decoded"),
        [(row[0], (row[1] or "").encode()) for row in odd_rows],
    )
    assert "Exchange" not in get_executed_plan(decoded)
    assert (
        decode_documents(
            encode_documents(documents([]), vocabulary, packed), vocabulary
        ).collect()
        == []
    )


def test_decode_accepts_nulls_and_partial_characters_but_rejects_unknown_ids(
    table, vocabulary
):
    schema = "token_ids array<int>, decoded string"
    lead_byte_id = vocabulary.tokens.index(b"\xc3")
    decoded = decode_documents(
        table(schema, [(None, "old"), ([lead_byte_id], "old")]), vocabulary
    )
    assert_rows_equal(decoded.select("decoded"), [(b"",), (b"\xc3",)])
    with pytest.raises(Exception, match="out of bounds"):
        decode_documents(table(schema, [([10**6], None)]), vocabulary).collect()


def test_query_digests_match_tiktoken(spark, tiny, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in read_texts_by_id(tiny).items():
        token_ids = reference_encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.byte_bpe_digests(spark, tiny), expected)
