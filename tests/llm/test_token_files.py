"""Tests that token files round-trip the tokenizer's output."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import queries
from epipanel.llm.token_files import (
    JsonTokenizer,
    decode_byte_planes,
    read_chunk_index,
    read_token_files,
    encode_byte_planes,
    write_token_files,
)
from tests import helpers
from tests.llm.texts import prose, read_texts_by_id

TEXT_FRAGMENTS = [*"aeIΣİ'1.,-é×語😀  \n\t\xa0́", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer.from_file(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def stream(tokenizer):
    """Return a function that builds the expected (doc ID, start, length, token IDs) rows for ordered documents."""
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.definition)

    def build_expected_rows(docs):
        token_ids = [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for _, text in docs
        ]
        starts = accumulate(map(len, token_ids), initial=0)
        return [
            (doc_id, start, len(ids), ids)
            for (doc_id, _), start, ids in zip(docs, starts, token_ids)
        ]

    return build_expected_rows


@pytest.fixture(scope="module", params=[queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def both_ways(request):
    return [
        JsonTokenizer.from_file(request.param, by_words=by_words)
        for by_words in (True, False)
    ]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_caching_does_not_change_token_ids(both_ways, texts):
    cached, uncached = (
        [part.tolist() for part in tokenizer.encode(pa.array(texts))]
        for tokenizer in both_ways
    )
    assert cached == uncached


def test_byte_planes_round_trip_and_compress_better_than_raw_ids():
    compressor = zstandard.ZstdCompressor(1)
    rng = np.random.default_rng(12)
    uniform = rng.integers(0, 2**32, 1001, np.uint32)
    skewed = (rng.zipf(1.2, 200_000) % 50_000).astype(np.uint32)
    assert (
        decode_byte_planes(encode_byte_planes(uniform, 100, compressor)).tolist()
        == uniform.tolist()
    )
    assert sum(map(len, encode_byte_planes(skewed, 1 << 16, compressor))) < 0.9 * len(
        compressor.compress(skewed)
    )


def test_multiple_shards_and_chunks_form_one_ordered_stream(
    spark, documents, tokenizer, stream, tmp_path
):
    texts = [" ".join(prose(i, i % 40 if i != 77 else 2000)) for i in range(200)]
    path = str(tmp_path / "tokens")
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(texts).repartition(3), path, tokenizer, end_id=2, block_ids=64
        )
    expected = stream(list(enumerate(texts)))
    helpers.assert_rows_equal(read_token_files(spark, path), expected)
    helpers.assert_rows_equal(
        read_token_files(spark, path, doc_ids=(70, 80)), expected[70:81]
    )

    index = read_chunk_index(spark, path).sort("start").toPandas()
    assert (
        index.shard.nunique() > 1
        and index.chunk.max() > 0
        and index.n_docs.sum() == 200
    )
    assert list(index.start) == [expected[doc_id][1] for doc_id in index.first_doc_id]


def test_edge_case_rows_and_empty_table_round_trip(
    spark, odd_documents, odd_rows, tokenizer, stream, tmp_path
):
    write_token_files(odd_documents, str(tmp_path / "odd"), tokenizer, end_id=2)
    ordered = sorted(
        (row[:2] for row in odd_rows),
        key=lambda row: (-1 if row[0] is None else row[0], row[1] or ""),
    )
    helpers.assert_rows_equal(
        read_token_files(spark, str(tmp_path / "odd")), stream(ordered)
    )
    write_token_files(
        odd_documents.limit(0), str(tmp_path / "empty"), tokenizer, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []


def test_write_refuses_overwrite_and_read_detects_corruption(
    spark, documents, tokenizer, tmp_path
):
    write_token_files(documents(["some words"]), str(tmp_path), tokenizer, end_id=2)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(["other words"]), str(tmp_path), tokenizer, end_id=2
        )
    chunks = pq.read_table(tmp_path / "chunks")
    # Simulate corruption by adding a chunk with its byte planes reversed.
    corrupt = pa.Table.from_pylist(
        [row | {"planes": row["planes"][::-1]} for row in chunks.to_pylist()],
        chunks.schema,
    )
    pq.write_table(corrupt, Path(tmp_path, "chunks", "damaged.parquet"))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_checksums_match_reference_tokenizer(spark, tiny, stream):
    expected = stream(sorted(read_texts_by_id(tiny).items()))
    checksums = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in expected
    ]
    helpers.assert_rows_equal(queries.token_file_digests(spark, tiny), checksums)
