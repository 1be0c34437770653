"""Tests for word hashing and the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.corpus import deterministic_sample, split_by_candidate_ids
from epipanel.llm.words import tokenize_alphanumeric, tokenize_whitespace
from epipanel.llm.workers import map_batches
from tests.helpers import assert_results_equal
from tests.llm.texts import tokenize_words


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \n\x0b\x85", max_size=60)
        | st.text("ab", max_size=40),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize_words(text)]
    assert np.diff(tokens.bounds).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    hashes = tokens.hashes.tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    lower, upper = (
        tokenize_alphanumeric(pa.array([text]))
        for text in ("große éclairs, it's 42", "GROSSE!! «ÉCLAIRS» IT’S—42.")
    )
    assert len(lower.hashes) == 5 and lower.hashes.tolist() == upper.hashes.tolist()


def test_map_batches_limits_batch_size_and_preserves_rows(documents):
    docs = (
        documents(["x" * size for size in (*[100] * 50, 5000, *[100] * 50)])
        .select("text")
        .coalesce(1)
    )
    batches = map_batches(
        docs, lambda batch: {"rows": [batch.num_rows]}, "rows long", batch_bytes=1000
    ).collect()
    assert (
        sum(batch.rows for batch in batches) == 101
        and max(batch.rows for batch in batches) <= 10
    )


def test_split_by_id_preserves_rows_and_selects_all_candidates(odd_documents, table):
    candidates, remaining = split_by_candidate_ids(
        odd_documents, table("doc_id long", [(20,), (None,)])
    )
    assert_results_equal(candidates.union(remaining), odd_documents)
    assert candidates.count() == 4


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        deterministic_sample(spark.range(0, 5000, numPartitions=partitions), 100)
        for partitions in (1, 7)
    )
    assert first.count() == 100 and first.collect() == second.collect()
    assert deterministic_sample(spark.range(30), 100).count() == 30
