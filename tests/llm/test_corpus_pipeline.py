"""Tests that each pipeline stage is applied and handles edge-case and empty input."""

import hashlib

import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.texts import replace_random_words, prose

ITEM_TEXT = " ".join(prose("item", 25))


@pytest.fixture
def run_on(spark, table, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        table("item_id long, text string", [(0, ITEM_TEXT)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_pipeline_applies_all_stages_in_sequence(documents, run_on):
    bodies = [" ".join(prose(i, 120)) for i in range(7)]
    texts = [f"Home | About | Contact\n{body}" for body in bodies[:5]]
    # The password is a dummy test value.
    texts += [
        "too short",
        replace_random_words(prose(0, 120), 1),
        f"{bodies[5]} {ITEM_TEXT}",
        f"{bodies[6]} password=4c8f8006a3af39d897",
    ]
    expected_texts = {
        **dict(enumerate(bodies[:5])),
        8: f"{bodies[6]} password=<SECRET>",
    }
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(
        run_on(documents(texts)).select("doc_id", "decoded_sha256"), expected
    )


def test_empty_input_produces_empty_output(documents, run_on):
    result = run_on(documents([]))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result.isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 5),
        ("near_duplicates", 11),
        ("decontamination", 13),
        ("secret_scan", 13),
        ("byte_bpe", 13),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_documents, tiny, name, rows):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, tiny)
    assert len(result.collect()) == rows
    assert name == "byte_bpe" or result.dtypes == odd_documents.dtypes[:5]
