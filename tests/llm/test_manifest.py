"""Tests for manifests and inclusion proofs against a pure-Python reference Merkle tree."""

import random

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from epipanel.llm import queries
from epipanel.llm.manifest import leaf_digest, read_manifest, write_manifest
from epipanel.llm.manifest_proofs import (
    compute_root_from_proof,
    find_missing_documents,
    verify_documents,
)
from tests.helpers import assert_rows_equal, settings
from tests.llm.plain_manifest import compute_reference_verification, leaf, hash_proofs
from tests.llm.texts import DOCUMENTS_SCHEMA

# Sizes are near powers of three, and the source names sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "B": 1,
    "a": 3,
    "b": 1,
    "hot": 82,
    "é": 9,
    "\uffee": 10,
    "😀": 2,
    "😀😀": 27,
}


def alter(row: tuple) -> tuple:
    """Deliberately corrupt the text or source of one row in five, selected by ``doc_id``."""
    doc_id, text, lang, source, n_chars = row
    return (
        doc_id,
        text.upper() if doc_id % 10 == 0 else text,
        lang,
        "moved" if doc_id % 10 == 5 else source,
        n_chars,
    )


def collect_verification_results(docs, manifest) -> list[tuple]:
    rows = verify_documents(docs, manifest).drop("copies").collect()
    return sorted(
        (
            (*row[:4], row.proof and list(map(tuple, row.proof)), *row[5:])
            for row in rows
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    ids = random.Random(23).sample(range(-200, 2000), len(sources))
    return [
        (doc_id, f"téxt {doc_id}", "en", source, 7)
        for doc_id, source in zip(ids, sources, strict=True)
    ]


@pytest.fixture(scope="module")
def manifest(spark, table, rows, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('release')}/manifest"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_manifest(table(DOCUMENTS_SCHEMA, rows).repartition(5), path, fan_out=3)
    return read_manifest(spark, path)


def test_verification_matches_reference_beyond_cte_recursion_row_limit(
    spark, table, rows, manifest
):
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "200"}):
        actual = collect_verification_results(
            table(DOCUMENTS_SCHEMA, map(alter, rows)), manifest
        )
    assert actual == sorted(
        compute_reference_verification(rows, alter, fan_out=3), key=repr
    )
    assert 0 < sum(not row[-1] for row in actual) < len(rows)
    assert_rows_equal(
        manifest.sources.select("source", "n_leaves"), SOURCE_SIZES.items()
    )


def test_verifies_corpus_subset_and_reports_missing_documents(table, rows, manifest):
    subset = table(
        DOCUMENTS_SCHEMA, [*rows[::7], (5000, "never released", "en", "hot", 14)]
    )
    proofs = verify_documents(subset, manifest).join(subset, "doc_id")
    roots = proofs.select(
        "doc_id", "verified", compute_root_from_proof(leaf_digest(), col("proof"))
    )
    assert_rows_equal(
        roots,
        [*((row[0], True, manifest.root) for row in rows[::7]), (5000, False, None)],
    )
    assert_rows_equal(
        find_missing_documents(subset, manifest),
        [(row[0], leaf(row)) for row in rows if row not in rows[::7]],
    )


def test_includes_all_edge_case_rows_and_reports_duplicates_once(
    odd_documents, odd_rows, tmp_path
):
    manifest = write_manifest(odd_documents, f"{tmp_path}/manifest")
    expected = {
        row[1]: row
        for row in reversed(compute_reference_verification(odd_rows, lambda row: row))
    }
    assert manifest.n_leaves == len(odd_rows)
    assert collect_verification_results(odd_documents, manifest) == sorted(
        expected.values(), key=repr
    )

    altered = verify_documents(odd_documents.withColumn("lang", lit("other")), manifest)
    with_leaf = [
        (doc_id, True, False, 1)
        for doc_id, *_ in odd_rows
        if doc_id not in (20, 21, None)
    ]
    expected = [
        *with_leaf,
        (20, True, False, 2),
        *[(21, False, False, 1), (None, False, False, 1)] * 2,
    ]
    assert_rows_equal(
        altered.select("doc_id", isnotnull("leaf"), "verified", "copies"), expected
    )


def test_root_is_leaf_digest_for_single_row_and_none_for_empty_table(
    table, rows, tmp_path
):
    single_doc = table(DOCUMENTS_SCHEMA, rows[:1])
    no_docs = table(DOCUMENTS_SCHEMA, [])
    single_manifest = write_manifest(single_doc, f"{tmp_path}/one")
    empty_manifest = write_manifest(no_docs, f"{tmp_path}/none")
    assert (single_manifest.root, empty_manifest.root) == (leaf(rows[0]), None)
    assert (
        collect_verification_results(single_doc, single_manifest)
        == compute_reference_verification(rows[:1], lambda row: row)
        and collect_verification_results(no_docs, single_manifest) == []
    )
    assert collect_verification_results(single_doc, empty_manifest) == [
        (rows[0][0], *[None] * 5, False)
    ]


def test_document_digests_match_reference(spark, table, small):
    docs = queries.read_table(spark, small, "documents")
    original_rows = list(map(tuple, docs.collect()))
    actual = queries.manifest_digests(
        docs, table(DOCUMENTS_SCHEMA, map(alter, original_rows))
    )
    assert_rows_equal(
        actual, hash_proofs(compute_reference_verification(original_rows, alter))
    )
