"""Fixtures for small document DataFrames."""

import pytest

from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that creates a document DataFrame from texts or word lists, with IDs starting at 0."""
    return lambda texts: table(DOCUMENTS_SCHEMA, make_document_rows(texts))


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows with edge-case texts, plus a duplicate row, an ID with two texts, a null ID and an all-null row."""
    duplicate_text, text_a, text_b, null_id_text = (
        " ".join(prose(name, 80)) for name in ("twice", "one", "other", "nameless")
    )
    extra_rows = [
        (20, duplicate_text),
        (20, duplicate_text),
        (21, text_a),
        (21, text_b),
        (None, null_id_text),
        (None, None),
    ]
    return make_document_rows(EDGE_CASE_TEXTS) + [
        (doc_id, text, None, None, text and len(text)) for doc_id, text in extra_rows
    ]


@pytest.fixture(scope="session")
def odd_documents(table, odd_rows):
    return add_conflicting_columns(table(DOCUMENTS_SCHEMA, odd_rows))
