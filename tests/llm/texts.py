"""Synthetic test documents: random words, edited copies and edge-case rows."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Éé ÉÉ 😀 x \x00 A\x1cb a\x85B",
    "x" * 100_000,
    "la " * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row slot text_hash row_hash host host_text_hash lines removed_lines kept node label score features letters cuts"
    " words block path number start end part content token_ids decoded n_tokens"
    " word run digest leaf serial entry copies key point value range rule verdict"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], edits: int, seed: object = 0) -> list[str]:
    """Return a copy of `words` with `edits` randomly chosen words replaced."""
    copy = list(words)
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(words)), edits),
        prose(("edit", seed), edits),
    ):
        copy[pos] = word
    return copy


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def make_document_rows(
    texts: Iterable[str | list[str] | None], source: str = "site"
) -> list[tuple]:
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(joined)
    ]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_texts_by_id(tables_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist(), strict=True))


def run_sql_on_documents(
    documents: pa.Table, statement: str, table_name: str = "documents"
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        connection.register(table_name, documents)
        return connection.sql(statement).to_arrow_table()
