"""Tests for quality metrics against reference SQL, and for boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from epipanel.llm import quality_rules, queries
from epipanel.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
)
from epipanel.llm.queries_sql import QUALITY_MEASURES
from tests.helpers import assert_rows_equal, assert_results_equal, get_executed_plan
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    prose,
    run_sql_on_documents,
    tokenize_words,
)

FOOTER = " ".join(prose("footer", 70))


def generate_body_text(seed, n_words=100) -> str:
    return " ".join(prose(seed, n_words))


@pytest.fixture(scope="module")
def hosts(table):
    texts = [
        ("shop", f"Page {page}  of 9\n{generate_body_text(page)}\n\n{FOOTER}")
        for page in range(4)
    ]
    texts += [
        ("shop", f" PAGE 10 of 9\n{generate_body_text('thin', 60)}\n{FOOTER}"),
        ("shop", f"page 1 of 2\n{generate_body_text('short', 48)}"),
    ]
    texts += [
        ("blog", f"{generate_body_text('guest')}\n{FOOTER}"),
        *[("mirror", generate_body_text("copied"))] * 9,
    ]
    return table(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", host, len(text))
            for doc_id, (host, text) in enumerate(texts)
        ],
    )


def test_query_metrics_match_reference_sql(spark, small):
    expected = run_sql_on_documents(
        pq.read_table(f"{small}/documents.parquet"), QUALITY_MEASURES
    )
    verdicts = queries.quality_verdicts(spark, small)
    assert_results_equal(verdicts.select(expected.column_names), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()
    assert (
        verdicts.filter("kept").count()
        > 0.97 * verdicts.filter("NOT base_failed").count()
    )


def compute_reference_verdicts(
    rows: list[tuple[int, str, str]], rules: QualityRules
) -> list[tuple]:
    """Compute removed line and word counts and the verdict for each ``(doc_id, host, text)`` row in pure Python."""

    def normalise_line(line):
        line = " ".join(tokenize_words(line)).lower()
        return (
            re.sub("[0-9]+", "0", line)
            if sum(map(str.isalpha, line)) > len(re.findall("[0-9]", line))
            else line
        )

    lines_by_doc = {
        (host, text): list(map(normalise_line, text.split("\n")))
        for _, host, text in rows
    }
    host_doc_counts = Counter(host for host, _ in lines_by_doc)
    line_doc_counts = Counter(
        (host, line)
        for (host, _), lines in lines_by_doc.items()
        for line in set(lines)
        if line
    )
    verdicts = []
    for doc_id, host, text in rows:
        threshold, words = (
            max(
                rules.max_line_documents,
                rules.max_line_percent * host_doc_counts[host] / 100,
            ),
            text.encode().split(),
        )
        removed_lines = [
            i
            for i, line in enumerate(lines_by_doc[host, text])
            if line_doc_counts[host, line] > threshold
        ]
        n_removed_words = sum(
            len(tokenize_words(lines_by_doc[host, text][i])) for i in removed_lines
        )
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        n_repeated_words = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        has_enough_words = len(
            words
        ) - n_removed_words >= rules.min_words and 100 * n_removed_words <= rules.max_removed_percent * len(
            words
        )
        verdicts.append(
            (
                doc_id,
                len(removed_lines),
                n_removed_words,
                has_enough_words
                and 100 * n_repeated_words <= rules.max_repeat_percent * len(words),
            )
        )
    return verdicts


def test_verdicts_match_python_reference(spark, small, table):
    columns = (
        pq.read_table(
            f"{small}/documents.parquet", columns=["doc_id", "source", "text"]
        )
        .to_pydict()
        .values()
    )
    verdicts = queries.quality_verdicts(spark, small).select(
        "doc_id", "n_removed_lines", "removed_words", "kept"
    )
    assert_rows_equal(
        verdicts, compute_reference_verdicts(list(zip(*columns)), QualityRules())
    )

    rng, rows = random.Random(8), []
    for doc_id in range(300):
        boilerplate = [
            f"{generate_body_text(rng.randrange(70), 20)} {doc_id}"
            for _ in range(rng.randrange(6))
        ]
        rows.append(
            (
                doc_id,
                rng.choice("aabc"),
                "\n".join(
                    [
                        *boilerplate,
                        generate_body_text(("own", doc_id), rng.randrange(90)),
                    ]
                ),
            )
        )
    verdicts = evaluate_quality(table("doc_id long, source string, text string", rows))
    assert verdicts.filter("depleted AND NOT base_failed").count() > 30
    expected = compute_reference_verdicts(rows, QualityRules())
    assert_rows_equal(
        verdicts.selectExpr("doc_id", "size(removed_lines)", "removed_words", "kept"),
        expected,
    )


def test_distinct_numeric_tables_are_not_treated_as_boilerplate(documents):
    rng = random.Random(6)
    numeric_lines = (
        " ".join(str(rng.randrange(10**4)) for _ in range(6)) for _ in range(125)
    )
    tables = [
        [label + next(numeric_lines) for label in ("", "Total ") * 12] for _ in range(5)
    ]
    docs = documents(
        "\n".join([generate_body_text(i), *rows]) for i, rows in enumerate(tables)
    )
    assert_results_equal(apply_quality_rules(docs), docs)


def test_metrics_match_reference_sql_for_edge_case_rows_and_repetitive_text(
    documents, odd_documents
):
    rng = random.Random(4)
    repetitive_docs = documents(
        "".join(rng.choices("aab#  \n", k=rng.randint(0, 80))) for _ in range(300)
    )
    for docs in (repetitive_docs, odd_documents, documents([])):
        expected = run_sql_on_documents(
            docs.select("doc_id", "text").toArrow(), QUALITY_MEASURES
        )
        assert_results_equal(
            evaluate_quality(docs).select(expected.column_names), expected
        )


def test_removes_per_host_boilerplate_and_drops_depleted_documents(hosts):
    verdicts = evaluate_quality(hosts).sort("doc_id").collect()
    assert [row.removed_lines for row in verdicts] == [[0, 3]] * 4 + [[0, 2], [0]] + [
        []
    ] * 10
    assert [row.doc_id for row in verdicts if row.depleted] == [4, 5]
    assert [row.doc_id for row in verdicts if not row.kept] == [4, 5]

    cleaned = apply_quality_rules(hosts)
    expected = [
        (
            page,
            generate_body_text(page) + "\n",
            "en",
            "shop",
            len(generate_body_text(page)) + 1,
        )
        for page in range(4)
    ]
    assert_rows_equal(cleaned.filter("source = 'shop'"), expected)
    assert_results_equal(
        cleaned.filter("source != 'shop'"), hosts.filter("source != 'shop'")
    )


@pytest.mark.parametrize(
    "rules", [QualityRules(max_line_documents=5), QualityRules(max_line_percent=90)]
)
def test_removes_line_only_above_both_thresholds(hosts, rules):
    assert evaluate_quality(hosts, rules=rules).filter(
        "doc_id = 0"
    ).first().removed_lines == [0]


def test_preserves_extra_columns_of_edge_case_rows(odd_documents, odd_rows, documents):
    expected = [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in odd_rows
        if len((row[1] or "").split()) == 80
    ]
    assert_rows_equal(apply_quality_rules(odd_documents), expected)
    assert apply_quality_rules(documents([])).collect() == []


def test_plan_has_no_python_udfs_or_cross_joins(hosts, monkeypatch):
    monkeypatch.setattr(quality_rules, "materialize", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_executed_plan(apply_quality_rules(hosts)),
    )
