"""Tests for the range join and URL rules against brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from epipanel.llm import queries
from epipanel.llm.prefix_join import join_prefixes
from epipanel.llm.queries_sql import URL_VERDICTS
from epipanel.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    UrlPolicy,
    drop_blocked_pages,
    evaluate_urls,
)
from tests.helpers import assert_rows_equal, assert_results_equal, settings
from tests.llm.texts import run_sql_on_documents, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
# (URL, expected host, expected path, expected matching rule from queries.URL_RULES)
URL_CASES = [
    ("https://WWW.Example.NET/en/a?b#c", "www.example.net", "/en/a", "example.net/en/"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("https://example.net?/en/", "example.net", "", None),
    ("https://example.network/", "example.network", "/", None),
    ("https://net.example.com/de", "net.example.com", "/de", None),
    ("://org/fr/", "org", "/fr/", "org/fr/"),
    (
        "x#://É.example.com/de/http://a.net/\n",
        "É.example.com",
        "/de/http://a.net/\n",
        "example.com/de/",
    ),
    ("http://a.net:80/", "a.net:80", "/", None),
    ("file:///net/", "", "/net/", None),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (
        f"http://{'a.' * 50_000}net/{'b' * 3_000_000}",
        f"{'a.' * 50_000}net",
        f"/{'b' * 3_000_000}",
        "net/",
    ),
]


def compute_reference_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == BLOCK),
        default=None,
    )
    return host, path, best and best[0] + best[1], best[2] if best else ALLOW, url


@pytest.mark.parametrize("ranges", [1, 23])
def test_nested_rule_verdicts_are_independent_of_partition_count(spark, table, ranges):
    rng = random.Random(22)

    def random_address(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(
                ["/", "/x", "/xy", "/😀", "/\0"], k=rng.randint(0, max_segments)
            )
        )

    rules = [(*random_address(3, 3), rng.choice([ALLOW, BLOCK])) for _ in range(150)]
    urls = ["http://" + "".join(random_address(4, 4)) for _ in range(3000)]
    with settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        result = evaluate_urls(
            table(PAGES_SCHEMA, enumerate(urls)), table(RULES_SCHEMA, rules)
        )
    assert_rows_equal(
        result,
        [(i, *compute_reference_verdict(url, rules)) for i, url in enumerate(urls)],
    )


def test_hot_key_is_spread_across_range_partitions(spark, table):
    keys = spark.range(8000).selectExpr(
        "id AS row", "if(id % 4 = 0, concat('a', id), 'abc') AS key"
    )
    joined = join_prefixes(
        keys,
        table("prefix string, value int", [("abc", 3), ("", 0), ("abcd", 4), ("a", 1)]),
    )
    rows = joined.select("matches", spark_partition_id().alias("task")).collect()
    assert Counter(tuple(row.matches) for row in rows) == {
        (0, 1): 2000,
        (0, 1, 3): 6000,
    }
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_edge_case_urls_and_rows_get_expected_verdicts(table):
    rows = [(i, case[0]) for i, case in enumerate(URL_CASES)]
    rows += [rows[1], (1, URL_CASES[0][0]), (None, URL_CASES[1][0])]
    pages = add_conflicting_columns(table(PAGES_SCHEMA, rows))
    rules = table(RULES_SCHEMA, queries.URL_RULES)
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES} | {
        None: ALLOW
    }
    expected_by_url = {url: (*parts, verdicts[parts[-1]]) for url, *parts in URL_CASES}
    assert_rows_equal(
        evaluate_urls(pages, rules),
        [(page_id, *expected_by_url[url], url) for page_id, url in rows],
    )
    allowed = [row for row in rows if expected_by_url[row[1]][-1] == ALLOW]
    assert_results_equal(
        drop_blocked_pages(pages, rules),
        add_conflicting_columns(table(PAGES_SCHEMA, allowed)),
    )
    sql_result = run_sql_on_documents(
        table(PAGES_SCHEMA, rows[: len(URL_CASES)]).toArrow(), URL_VERDICTS, "pages"
    )
    assert_rows_equal(
        sql_result,
        [(page_id, *expected_by_url[url]) for page_id, url in rows[: len(URL_CASES)]],
    )


def test_allowlist_on_bare_hosts_ignores_incomplete_rules(table):
    urls = [
        "ftp://me:p@ss@Good.Test.:21",
        "http://good.test@evil.test/",
        "http://other.test/",
        None,
    ]
    rules = table(
        RULES_SCHEMA,
        [
            ("GOOD.test", None, ALLOW),
            (None, "/", ALLOW),
            ("", "", ALLOW),
            ("other.test", "", None),
        ],
    )
    allowed = drop_blocked_pages(
        table(PAGES_SCHEMA, enumerate(urls)), rules, UrlPolicy(BLOCK, bare_hosts=True)
    )
    assert_rows_equal(allowed, [(0, urls[0])])


def test_accepts_empty_tables_and_rejects_unknown_verdict(table):
    pages = table(PAGES_SCHEMA, [(1, "http://a.net/")])
    rules = table(RULES_SCHEMA, queries.URL_RULES)
    assert evaluate_urls(pages.limit(0), rules).collect() == []
    assert_rows_equal(
        evaluate_urls(pages, rules.limit(0)).select("rule", "verdict"), [(None, ALLOW)]
    )
    with pytest.raises(Exception, match="allow or block, not deny"):
        evaluate_urls(pages, table(RULES_SCHEMA, [("net", "/", "deny")]))


def test_query_matches_reference_sql(spark, small):
    expected = run_sql_on_documents(
        queries.read_table(spark, small, "pages").toArrow(), URL_VERDICTS, "pages"
    )
    assert len(set(expected["rule"].to_pylist())) == 5
    assert_results_equal(queries.url_verdicts(spark, small), expected)
