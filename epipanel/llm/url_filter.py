"""Filter URLs against a table of rules that allow or block a host, its subdomains, and paths on them.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` of ``net.example.www.``. One range
join therefore finds the rule hosts that match a URL, and a second finds the longest matching path prefix within each
host. The rules are a DataFrame like the URLs, so neither the block list nor the rules for one host have a size limit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    when,
)

from epipanel.llm.corpus import ascii_lower, sanitize_text, working_tables
from epipanel.llm.prefix_join import join_prefixes
from epipanel.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::[0-9]*)?\z"


@dataclass(frozen=True)
class UrlPolicy:
    """URL matching options. ``unmatched`` is the default verdict; ``BLOCK`` turns the rules into an allow list.

    ``bare_hosts`` strips the user info, port and trailing dot from hosts, so they cannot be used to bypass a rule.
    """

    unmatched: str = ALLOW
    bare_hosts: bool = False

    def __post_init__(self):
        if self.unmatched not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.unmatched}")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the deciding ``rule``, its ``verdict``, and ``url`` for each page.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before any ``?`` or ``#``. A rule
    (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's path. A
    rule's name is its host plus its path, and the longest name takes precedence. Ties go to the longer host, and a rule
    listed with both verdicts blocks.

    A URL that is null or has no ``://`` gets an empty host and path, and matches no rule. URLs are never truncated.
    Duplicate rows are each evaluated, null ids stay null, and other columns are ignored. A rule without a host or a
    verdict is ignored, one without a path matches every path, and an unknown verdict raises an error. Either DataFrame
    may be empty.
    """
    return _apply_url_rules(
        pages.select(col("page_id").cast("long"), col("url").cast("string")),
        rules,
        policy,
    ).select("page_id", "host", "path", "rule", "verdict", "url")


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Return the pages whose ``url`` ``evaluate_urls`` allows, with all columns. Each distinct URL is evaluated once."""
    verdicts = _apply_url_rules(
        pages.select(sanitize_text("url").alias("url")).distinct(), rules, policy
    )
    blocked_urls = verdicts.filter(col("verdict") == BLOCK).select("url")
    keyed_pages = pages.select(
        struct("*").alias("row"), sanitize_text("url").alias("url")
    )
    return keyed_pages.join(blocked_urls, "url", "left_anti").select("row.*")


def _apply_url_rules(urls: DataFrame, rules: DataFrame, policy: UrlPolicy) -> DataFrame:
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_cols = {
        "host": _normalize_host(host, policy),
        "path": path,
        "row": monotonically_increasing_id(),
    }
    with working_tables(urls.sparkSession, "url-filter") as store:
        parsed_urls = store(urls.withColumns(parsed_cols))
        unique_rules = store(_deduplicate_rules(rules, policy))
        rule_hosts = store(
            unique_rules.select(
                _reverse_host_labels("host").alias("prefix"), col("host").alias("value")
            ).distinct()
        )
        host_matches = join_prefixes(
            parsed_urls.select(
                "row", "path", _reverse_host_labels("host").alias("key")
            ),
            rule_hosts,
        )

        # "?" is a safe delimiter for the join key because it never occurs in a host or path.
        join_key = concat("host", lit("?"), "path")
        rule_name = concat("host", "path")
        ranked_rule = struct(
            length(rule_name).alias("length"),
            length("host").alias("tie"),
            rule_name.alias("rule"),
            "verdict",
        )
        path_keys = host_matches.withColumn("host", explode("matches")).select(
            "row", join_key.alias("key")
        )
        path_matches = join_prefixes(
            store(path_keys),
            unique_rules.select(join_key.alias("prefix"), ranked_rule.alias("value")),
        )
        best_matches = path_matches.groupBy("row").agg(
            F.max(element_at("matches", -1)).alias("winner")
        )

        result_cols = {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(policy.unmatched)),
        }
        return materialize(
            parsed_urls.join(best_matches, "row", "left")
            .withColumns(result_cols)
            .drop("row", "winner")
        )


def _deduplicate_rules(rules: DataFrame, policy: UrlPolicy) -> DataFrame:
    normalized_rules = rules.select(
        _normalize_host(sanitize_text("host"), policy).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    error_message = concat(lit(f"a verdict is {ALLOW} or {BLOCK}, not "), "verdict")
    is_block = when(
        col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK
    ).otherwise(raise_error(error_message))
    valid_rules = normalized_rules.filter("host != '' AND verdict IS NOT NULL")
    return valid_rules.groupBy("host", "path").agg(
        when(bool_or(is_block), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _normalize_host(host: Column, policy: UrlPolicy) -> Column:
    return ascii_lower(
        regexp_replace(host, _HOST_STRIP_PATTERN, "") if policy.bare_hosts else host
    )


def _reverse_host_labels(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))
