"""Quality filtering with built-in SQL functions: remove per-host boilerplate and reject documents with too little left.

Menus, banners and footers are distinguished from content by their document frequency within a host. The texts are
scanned once to build a compact profile of counts and line hashes; all aggregations and joins run on that profile.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from epipanel.llm.corpus import bind_once, sanitize_text, unpack_with_text
from epipanel.llm.words import WORD_PATTERN
from epipanel.runtime import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_BITS = 31
# Number of salt buckets. Each frequent line is replicated to every bucket to spread the skewed join across tasks.
SALTS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated word trigrams. A line is boilerplate if it occurs in more than ``max_line_documents`` of a
    host's documents and also in more than ``max_line_percent`` of them. A document is flagged ``depleted`` if removing
    its boilerplate drops more than ``max_removed_percent`` of its words or leaves fewer than ``min_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_line_percent: float = 0.5
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each row of ``docs``.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line; ``n_repeat_words``: see ``QualityRules``;
    * ``removed_lines`` (zero-based) and ``removed_words``: the boilerplate line numbers and word count;
    * ``base_failed``, ``depleted``, and ``kept`` if neither is true.

    Boilerplate matching ignores case and whitespace differences. Numbers are normalised too, but only in lines with
    more letters than digits, so that rows of numeric data stay distinct. Identical texts count as one document and are
    left for deduplication, and duplicate rows each get the same result. Rows with a null host are grouped as one host.
    A null ``doc_id`` does not affect the result. Null or empty text has no words and fails; long text is not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    profiles = materialize(_profile_documents(docs, host))
    key_columns = ["doc_id", "host_text_hash"]
    lines = profiles.select(*key_columns, "host", inline("lines"))
    salt = pmod(xxhash64(*key_columns), lit(SALTS)).cast("int")
    frequent_lines = _find_frequent_lines(profiles, lines, rules).withColumn(
        "salt", explode(lit(list(range(SALTS))))
    )
    boilerplate = (
        lines.withColumn("salt", salt)
        .join(frequent_lines, ["host", "line_hash", "salt"])
        .groupBy(col("doc_id").alias("of_id"), col("host_text_hash").alias("of_hash"))
        .agg(
            sort_array(collect_set(struct("line_number", "line_words"))).alias(
                "removed"
            )
        )
    )

    join_condition = col("doc_id").eqNullSafe(col("of_id")) & (
        col("host_text_hash") == col("of_hash")
    )
    n_words = col("n_words")
    n_removed = col("removed_words")
    boilerplate_word_count = aggregate(
        "removed.line_words", lit(0).cast("long"), lambda acc, x: acc + x
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    insufficient_content = (100 * n_removed > rules.max_removed_percent * n_words) | (
        n_words - n_removed < rules.min_words
    )
    return (
        profiles.drop("host", "lines")
        .join(boilerplate, join_condition, "left")
        .withColumn(
            "removed_lines", coalesce("removed.line_number", array().cast("array<int>"))
        )
        .withColumn("removed_words", coalesce(boilerplate_word_count, lit(0)))
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn("depleted", (n_removed > 0) & insufficient_content)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
        .drop("of_id", "of_hash", "removed")
    )


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with boilerplate lines removed and ``n_chars`` recomputed.

    Duplicate rows are kept or dropped together, and all other columns are unchanged.
    """
    passing_results = (
        evaluate_quality(docs, host, rules)
        .filter("kept")
        .select("doc_id", "host_text_hash", "removed_lines")
    )
    hashed_docs = docs.select(
        struct("*").alias("row"), _host_text_hash(host).alias("row_hash")
    )
    same_id = col("row.doc_id").cast("long").eqNullSafe(col("doc_id"))
    passing_docs = hashed_docs.join(
        passing_results.distinct(), same_id & (col("row_hash") == col("host_text_hash"))
    )

    def remove_boilerplate(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), col("removed_lines")
        )
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return unpack_with_text(
        passing_docs,
        bind_once(split(sanitize_text("row.text"), "\n"), remove_boilerplate),
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    doc_count = count_distinct("host_text_hash")
    docs_per_line = lines.groupBy("host", "line_hash").agg(doc_count.alias("with_line"))
    docs_per_host = profiles.groupBy("host").agg(doc_count.alias("of_host"))
    return (
        docs_per_line.filter(col("with_line") > rules.max_line_documents)
        .withColumn("salt", pmod("line_hash", lit(SALTS)).cast("int"))
        .join(
            docs_per_host.withColumn("salt", explode(lit(list(range(SALTS))))),
            ["host", "salt"],
        )
        .filter(100 * col("with_line") > rules.max_line_percent * col("of_host"))
        .select("host", "line_hash")
    )


def _host_text_hash(host: str) -> Column:
    return xxhash64(xxhash64(host), sanitize_text())


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    """Compute each document's metrics, plus the line number, hash and word count of each non-blank line."""
    hashed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        _host_text_hash(host).alias("host_text_hash"),
        xxhash64(host).alias("host"),
        sanitize_text().alias("text"),
    )

    def tokenize_line(line: Column, line_number: Column) -> Column:
        words = regexp_extract_all(line, lit(WORD_PATTERN), 0)
        return struct(
            line_number.alias("number"), line.alias("text"), words.alias("words")
        )

    def profile_line(line: Column) -> Column:
        normalised = bind_once(
            lower(array_join(line["words"], " ")), _strip_incidental_numbers
        )
        return struct(
            line["number"].alias("line_number"),
            xxhash64(normalised).alias("line_hash"),
            size(line["words"]).alias("line_words"),
        )

    def build_profile(lines: Column, words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines["text"])),
            "n_repeat_words": _count_repeated_words(words),
        }
        metric_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return struct(*metric_columns, transform(lines, profile_line).alias("lines"))

    non_blank_lines = F.filter(
        transform(split("text", "\n"), tokenize_line),
        lambda line: size(line["words"]) > 0,
    )
    profile = bind_once(
        non_blank_lines,
        lambda lines: bind_once(
            flatten(lines["words"]), lambda words: build_profile(lines, words)
        ),
    )
    return hashed_docs.select(
        "doc_id", "host_text_hash", "host", inline(array(profile))
    )


def _strip_incidental_numbers(line: Column) -> Column:
    """Replace each number with 0 if the line has more letters than digits.

    In such lines, numbers are usually dates or page numbers. In other lines they are the content, so they are kept.
    """
    n_digits, n_letters = (
        length(regexp_replace(line, pattern, "")) for pattern in ("[^0-9]+", r"\P{L}+")
    )
    return when(
        line.rlike("[0-9]") & (n_letters > n_digits),
        regexp_replace(line, "[0-9]+", "0"),
    ).otherwise(line)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits, so sorting
    groups equal trigrams. The few candidates with a duplicate hash are then compared by text, so the count is exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    codes = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = _filter_duplicates_by_key(
        codes, lambda code: shiftright(code, _POSITION_BITS)
    )
    repeated_trigrams = _filter_duplicates_by_key(
        transform(candidates, decode_trigram), lambda trigram: trigram["window"]
    )
    covered_positions = flatten(
        transform(
            repeated_trigrams,
            lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the ``values`` whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return bind_once(sort_array(values), keep_adjacent_duplicates)
