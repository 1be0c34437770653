"""DataFrame helpers for applying per-document decisions while minimizing shuffles of document text."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from epipanel.runtime import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# Number of hash buckets for ids, which bounds the broadcast size in ``split_by_candidate_ids``.
ID_SLOTS = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and repairing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, plus a ``text_hash`` that distinguishes rows with null or duplicate ids."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def split_by_candidate_ids(
    docs: DataFrame, candidate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` may be in ``candidate_ids`` and the rest.

    A subsequent exact join then only has to shuffle the first part, which can include false positives. With far more
    candidate ids than hash buckets, it contains every row.
    """
    bucket = pmod(xxhash64(col("doc_id").cast("long")), lit(ID_SLOTS))
    buckets_df = broadcast(candidate_ids.select(bucket.alias("slot")).distinct())
    packed_df = docs.select(struct("*").alias("row"), bucket.alias("slot"))
    return packed_df.join(buckets_df, "slot", "left_semi").select(
        "row.*"
    ), packed_df.join(buckets_df, "slot", "left_anti").select("row.*")


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``decisions`` on ``doc_id`` and ``text_hash``, nesting the doc columns in a ``row`` struct."""
    same_id = col("row.doc_id").cast("long").eqNullSafe(col("doc_id"))
    same_text = xxhash64(sanitize_text("row.text")) == col("text_hash")
    return docs.select(struct("*").alias("row")).join(
        decisions, same_id & same_text, how
    )


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its ``text`` and recomputing ``n_chars`` if that column exists."""
    docs = packed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def deterministic_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of their values, so the result is independent of partitioning."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 1) / 2.0**63
    # Pre-filter so that only about twice the limit reaches the final sort, regardless of the number of tasks.
    return (
        df.filter(uniform_hash <= 2 * limit / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. The optimizer may otherwise inline it into every loop using it."""
    return transform(array(value), lambda bound: func(bound))[0]


@contextmanager
def working_tables(
    spark: SparkSession, label: str, **options: str
) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as temporary Parquet on shared storage and reads it back.

    These tables survive executor loss and give Spark accurate sizes for join planning. They are deleted on exit, so
    any result derived from them must be materialized inside the block. ``options`` are passed to the writer.
    """
    table_ids = count()
    with temporary_folder(spark, label) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            df.write.option("parquet.block.size", 16 << 20).options(**options).parquet(
                path
            )
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
