"""Salted join that mitigates data skew by spreading the rows of hot keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Cap the number of salted keys to bound the broadcast size. Any other key has under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 1_000


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, counts: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Inner join ``rows``, which may be skewed on ``key``, with ``lookup``, which has few rows per key.

    ``counts`` gives the row ``count`` per key. Rows with a hot key are hashed by ``doc_id`` into groups of about
    ``rows_per_salt``, identified by the ``salt`` column, and the lookup rows are replicated for each salt. This also
    spreads expensive work after the join, even when the rows are too small to trigger AQE skew handling.
    """
    hot_keys = (
        counts.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    required_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS))
    salts_by_key = broadcast(hot_keys.select(key, required_salts.alias("salts")))
    num_salts = coalesce("salts", lit(1))
    salted_rows = rows.join(salts_by_key, key, "left").withColumn(
        "salt", pmod(xxhash64("doc_id"), num_salts)
    )
    replicated_lookup = lookup.join(salts_by_key, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: the planner underestimates generated rows and must not broadcast either side.
    return (
        salted_rows.drop("salts")
        .hint("merge")
        .join(replicated_lookup.drop("salts"), [key, "salt"])
    )
