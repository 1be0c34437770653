"""Tests that a salted join returns the same rows as a regular join."""

import pytest
from pyspark.sql import functions as F

from epipanel.llm import salting
from epipanel.llm.salting import salted_join
from tests.helpers import assert_results_equal


@pytest.mark.parametrize("max_hot_keys", [salting.MAX_HOT_KEYS, 1])
def test_salted_join_splits_hot_key_without_changing_results(
    spark, table, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, nullif(1 + id % 16, 7)) AS key"
    )
    lookup_df = table(
        "key long, value string",
        [(0, "hot"), (0, "again"), (1, "warm"), (2, None), (None, "x"), (99, "y")],
    )
    joined_df = salted_join(
        skewed_df, lookup_df, "key", skewed_df.groupBy("key").count(), rows_per_salt=100
    )
    assert_results_equal(joined_df.drop("salt"), skewed_df.join(lookup_df, "key"))
    assert (
        joined_df.groupBy("key", "value", "salt")
        .count()
        .select(F.max("count"))
        .first()[0]
        < 150
    )
