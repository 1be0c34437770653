"""Tests for random forest shuffle volume and for consistent results across routing strategies."""

import re
from datetime import date

import numpy as np
import pytest

from epipanel.models import forest, trees
from epipanel.models.training import build_training_sets
from epipanel.operators import tree_growth, tree_routing
from epipanel.operators.tree_pieces import xxhash64_columns
from epipanel.queries import models
from epipanel.sources.feeds import MEASURE_NAMES
from tests.awkward_tables import write_tables
from tests.helpers import assert_results_equal


@pytest.fixture(scope="module")
def training(table):
    a, b = np.random.default_rng(21).normal(size=(2, 900))
    df = table(
        "trial int, id int, a double, b double, y double",
        zip([0] * 900, range(900), a, b, a * b),
    )
    return build_training_sets(df, "trial", ["id"], ["a", "b"], "y", seed=1)[0]


@pytest.fixture(scope="module")
def weeks(tmp_path_factory) -> str:
    """Write a panel with one week per area in each of two years and return its directory."""
    rng = np.random.default_rng(22)
    rows = [
        {
            "week_end": day,
            "state_full": f"Area {area}",
            "state": f"A{area}",
            "region": "1",
            "population": 1e5,
        }
        | {name: float(rng.integers(1, 99)) for name in MEASURE_NAMES}
        for area in range(20)
        for day in (date(2021, 6, 5), date(2022, 6, 4))
    ]
    return write_tables(tmp_path_factory.mktemp("weeks"), area_weeks=rows)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the executed plan of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    return plans


def assert_no_join_on_exploded_rows(plans: list[str]) -> None:
    assert any("grow_one" in plan for plan in plans)
    assert not [
        plan
        for plan in plans
        if "Join" in plan and re.search(r"Generate explode.*\[tree#", plan)
    ]


def test_forest_does_not_join_rows_exploded_per_tree(training, stored_plans):
    forest.fit_forest(training).predict(training.rows)
    assert_no_join_on_exploded_rows(stored_plans)


def test_node_id_hash_matches_spark_xxhash64(spark):
    df = spark.range(-50, 50).selectExpr(
        "xxhash64(id) AS node", "id", "xxhash64(xxhash64(id), id, 7L) AS leaf"
    )
    hashes = df.toPandas()
    assert (
        xxhash64_columns(hashes.node.to_numpy(), hashes.id.to_numpy(), 7).tolist()
        == hashes.leaf.tolist()
    )


def test_sharded_forest_matches_broadcast_forest(training, table, monkeypatch):
    edge_cases_df = table(
        "a double, b double",
        [(float("nan"), 0.0), (1e300, float("-inf")), *[(0.0, 0.0)] * 500],
    )
    df = training.rows.select("a", "b").union(edge_cases_df)
    results = []
    model = forest.fit_forest(training, trees=2, growing_rows=300)
    monkeypatch.setattr(forest, "DESCENDING_ROWS", 250)
    monkeypatch.setattr(tree_routing, "TASK_BYTES", 1)
    for broadcast_limit in (forest.BROADCAST_NODES, 0):
        monkeypatch.setattr(forest, "BROADCAST_NODES", broadcast_limit)
        tree_values_df = model.tree_values(df.selectExpr("array(a, b) AS position"))
        predictions_df = model.predict(df).selectExpr(
            "array(a, b) AS position", "predicted"
        )
        results.append(
            tree_values_df.union(predictions_df)
            .selectExpr("string(position)", "predicted")
            .toArrow()
        )
    assert model.layers > 1 and len(results[0]) == 3 * 1402
    assert_results_equal(*results, tolerance=1e-13)


def test_large_forest_shuffles_rows_once_for_all_trees(training, monkeypatch):
    model = forest.fit_forest(training, trees=20)
    dataframe_cls = type(training.rows)
    shuffled_counts = []
    repartition = dataframe_cls.repartitionById
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionById",
        lambda df, *args: shuffled_counts.append(df.count()) or repartition(df, *args),
    )
    monkeypatch.setattr(forest, "BROADCAST_NODES", 0)
    monkeypatch.setattr(tree_routing, "cores", lambda _: 4)
    model.predict(training.rows)
    assert shuffled_counts == [training.size + 4 * 20]


def test_precomputed_ranks_preserve_value_order_and_equality():
    rng = np.random.default_rng(23)
    values = rng.choice([-0.0, 0.0, 0.1, 7.0], (3, 120))
    node_ids = rng.permutation(120) % 50
    ranks, value_codes = tree_growth._rank_values(values)
    for feature, rank in zip(values, ranks, strict=True):
        assert (
            np.argsort(node_ids * 120 + rank).tolist()
            == np.lexsort((feature, node_ids)).tolist()
        )
    expected = [
        [len(set(feature[node_ids == node_id])) > 1 for feature in values]
        for node_id in range(50)
    ]
    assert (
        tree_growth._non_constant_mask(value_codes, node_ids, 50, 3).tolist()
        == expected
    )
