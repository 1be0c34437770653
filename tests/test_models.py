"""Tests comparing the regressors with closed-form and brute-force solutions on small training sets."""

from dataclasses import replace
from functools import partial

import duckdb
import numpy as np
import pytest
from pyspark import SparkContext

from epipanel.models import forest, knn, trees
from epipanel.models.linear import estimates, fit_linear, with_group_regression
from epipanel.models.registry import MODELS, Release, load_models, save_models
from epipanel.models.robust import fit_huber
from epipanel.models.training import build_training_sets
from epipanel.operators import neighbours
from epipanel.operators.tree_growth import TreeParams, grow_subtree
from epipanel.queries.models_sql import FOREST_WALK
from tests.helpers import assert_rows_equal, assert_results_equal, get_executed_plan


@pytest.fixture
def training(table):
    """Return a factory that builds a training set from a target and named feature columns."""

    def make_training_set(y, **features):
        schema = ", ".join(
            ["trial int", "id int", *(f"{name} double" for name in (*features, "y"))]
        )
        rows = [
            (0, row_id, *map(float, values))
            for row_id, values in enumerate(zip(*features.values(), y, strict=True))
        ]
        return build_training_sets(
            table(schema, rows), "trial", ["id"], list(features), "y", seed=1
        )[0]

    return make_training_set


@pytest.fixture
def few_trees(monkeypatch):
    """Reduce the number of trees for tests that do not depend on ensemble size."""
    monkeypatch.setattr(trees, "TREES", 3)


def test_least_squares_drops_constant_and_collinear_features(training):
    a = np.array([1, 2, 3, 4])
    b = np.array([1, 0, 1, 0])
    train = training(
        1 + 2 * a - 3 * b, a=a, flat=[7] * 4, b=b, total=a + b, shifted=a + 1
    )
    assert list(train.verdicts.values()) == [
        "kept",
        "near_zero_variance",
        "kept",
        "dependent",
        "kept",
    ]
    assert fit_linear(train).terms == pytest.approx({"intercept": 1, "a": 2, "b": -3})


def test_standard_errors_and_vif_match_closed_form(training):
    rng = np.random.default_rng(11)
    a, noise, y = rng.normal(5, 2, (3, 60))
    x = np.column_stack([np.ones(60), a, 1000 * (a + noise)])
    expected_coefficients, [rss], *_ = np.linalg.lstsq(x, y)
    terms, coefficients, standard_errors, vif = zip(
        *estimates(training(y, a=x[:, 1], b=x[:, 2])), strict=True
    )
    assert terms == ("intercept", "a", "b")
    np.testing.assert_allclose(coefficients, expected_coefficients)
    np.testing.assert_allclose(
        standard_errors, np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / 57)
    )
    np.testing.assert_allclose(vif[1:], 1 / (1 - np.corrcoef(x[:, 1:].T)[0, 1] ** 2))
    assert estimates(training([4], x=[1])) == [("intercept", 4, None, None)]


def test_group_regression_requires_three_rows_and_two_independent_features(table):
    groups = {
        "fine": [(0, 0), (1, 0), (0, 1)],
        "short": [(0, 0), (1, 2)],
        "flat": [(0.1, 0), (0.1, 1), (0.1, 2)],
        "collinear": [(1, 2), (2, 4), (3, 6.0001)],
    }
    rows = [
        (name, True, x, z, 1 + 2 * x + 3 * z)
        for name in groups
        for x, z in groups[name]
    ]
    rows = table(
        "name string, early boolean, x double, z double, y double",
        [*rows, ("fine", False, 5, 5, 0)],
    )
    fitted_df = with_group_regression(rows, ["name"], "x", "z", "y", "early").where(
        "predicted IS NOT NULL"
    )
    assert_rows_equal(
        fitted_df.select("name", "intercept", "x_slope", "z_slope").distinct(),
        [("fine", 1.0, 2.0, 3.0)],
    )
    assert fitted_df.where("NOT early").first().predicted == pytest.approx(26)


@pytest.mark.parametrize("rows", [7, 400])
def test_huber_fit_matches_iteratively_reweighted_least_squares(training, rows):
    rng = np.random.default_rng(rows)
    x = np.column_stack(
        [np.ones(rows), rng.lognormal(size=rows) * 1e4, rng.normal(70, 1, rows)]
    )
    y = x @ [1, 2e-4, -0.5] + rng.standard_cauchy(rows)
    expected = np.linalg.lstsq(x, y)[0]
    threshold = 2 * np.median(np.abs(y - x @ expected))
    for _ in range(5000):
        sqrt_weights = np.sqrt(
            threshold / np.maximum(np.abs(y - x @ expected), threshold)
        )
        expected = np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]
    np.testing.assert_allclose(
        list(fit_huber(training(y, a=x[:, 1], b=x[:, 2])).terms.values()),
        expected,
        rtol=1e-7,
    )


def test_huber_fit_matches_least_squares_on_perfectly_linear_data(training):
    train = training([1, 3, 5, 7], a=[0, 1, 2, 3])
    assert fit_huber(train) == fit_linear(train)


def test_knn_includes_tied_and_duplicate_neighbours(training, table):
    model = knn.fit_knn(training([0, 10, 30, 50, 100], x=[0, 1, 3, 3, 10]), k=1)
    predictions_df = model.predict_with_support(
        table("x double", [(2.0,), (2.0,), (9.0,)])
    )
    assert_rows_equal(predictions_df, [(2.0, 30.0, 3), (2.0, 30.0, 3), (9.0, 100.0, 1)])


@pytest.mark.parametrize(
    "cell_points", [neighbours.CELL_POINTS, 40], ids=["broadcast", "cells"]
)
def test_cross_validation_matches_refitting_each_fold(
    training, monkeypatch, cell_points
):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    rng = np.random.default_rng(8)
    x = np.vstack([rng.lognormal(size=(101, 2)) * [1, 1000], np.ones((50, 2))])
    y = x[:, 0] + rng.normal(size=len(x))
    train = training(y, a=x[:, 0], b=x[:, 1])
    folds = knn.with_folds(train).sort("id").toPandas().fold.to_numpy()
    assert sorted(np.bincount(folds)) == [30, 30, 30, 30, 31]

    def compute_fold_rmse(is_holdout, k):
        scaled = x / x[~is_holdout].std(axis=0, ddof=1)
        distances = (
            ((scaled[is_holdout, None] - scaled[~is_holdout]) ** 2).sum(axis=2).round(9)
        )
        is_neighbour = distances <= np.sort(distances)[:, k - 1, None]
        return np.sqrt(
            np.mean(
                (
                    is_neighbour @ y[~is_holdout] / is_neighbour.sum(axis=1)
                    - y[is_holdout]
                )
                ** 2
            )
        )

    expected = {
        k: np.mean([compute_fold_rmse(folds == fold, k) for fold in range(5)])
        for k in knn.CANDIDATE_KS
    }
    assert knn.cross_validate(train) == pytest.approx(expected)


def test_knn_computes_votes_for_every_k_in_one_pass(table):
    neighbour_lists = [
        [(0.0, 2, 2.0), (1.0, 1, 4.0), (1.0, 1, 6.0), (2.0, 4, 4.0)],
        [],
        [(2.0, 1, 5.0), (3.0, 1, 7.0)],
    ]
    df = table(
        "id int, neighbours array<struct<level double, weight bigint, total double>>",
        enumerate(neighbour_lists),
    )
    votes = df.select("id", knn._votes([1, 3, 5])).orderBy("id").collect()
    assert [row[1] for row in votes] == [
        [(1.0, 2), (3.0, 4), (2.0, 8)],
        [(None, 0)] * 3,
        [(5.0, 1), (6.0, 2), (6.0, 2)],
    ]


def test_knn_tuning_prefers_larger_k_on_ties_and_uses_default_for_too_few_rows(
    training,
):
    assert knn.fit_tuned_knn(training([1, 2, 3, 4, 9], x=[0, 0, 0, 0, 1])).k == 17
    assert knn.fit_tuned_knn(training([1, 2, 3, 4], x=[1, 2, 3, 4])).k == knn.DEFAULT_K


@pytest.mark.usefixtures("few_trees")
@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("y", [[4], [3, 4, 5]], ids=["one row", "no usable feature"])
def test_models_handle_degenerate_training_sets(training, table, name, y):
    [row] = (
        MODELS[name](training(y, x=[1] * len(y)))
        .predict(table("x double", [(9.0,)]))
        .collect()
    )
    assert min(y) <= row.predicted <= max(y)


@pytest.mark.usefixtures("few_trees")
def test_loaded_models_reproduce_predictions_and_reject_missing_features(
    spark, training, tmp_path
):
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 80))
    train = training(a * b + a, a=a, b=b)
    fitted = {name: fit(train) for name, fit in MODELS.items()}
    with pytest.raises(FileNotFoundError):
        load_models(spark, str(tmp_path), "Weekly")
    for models in ({"superseded": fitted["LM"]}, fitted):
        save_models(
            spark, Release(models, "Weekly", "y", ("a", "b"), train.size), str(tmp_path)
        )
    loaded = load_models(spark, str(tmp_path), "Weekly").models
    assert list(loaded) == list(MODELS)
    for name, model in loaded.items():
        assert_results_equal(
            model.predict(train.rows), fitted[name].predict(train.rows), tolerance=1e-13
        )
        with pytest.raises(ValueError, match="lacks the column"):
            model.predict(train.rows.drop("b"))


def test_subtree_matches_exhaustive_best_split_search():
    rng = np.random.default_rng(11)
    x = rng.integers(0, 30, (300, 3)) / 7
    y = rng.normal(size=300)
    weights = rng.integers(1, 4, 300)
    expected = np.zeros(len(y))

    def compute_weighted_sse(indices):
        return (
            weights[indices]
            @ (y[indices] - np.average(y[indices], weights=weights[indices])) ** 2
        )

    def split_node(indices):
        expected[indices] = np.average(y[indices], weights=weights[indices])
        candidates = [
            (indices[column <= threshold], indices[column > threshold])
            for column in x[indices].T
            for threshold in np.unique(column)[:-1]
        ]
        if weights[indices].sum() > 5 and candidates:
            for child in min(
                candidates,
                key=lambda children: sum(map(compute_weighted_sse, children)),
            ):
                split_node(child)

    split_node(np.arange(len(y)))
    subtree = grow_subtree(
        x, y, weights, TreeParams(tries=3, smallest=5, deepest=np.inf), rng
    )
    np.testing.assert_allclose(subtree.mean[subtree.descend(x)[0]], expected)


@pytest.mark.parametrize(
    "task_rows", [forest.GROWING_ROWS, 1500], ids=["one layer", "several layers"]
)
def test_forest_grows_small_leaves_and_averages_tree_predictions(
    training, monkeypatch, task_rows
):
    monkeypatch.setattr(forest, "DESCENDING_ROWS", task_rows)
    rng = np.random.default_rng(12)
    a, b, c = rng.normal(size=(3, 20_000))
    x, y = np.column_stack([a, b, c]), a * b + c
    train, test = (
        training(y[split], a=a[split], b=b[split], c=c[split])
        for split in np.s_[:-500, -500:]
    )
    model = forest.fit_forest(train, trees=6, growing_rows=task_rows)
    [(num_leaves,)] = (
        model.subtrees.where("final").selectExpr("sum(size(mean) DIV 2 + 1)").collect()
    )
    assert (model.layers > 1) == (
        task_rows < train.size
    ) and 2 < 6 * train.size / num_leaves <= 5

    predictions = model.predict(test.rows).sort("a").toPandas()
    tree_values = (
        model.tree_values(test.rows.selectExpr("array(a, b, c) AS position"))
        .sort("position")
        .toPandas()
    )
    np.testing.assert_allclose(
        predictions.predicted,
        tree_values.predicted.to_numpy().reshape(500, 6).mean(axis=1),
    )

    bootstrap_samples = rng.integers(0, train.size, (6, train.size))
    local_trees = [
        grow_subtree(
            x[sample], y[sample], np.ones(train.size), TreeParams(1, 5, np.inf), rng
        )
        for sample in bootstrap_samples
    ]
    local_predictions = np.mean(
        [tree.mean[tree.descend(x[-500:])[0]] for tree in local_trees], axis=0
    )
    assert (predictions.predicted - predictions.y).std() < 1.25 * (
        local_predictions - y[-500:]
    ).std()

    shallow_model = forest.fit_forest(
        train, trees=1, max_depth=3, growing_rows=task_rows
    )
    assert (
        2**2
        < shallow_model.predict(train.rows).select("predicted").distinct().count()
        <= 2**3
    )


def test_forest_predictions_match_sql_traversal_of_saved_trees(training, tmp_path):
    a, b, c = np.random.default_rng(20).integers(0, 30, (3, 700))
    train, test = (
        training((a * b + c)[split], a=a[split], b=b[split], c=c[split])
        for split in np.s_[:500, 500:]
    )
    model = forest.fit_forest(train, trees=7)
    model.save(f"{tmp_path}/forest")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW subtrees AS FROM '{tmp_path}/forest/*.parquet'"
        )
        connection.register(
            "positions",
            test.rows.selectExpr("id", "array(a, b, c) AS position").toArrow(),
        )
        assert_results_equal(
            model.predict(test.rows).select("id", "predicted"),
            connection.sql(FOREST_WALK).to_arrow_table(),
        )


def test_node_is_split_even_when_every_split_has_zero_gain():
    x = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]]).repeat(10, axis=0)
    y = x.sum(axis=1) % 2
    subtree = grow_subtree(
        x, y, np.ones(len(y)), TreeParams(1, 5, np.inf), np.random.default_rng(15)
    )
    assert subtree.mean[subtree.descend(x)[0]].tolist() == y.tolist()


def test_rounding_error_does_not_split_constant_target():
    rng = np.random.default_rng(16)
    x = rng.normal(size=(99, 2))
    weights = rng.integers(1, 4, 99)
    assert (
        len(
            grow_subtree(
                x, np.full(99, 0.1), weights, TreeParams(1, 5, np.inf), rng
            ).mean
        )
        == 1
    )


@pytest.mark.parametrize(
    "task_rows", [forest.GROWING_ROWS, 400], ids=["one layer", "several layers"]
)
def test_forest_on_sparse_data_has_no_large_splittable_leaves(training, task_rows):
    rng = np.random.default_rng(17)
    a, b, c = rng.normal(size=(3, 6000)) * (
        rng.random((3, 6000)) < [[0.7], [0.3], [0.15]]
    )
    y = np.where(a > 1, a + b, rng.random(6000) < 0.002)
    train = training(y, a=a, b=b, c=c)
    model = forest.fit_forest(train, trees=4, growing_rows=task_rows)
    leaves = model.leaves(train).toPandas()
    assert model.features == ["a", "b", "c"] and (model.layers > 1) == (
        task_rows < train.size
    )
    assert (
        leaves.rows[leaves.divisible].max()
        <= forest.NODE_ROWS
        < 500
        < leaves.rows.max()
    )
    assert leaves.rows.sum() == pytest.approx(4 * train.size, rel=0.03)


def test_tree_predictions_match_with_and_without_broadcast(training, monkeypatch):
    a, b = np.random.default_rng(18).integers(0, 40, (2, 900))
    train, predictions = training(a * b, a=a, b=b), []
    monkeypatch.setattr(forest, "DESCENDING_ROWS", 200)
    for broadcast_limit in (forest.BROADCAST_NODES, 0):
        monkeypatch.setattr(forest, "BROADCAST_NODES", broadcast_limit)
        model = forest.fit_forest(train, trees=3, growing_rows=200)
        tree_values_df = model.tree_values(
            train.rows.selectExpr("array(a, b) AS position")
        )
        assert ("Exchange" in get_executed_plan(tree_values_df)) == (
            broadcast_limit == 0
        )
        predictions.append(
            tree_values_df.selectExpr("string(position)", "predicted").toArrow()
        )
    assert_results_equal(*predictions)


def test_out_of_bag_error_excludes_trees_trained_on_the_row(training):
    rng = np.random.default_rng(19)
    train, test = (
        training(rng.normal(size=size), a=rng.normal(size=size))
        for size in (3000, 1000)
    )
    model = forest.fit_forest(train, trees=12)
    curve = model.errors_by_size(train, test.rows).sort("trees").toPandas()
    train_errors, test_errors = (
        model.predict(split.rows).toPandas().eval("predicted - y")
        for split in (train, test)
    )
    np.testing.assert_allclose(
        curve.n_out_of_bag / 3000, 1 - (1 - np.exp(-1)) ** np.arange(1, 13), atol=0.03
    )
    assert curve.test_rmse.iloc[-1] == pytest.approx(np.sqrt(np.mean(test_errors**2)))
    # The target is noise with standard deviation 1, so a tree can only predict rows it was trained on.
    assert train_errors.std() < 0.8 and (curve.out_of_bag_rmse > 1).all()


@pytest.mark.usefixtures("few_trees")
@pytest.mark.parametrize(
    "fit",
    [partial(forest.fit_forest, trees=3, growing_rows=100), trees.fit_boosted],
    ids=["forest", "boosting"],
)
def test_distributed_fit_is_independent_of_parallelism(training, monkeypatch, fit):
    monkeypatch.setattr(trees, "MIN_PART_ROWS", 100)
    a, b = np.random.default_rng(13).integers(0, 50, (2, 400))
    train, predictions = training(a * b, a=a, b=b), []
    for cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        predictions.append(
            fit(replace(train, rows=train.rows.repartition(cores)))
            .predict(train.rows)
            .toArrow()
        )
    assert_results_equal(*predictions)
