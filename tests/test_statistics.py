"""Test the statistical operators against hand-computed values and brute-force NumPy results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from epipanel.operators import clustering
from epipanel.operators.baseline import with_excess
from epipanel.operators.metrics import fit_summary, regression_metrics
from epipanel.operators.moments import correlation_matrix, compute_group_moments
from epipanel.operators.screening import linear_dependencies, near_zero_variance
from epipanel.operators.waves import with_waves
from tests.helpers import assert_rows_equal, to_sorted_tuples

EPOCH = date(1970, 1, 1)


def test_excess_uses_weekly_mean_and_falls_back_to_area_mean(table):
    df = table(
        "area string, early boolean, week int, deaths double",
        [
            (None, True, 4, 100.0),
            (None, True, 6, 105.0),
            (None, True, 20, None),
            (None, False, 4, 130.0),
        ]
        + [
            (None, False, 20, 105.0),
            (None, False, 21, 106.0),
            ("late starter", False, 4, 9.0),
        ],
    )
    excess_df = with_excess(df, ["area"], "week", "deaths", col("early")).filter(
        "NOT early"
    )
    assert_rows_equal(
        excess_df.select("expected", "excess"),
        [(100.0, 30.0), (102.5, 2.0), (102.5, 4.0), (None, None)],
    )


def test_waves_split_at_troughs_and_ignore_minor_fluctuations(table):
    heights = [0.0, 5.0, 10.0, 9.8, 9.9, 2.0, 1.0, 6.0, 6.0, 3.0, 4.0]
    rows = [(None, step, height) for step, height in enumerate(heights)] + [
        ("flat", 0, 0.0),
        ("flat", 1, 0.0),
    ]
    waves_df = with_waves(
        table("region string, step int, height double", rows),
        ["region"],
        "step",
        "height",
    )
    assert [row.wave for row in waves_df.sort("step").collect()] == [
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
    ]


def test_covariance_is_numerically_stable_with_large_offset(table):
    values = np.random.default_rng(4).normal(size=(500, 2)) + [1e9, 0]
    df = table(
        "name string, x double, y double",
        [("near", 1.0, 2.0), *((None, *pair) for pair in values.tolist())],
    )
    moments = compute_group_moments(df, ["name"], ["x", "y"])[(None,)]
    np.testing.assert_allclose(moments.covariance, np.cov(values.T, ddof=0), rtol=1e-9)


def test_correlations_drop_incomplete_rows_and_are_null_for_constant_columns(table):
    df = table(
        "x double, y double, c double",
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1), (9.0, 9.0, None)],
    )
    correlations = {
        (x, y): value
        for x, y, n, value in to_sorted_tuples(correlation_matrix(df, ["x", "y", "c"]))
        if n == 3
    }
    assert correlations["x", "x"] == 1 and correlations["x", "y"] == correlations[
        "y", "x"
    ] == pytest.approx(-1)
    assert {value for pair, value in correlations.items() if "c" in pair} == {None}


def test_near_zero_variance_at_threshold_boundaries(table):
    rows = [
        (0.0, float(i >= 96), float(i >= 95), float(max(i - 79, 0)), i % 2 + i * 1e-13)
        for i in range(100)
    ]
    features = ["flat", "rare", "borderline", "varied", "noisy"]
    flags_df = near_zero_variance(
        table(", ".join(f"{name} double" for name in features), rows), [], features
    )
    assert_rows_equal(
        flags_df.drop("n"),
        [
            ("flat", 1, None, True),
            ("rare", 2, 24.0, True),
            ("borderline", 2, 19.0, False),
        ]
        + [("varied", 21, 80.0, False), ("noisy", 2, 1.0, False)],
    )


def test_linear_dependencies_flags_scaled_sums_but_not_constant_offsets(table):
    features = ["zero", "a", "b", "total", "shifted"]
    rows = [
        (0.0, a * 1e9, b * 1e-6, a + b, a + 1)
        for a, b in [(1.0, 1.0), (2.0, 0.0), (3.0, 1.0), (4.0, 0.0)]
    ]
    report_df = linear_dependencies(
        table(", ".join(f"{name} double" for name in features), rows), [], features
    )
    assert_rows_equal(
        report_df.filter("dependent").select("feature", "residual_share"),
        [("zero", 0.0), ("total", 0.0)],
    )


def test_regression_metrics_match_hand_computed_values(table):
    groups = {
        "high": [(1, 2), (2, 3), (3, 4), (4, 5)],
        "zeros": [(0, 0), (0, 1), (2, 1), (4, 5)],
        "flat": [(0, 0)] * 2,
    }
    df = table(
        "name string, actual double, predicted double",
        [(g, *pair) for g in groups for pair in groups[g]],
    )
    assert_rows_equal(
        regression_metrics(df, ["name"]),
        [
            ("high", 4, 1.0, 1.0, 625 / 12, 625 / 12, 0.2),
            ("zeros", 4, math.sqrt(0.75), 0.75, math.inf, 37.5, 8 / 11),
            ("flat", 2, 0.0, 0.0, None, None, None),
        ],
    )
    assert_rows_equal(
        fit_summary(df, ["name"]),
        [("high", 4, 1.0, 1.0), ("zeros", 4, 0.82, 0.87), ("flat", 2, None, 0.0)],
    )


class TestClusters:
    SCHEMA = "name string, position array<double>"

    def test_cluster_count_does_not_exceed_distinct_points(self, table):
        df = table(
            self.SCHEMA, [("b", [0.0, 1.0]), ("c", [5.0, 5.0]), ("Z", [5.0, 5.0])]
        )
        expected_duplicates = [("Z", 1, 2, 0.0), ("c", 1, 2, 0.0)]
        assert_rows_equal(
            clustering.kmeans_clusters(df, "name", 5, 1),
            [*expected_duplicates, ("b", 2, 1, 0.0)],
        )
        assert_rows_equal(
            clustering.kmeans_clusters(df.filter("name != 'b'"), "name", 5, 1),
            expected_duplicates,
        )
        assert_rows_equal(clustering.kmeans_clusters(df.limit(0), "name", 5, 1), [])

    def test_empty_cluster_centroid_is_replaced(self, table):
        df = table(
            self.SCHEMA, [("a", [0.0]), ("b", [1.0]), ("c", [10.0]), ("d", [30.0])]
        )
        centroids, _ = clustering.refine_centres(
            df, "name", np.array([[0.0], [12.0], [1000.0]]), 3
        )
        assert sorted(centroids.ravel()) == [0.5, 10, 30]
