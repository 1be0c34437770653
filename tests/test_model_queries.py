"""Tests for queries with no single exact result, using invariants, holdout accuracy and error tolerances."""

import math
from datetime import date, timedelta

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from epipanel.models import trees
from epipanel.models.knn import CANDIDATE_KS
from epipanel.models.registry import DETERMINISTIC_MODELS
from epipanel.operators import neighbours
from epipanel.plans.diagnostics import permutation_importance
from epipanel.plans.experiments import Experiment
from epipanel.plans.panel import read_area_weeks
from epipanel.queries import (
    descriptive,
    descriptive_sql,
    evaluation_sql,
    features,
    features_sql,
    models,
    models_sql,
    quality,
    quality_sql,
)
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_rows_equal,
    assert_results_equal,
    run_sql,
    run_sql_to_pandas,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["small", "awkward"], indirect=True
)


@pytest.fixture
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def targets(small):
    splits = run_sql_to_pandas(small, features_sql.TEMPORAL_SPLIT)
    return {
        key: group.deaths100k for key, group in splits.groupby(["frequency", "split"])
    }


def rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def compute_baseline_rmse(targets, frequency) -> float:
    return rms(targets[frequency, "test"] - targets[frequency, "train"].mean())


@PARAMETRIZE_DATASETS
def test_panel_forest_has_no_large_splittable_leaves(spark, tables):
    tree_stats = models.forest_shape(spark, tables).toPandas()
    train = run_sql_to_pandas(tables, features_sql.TEMPORAL_SPLIT).query(
        "split == 'train'"
    )
    assert tree_stats.largest_divisible_leaf.max() == 5
    for frequency, group in train.groupby("frequency"):
        group_stats = tree_stats[tree_stats.frequency == frequency]
        assert sorted(group_stats.tree) == list(
            range(1, 51)
        ) and group_stats.rows.mean() == pytest.approx(len(group), rel=0.05)


def test_forest_curve_improves_with_more_trees_and_ends_at_prediction_rmse(
    spark, small
):
    curves = (
        models.forest_curve(spark, small)
        .toPandas()
        .set_index(["frequency", "trees"])
        .sort_index()
    )
    for frequency, group in (
        models.random_forest(spark, small).toPandas().groupby("frequency")
    ):
        curve = curves.loc[frequency]
        assert (
            list(curve.index) == list(range(1, 51))
            and curve.n_out_of_bag.is_monotonic_increasing
        )
        assert curve.test_rmse[50] == pytest.approx(rms(group.predicted - group.actual))
        assert (
            curve.test_rmse[50] < curve.test_rmse[1]
            and curve.out_of_bag_rmse[50] < curve.out_of_bag_rmse[1]
        )


def compute_paired_error_differences(predictions: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("predictions", predictions)
        return connection.sql(evaluation_sql.PAIRED_ERROR_GAPS).to_arrow_table()


def test_candidate_k_test_rmse_matches_reference_sql(spark, awkward):
    test_rmse = (
        models.knn_cross_validation(spark, awkward)
        .toPandas()
        .set_index(["frequency", "k"])
        .test_rmse
    )
    for k in CANDIDATE_KS[::3]:
        for frequency, group in run_sql_to_pandas(
            awkward, models_sql.knn_regression(k)
        ).groupby("frequency"):
            assert test_rmse[frequency, k] == pytest.approx(
                rms(group.predicted - group.actual)
            )


def test_cross_validation_rmse_approximates_leave_one_out(spark, small):
    cv_rmse = (
        models.knn_cross_validation(spark, small)
        .toPandas()
        .set_index(["frequency", "k"])
        .cv_rmse
    )
    train = run_sql_to_pandas(small, features_sql.STANDARDIZE_FEATURES).query(
        "split == 'train'"
    )
    for frequency, group in train.groupby("frequency"):
        y, columns = (
            group.deaths100k.to_numpy(),
            group[list(features_sql.FEATURES)].dropna(axis=1).to_numpy().T,
        )
        distances = sum((x[:, None] - x) ** 2 for x in columns).round(9) + np.diag(
            [np.inf] * len(y)
        )
        sorted_distances = np.sort(distances)
        for k in CANDIDATE_KS:
            is_neighbour = distances <= sorted_distances[:, k - 1, None]
            assert cv_rmse[frequency, k] == pytest.approx(
                rms(is_neighbour @ y / is_neighbour.sum(axis=1) - y), rel=0.15
            )


def test_linear_coefficients_match_least_squares(spark, small):
    train = (
        run_sql_to_pandas(small, features_sql.TEMPORAL_SPLIT)
        .query("split == 'train'")
        .assign(intercept=1.0)
    )
    terms = models.linear_coefficients(spark, small).toPandas()
    for frequency, group in train.groupby("frequency"):
        fit = terms[terms.frequency == frequency]
        np.testing.assert_allclose(
            fit.coefficient,
            np.linalg.lstsq(group[fit.term], group.deaths100k)[0],
            rtol=1e-7,
        )
        assert len(fit) > 3 and (fit.standard_error > 0).all()


def test_fit_is_independent_of_test_rows_and_row_order(spark, tiny, monkeypatch):
    monkeypatch.setattr(trees, "TREES", 3)
    panel_df = read_area_weeks(spark, tiny)
    is_later_month = "epi_year = 2022 AND month > 1"
    perturbed_df = panel_df.withColumns(
        {
            name: expr(f"if({is_later_month}, 1e6, {name})")
            for name in ("cases", "covid_deaths")
        }
    )
    baseline, perturbed = (
        Experiment.by_frequency(df, ["Monthly"])
        for df in (panel_df, perturbed_df.repartition(5, "state"))
    )
    assert_results_equal(
        baseline.all_predictions().where("period = 1"),
        perturbed.all_predictions().where("period = 1"),
    )


def test_permutation_importance_identifies_the_predictive_feature(spark, awkward):
    panel_df = read_area_weeks(spark, awkward).withColumn(
        "covid_deaths", col("new_hosp") / 5
    )
    scores = permutation_importance(
        Experiment.by_frequency(panel_df, ["Weekly"]), DETERMINISTIC_MODELS
    ).toPandas()
    importance = scores.pivot(index="feature", columns="model", values="importance")
    assert importance.idxmax().to_dict() == {"KNN5": "hosp100k", "LM": "hosp100k"}
    np.testing.assert_allclose(importance.LM.drop("hosp100k"), 0, atol=1e-9)


def test_boosting_reduces_training_rmse_every_round(spark, small, targets):
    curves = models.boosting_curve(spark, small).sort("round").toPandas()
    assert len(curves) == 100
    for frequency, curve in curves.groupby("frequency"):
        assert (
            list(curve["round"]) == list(range(1, 51))
            and (np.diff(curve.train_rmse) < 0).all()
        )
        assert list(curve.index[curve.best]) == [curve.test_rmse.idxmin()]
        assert curve.test_rmse.iloc[-1] < 0.8 * compute_baseline_rmse(
            targets, frequency
        )


def test_backtest_trains_on_all_earlier_years(spark, tiny, monkeypatch):
    monkeypatch.setattr(trees, "TREES", 3)
    scores = models.yearly_backtest(spark, tiny).toPandas()
    monthly = run_sql_to_pandas(tiny, features_sql.RESAMPLE_MONTHLY).dropna()
    assert len(scores) == 12
    for row in scores.itertuples():
        train = monthly[monthly.epi_year < row.test_year]
        test = monthly[monthly.epi_year == row.test_year]
        assert (row.n_train, row.n_test) == (
            len(train),
            len(test),
        ) and row.mae <= row.rmse
        assert row.baseline_rmse == pytest.approx(
            rms(test.deaths100k - train.deaths100k.mean())
        )
        assert row.r2 == pytest.approx(1 - row.rmse**2 / test.deaths100k.var(ddof=0))
        if row.model == "LM":
            expected = run_sql_to_pandas(
                tiny, models_sql.linear_backtest(row.test_year)
            )
            assert row.rmse == pytest.approx(rms(expected.predicted - expected.actual))


def test_saved_models_score_every_month_of_a_later_year(spark, awkward, monkeypatch):
    monkeypatch.setattr(trees, "TREES", 3)
    scored = (
        models.saved_model_scoring(spark, awkward).sort("state", "month").toPandas()
    )
    monthly = run_sql_to_pandas(
        awkward, f"{features_sql.RESAMPLE_MONTHLY} ORDER BY state, month"
    )
    monthly = monthly.dropna(subset=["state", *features_sql.FEATURES]).assign(unit=1.0)
    train = monthly[monthly.epi_year == 2021].dropna()
    unseen = monthly[monthly.epi_year == 2023]
    assert scored.model.value_counts().to_dict() == dict.fromkeys(
        ["LM", "KNN", "RF", "GBT"], len(unseen)
    )
    input_cols = ["unit", *features_sql.FEATURES]
    expected = (
        unseen[input_cols] @ np.linalg.lstsq(train[input_cols], train.deaths100k)[0]
    )
    np.testing.assert_allclose(
        scored[scored.model == "LM"].predicted, expected, atol=1e-8
    )


@PARAMETRIZE_DATASETS
def test_huber_loss_gradient_is_zero_at_robust_coefficients(spark, tables):
    train = (
        run_sql_to_pandas(tables, features_sql.TEMPORAL_SPLIT)
        .query("split == 'train'")
        .assign(intercept=1.0)
    )
    fits = models.robust_linear_fit(spark, tables).toPandas()
    for frequency, group in train.groupby("frequency"):
        fit = fits[fits.frequency == frequency]
        x = group[fit.term].to_numpy()
        y = group.deaths100k.to_numpy()
        np.testing.assert_allclose(
            fit.least_squares, np.linalg.lstsq(x, y)[0], rtol=1e-7
        )
        threshold = 2 * np.median(np.abs(y - x @ fit.least_squares))
        gradient = np.clip(y - x @ fit.coefficient, -threshold, threshold) @ x
        np.testing.assert_allclose(gradient / np.abs(x).sum(axis=0), 0, atol=1e-10)


@PARAMETRIZE_DATASETS
def test_approximate_knn_recall_is_at_least_95_percent(spark, tables, monkeypatch):
    monkeypatch.setattr(neighbours, "APPROXIMATE_CELL_POINTS", 200)
    matches = models.approx_knn_regression(spark, tables).sort("position").toPandas()
    scaled = run_sql_to_pandas(tables, features_sql.STANDARDIZE_FEATURES).query(
        "frequency == 'Weekly'"
    )
    train, test = (
        scaled[scaled.split == split].set_index(["state", "period"])
        for split in ("train", "test")
    )
    feature_cols = list(train[list(features_sql.FEATURES)].dropna(axis=1))
    hits = []
    points = train[feature_cols].to_numpy()
    queries = dict(zip(test.index, test[feature_cols].to_numpy(), strict=True))
    matches["at"] = train.index.get_indexer(
        pd.MultiIndex.from_frame(matches[["neighbour_state", "neighbour_week"]])
    )
    assert len(matches) == 5 * len(test)
    for key, group in matches.groupby(["state", "epi_week"]):
        distances = np.linalg.norm(points - queries[key], axis=1)
        indices = group["at"].to_numpy()
        assert len(set(indices)) == 5 and (np.diff(group.distance) > -1e-9).all()
        np.testing.assert_allclose(group.distance, distances[indices], atol=1e-9)
        np.testing.assert_allclose(
            group.predicted, train.deaths100k.iloc[indices].mean()
        )
        hits.extend(distances[indices] <= np.sort(distances)[4] + 1e-9)
    assert np.mean(hits) >= 0.95


@PARAMETRIZE_DATASETS
def test_wave_clusters_converge_and_are_numbered_by_first_area(spark, tables):
    monthly = (
        run_sql_to_pandas(tables, features_sql.RESAMPLE_MONTHLY)
        .query("epi_year == 2021")
        .dropna(subset="state")
    )
    points = monthly.pivot(index="state", columns="month", values="deaths100k").dropna()
    actual = (
        features.area_wave_clusters(spark, tables)
        .toPandas()
        .set_index("state")
        .sort_index()
    )
    assert list(actual.index) == list(points.index) and list(
        actual.cluster.unique()
    ) == [1, 2, 3, 4, 5]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(actual.cluster).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)
    assert list(actual.cluster_size) == list(
        actual.groupby("cluster").cluster.transform("size")
    )


@PARAMETRIZE_DATASETS
def test_waves_are_contiguous_and_contain_their_peaks(spark, tables):
    waves = descriptive.wave_periods(spark, tables).sort("wave").toPandas()
    assert (
        len(waves)
        and (
            (waves.start_week <= waves.peak_week) & (waves.peak_week <= waves.end_week)
        ).all()
    )
    for _, region in waves.groupby("region_name", dropna=False):
        assert list(region.wave) == list(range(1, len(region) + 1))
        assert (
            region.start_week.to_numpy()[1:] - region.end_week.to_numpy()[:-1]
            == timedelta(7)
        ).all()


def test_wave_death_totals_match_yearly_totals(spark, small):
    waves = descriptive.virulence_by_wave(spark, small).toPandas()
    years = run_sql_to_pandas(small, descriptive_sql.VIRULENCE_BY_YEAR)
    by_wave, by_year = (
        pdf.groupby("region_name", dropna=False) for pdf in (waves, years)
    )
    pd.testing.assert_series_equal(
        by_wave.covid_deaths.sum(), by_year.covid_deaths.sum()
    )
    assert by_wave.size().between(3, 10).all()


def test_wave_detection_adapts_to_available_weeks_per_region(spark, tmp_path):
    def generate_weeks(region, week_offsets, amplitude=1000):
        for week in week_offsets:
            counts = dict.fromkeys(
                ["cases", "new_hosp", "covid_deaths"],
                round(amplitude * math.sin(week / 16.4) ** 2),
            )
            week_end = date(2020, 1, 25) + timedelta(7 * week)
            yield {
                "week_end": week_end,
                "region_name": region,
                "population": 1e6,
                **counts,
            }

    rows = [
        *generate_weeks("long", range(412)),
        *generate_weeks("stray", range(206)),
        *generate_weeks("stray", [-2612], amplitude=1e7),
    ]
    rows += [
        *generate_weeks("gappy", [*range(45), *range(58, 103)]),
        *generate_weeks("short", [20, 21]),
        *generate_weeks("quiet", range(30), 0),
    ]
    waves = (
        descriptive.virulence_by_wave(spark, write_tables(tmp_path, area_weeks=rows))
        .sort("wave")
        .toPandas()
    )
    assert waves.region_name.value_counts().to_dict() == {
        "long": 8,
        "stray": 4,
        "gappy": 2,
        "short": 1,
        "quiet": 1,
    }
    for name, region in waves.groupby("region_name"):
        assert (
            region.start_week.to_numpy()[1:] - region.end_week.to_numpy()[:-1]
            == timedelta(7)
        ).all()
        total = sum(row["cases"] for row in rows if row["region_name"] == name)
        assert list(region[["cases", "new_hosp", "covid_deaths"]].sum()) == [total] * 3


@PARAMETRIZE_DATASETS
def test_approximate_quartile_rank_error_is_within_one_percent(spark, tables):
    group_keys = "outcome, region_name, year(week_end - 3)"
    non_null_sql = f"FROM ({descriptive_sql.OUTCOME_RATES_LONG}) WHERE rate IS NOT NULL"
    sorted_rates_sql = (
        f"SELECT {group_keys}, list_sort(list(rate)) {non_null_sql} GROUP BY ALL"
    )
    rates = {
        tuple(key): values
        for *key, values in (
            row.values() for row in run_sql(tables, sorted_rates_sql).to_pylist()
        )
    }
    actual = descriptive.approx_rate_quartiles(spark, tables).collect()
    assert len(actual) == len(rates)
    for row in actual:
        values = rates[row[:3]]
        assert (row.n, row.lowest, row.highest) == (len(values), values[0], values[-1])
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low = max(math.floor((quantile - 0.01) * row.n), 1)
            high = min(math.ceil((quantile + 0.01) * row.n) + 1, row.n)
            assert values[low - 1] <= estimate <= values[high - 1]


@PARAMETRIZE_DATASETS
def test_approximate_feed_coverage_is_within_five_percent(spark, tables):
    expected = run_sql_to_pandas(
        tables, f"{quality_sql.EXACT_FEED_COVERAGE} ORDER BY 1, 2"
    )
    actual = (
        quality.approx_feed_coverage(spark, tables)
        .sort("epi_year", "epi_week")
        .toPandas()
    )
    pd.testing.assert_frame_equal(actual.iloc[:, :3], expected.iloc[:, :3])
    np.testing.assert_allclose(
        actual[["sites", "areas"]], expected[["sites", "areas"]], rtol=0.05
    )
