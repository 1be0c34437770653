"""Test end-to-end studies and the partial pooling model against NumPy least-squares fits and likelihoods."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from epipanel.jobs.replay import replay_test_year
from epipanel.models.linear import fit_linear
from epipanel.models.pooling import fit_partial_pooling
from epipanel.models.training import build_training_sets
from epipanel.plans.features import ModelVariables
from epipanel.queries import features_sql, models, models_sql, panels_sql
from epipanel.queries.common_sql import KEYED_AREA_WEEKS
from tests.helpers import run_sql_to_pandas

PERIOD_COLUMNS = {"Monthly": "month", "Weekly": "epi_week"}


def rms(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def aggregate_and_split_by_year(
    weekly_pdf: pd.DataFrame, frequency: str, columns: list[str]
) -> dict[int, pd.DataFrame]:
    means = (
        weekly_pdf.groupby(["epi_year", "state", PERIOD_COLUMNS[frequency]])[columns]
        .mean()
        .dropna()
    )
    return dict(iter(means.assign(unit=1.0).groupby("epi_year")))


def compute_linear_rmse(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str], target: str
) -> float:
    input_columns = ["unit", *features]
    return rms(
        test[input_columns] @ np.linalg.lstsq(train[input_columns], train[target])[0]
        - test[target]
    )


def test_all_feed_models_outperform_training_mean_baseline(spark, small):
    splits = run_sql_to_pandas(
        small,
        features_sql.split_by_year(features_sql.per_capita(panels_sql.WEEKLY_PANEL)),
    )
    targets = {
        key: group.deaths100k for key, group in splits.groupby(["frequency", "split"])
    }
    scores = models.feeds_to_model_scores(spark, small).collect()
    assert len(scores) == 8
    for row in scores:
        assert row.rmse < rms(
            targets[row.frequency, "test"] - targets[row.frequency, "train"].mean()
        )


def test_custom_targets_and_features_are_screened_and_scored(spark, small):
    scores = models.configured_model_study(spark, small).toPandas()
    panel = run_sql_to_pandas(small, KEYED_AREA_WEEKS)
    count_columns = {
        "cases": "cases",
        "hosp": "new_hosp",
        "deaths": "covid_deaths",
        "beds": "total_hosp",
        "icu": "icu_hosp",
    }
    weekly_pdf = panel.assign(
        vacc_pct=panel.series_complete_pct.fillna(0),
        boost_pct=panel.bivalent_booster_pct.fillna(0),
    )
    for name, count_expr in (count_columns | {"ward": "total_hosp - icu_hosp"}).items():
        weekly_pdf[f"{name}100k"] = (
            panel.eval(count_expr) / panel.population.replace(0, np.nan) * 1e5
        )

    selected_features = {
        "admissions": ["cases100k", "vacc_pct", "booster"],
        "beds": ["beds100k", "icu100k", "hosp100k"],
    }
    for name, (target, features, frequency) in models.SETUPS.items():
        setup_scores = scores[scores.setup == name]
        splits_by_year = aggregate_and_split_by_year(
            weekly_pdf, frequency, [*features, target]
        )
        train = splits_by_year[2021]
        test = splits_by_year[2022]
        assert (
            list(zip(setup_scores.kept, setup_scores.n_train, setup_scores.n_test))
            == [(",".join(selected_features[name]), len(train), len(test))] * 4
        )
        assert setup_scores.rmse[setup_scores.model == "LM"].item() == pytest.approx(
            compute_linear_rmse(train, test, selected_features[name], target)
        )
        assert (
            setup_scores.rmse < 0.9 * rms(test[target] - train[target].mean())
        ).all()


@pytest.mark.parametrize(
    "features", [(), ("rainfall",), ("cases", "cases"), ("deaths100k",)]
)
def test_rejects_invalid_features(features):
    with pytest.raises(ValueError, match="variable|feature"):
        ModelVariables(features=features)


def test_longer_wait_reduces_replay_rmse(spark, tiny, tmp_path):
    errors = (
        replay_test_year(spark, tiny, str(tmp_path), wait_days=[28, 0])["errors"]
        .sort("wait_days")
        .collect()
    )
    expected_pdf = run_sql_to_pandas(tiny, models_sql.POINT_IN_TIME_REPLAY).query(
        "wait_days == 28"
    )
    assert (
        errors[0].rmse
        > errors[1].rmse
        == pytest.approx(rms(expected_pdf.predicted - expected_pdf.actual))
    )


class TestPartialPooling:
    @pytest.fixture
    def training(self, table):
        def create_training_set(groups, x, y):
            rows = [
                (0, i, int(group), float(a), float(b))
                for i, (group, a, b) in enumerate(zip(groups, x, y))
            ]
            df = table("trial int, id int, area int, x double, y double", rows)
            return build_training_sets(df, "trial", ["id"], ["x"], "y", seed=1)[0]

        return create_training_set

    def test_fit_is_local_maximum_of_full_likelihood(self, training, table):
        rng = np.random.default_rng(14)
        groups = rng.integers(0, 25, 120)
        x = rng.normal(500, 20, 120)
        y = 0.1 * x + rng.normal(0, 2, 25)[groups] + rng.normal(size=120)
        model = fit_partial_pooling(training(groups, x, y), "area")

        def log_likelihood(intercept, slope, group_sd, noise_sd):
            covariance = group_sd**2 * (
                groups[:, None] == groups
            ) + noise_sd**2 * np.eye(len(y))
            residuals = y - intercept - slope * x
            return -np.linalg.slogdet(covariance)[1] - residuals @ np.linalg.solve(
                covariance, residuals
            )

        params = np.array(
            [*model.shared.terms.values(), model.group_sd, model.noise_sd]
        )
        perturbations = np.vstack([np.eye(4), -np.eye(4)]) * 1e-5
        assert all(
            log_likelihood(*params + delta) < log_likelihood(*params)
            for delta in perturbations
        )

        seen_area, unseen_area = (
            model.predict(table("area int, x double", [(3, 0.0), (99, 0.0)]))
            .sort("area")
            .collect()
        )
        group_residuals = (y - params[0] - params[1] * x)[groups == 3]
        variance_ratio = (params[2] / params[3]) ** 2
        assert seen_area.effect == pytest.approx(
            group_residuals.sum()
            * variance_ratio
            / (len(group_residuals) * variance_ratio + 1)
        )
        assert (unseen_area.effect, unseen_area.predicted) == (0, params[0])

    def test_identical_groups_have_zero_group_variance(self, training):
        training_set = training([0, 0, 0, 1, 1, 1], [1, 2, 3] * 2, [1, 3, 2] * 2)
        model = fit_partial_pooling(training_set, "area")
        assert model.group_sd == 0 and model.shared.terms == pytest.approx(
            fit_linear(training_set).terms
        )

    @pytest.mark.parametrize(
        ("groups", "y"),
        [
            ([0, 1, 2, 3], [1, 5, 2, 7]),
            ([0, 0, 1, 1], [1, 2, 13, 14]),
            ([0, 0, 1, 1], [4, 4, 4, 4]),
        ],
        ids=["one row each", "no noise", "constant"],
    )
    def test_falls_back_to_ols_without_unique_maximum(self, training, groups, y):
        training_set = training(groups, [1, 2, 3, 4], y)
        model = fit_partial_pooling(training_set, "area")
        assert (model.shared, model.group_sd, model.noise_sd) == (
            fit_linear(training_set),
            None,
            None,
        )

    def test_query_predicts_all_test_rows_with_rmse_near_or_below_ols(
        self, spark, small
    ):
        pooled_pdf = models.partial_pooling_model(spark, small).toPandas()
        for frequency, ols_pdf in run_sql_to_pandas(
            small, models_sql.LINEAR_REGRESSION
        ).groupby("frequency"):
            predictions = pooled_pdf[pooled_pdf.frequency == frequency]
            assert (
                len(predictions) == len(ols_pdf)
                and (predictions.groupby("state").area_effect.nunique() == 1).all()
            )
            assert rms(predictions.predicted - predictions.actual) < 1.1 * rms(
                ols_pdf.predicted - ols_pdf.actual
            )
