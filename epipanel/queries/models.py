"""Queries that train death rate models on one year and test them on a later year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epipanel.jobs import compare
from epipanel.jobs.replay import replay_test_year
from epipanel.jobs.scoring import score_year, train_models
from epipanel.jobs.whole_study import run_stored_study, run_study
from epipanel.models.forest import fit_forest
from epipanel.models.linear import fit_linear
from epipanel.models.trees import fit_boosted
from epipanel.operators.reshape import union_with_label
from epipanel.plans import diagnostics, variations
from epipanel.plans.experiments import Experiment
from epipanel.plans.features import FREQUENCIES, MONTHLY, WEEKLY
from epipanel.plans.panel import read_area_weeks
from epipanel.queries.panels import exported_area_weeks
from epipanel.runtime import run_concurrently, new_scratch_dir
from epipanel.sources.downloads import landed
from epipanel.study import DEFAULT_STUDY

# The approximate search guarantees that the nearest four of its five neighbours are exact.
CERTAIN_NEIGHBOURS = 4

# Additional model configurations, each as (target, features, frequency).
SETUPS = {
    "admissions": (
        "hosp100k",
        ("cases100k", "vacc_pct", "boost_pct", "booster"),
        MONTHLY,
    ),
    "beds": ("deaths100k", ("beds100k", "icu100k", "ward100k", "hosp100k"), WEEKLY),
}


def main_experiment(spark: SparkSession, tables: str, *frequencies: str) -> Experiment:
    """Build the train/test experiment on ``area_weeks`` at the given frequencies (both by default)."""
    return Experiment.by_frequency(
        read_area_weeks(spark, tables), frequencies or FREQUENCIES
    )


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare four regressors at two frequencies on the exported panel and return their metrics."""
    with exported_area_weeks(spark, tables) as export:
        return compare.compare_models(spark, export, new_scratch_dir(spark, "models"))[
            "metrics"
        ]


def feeds_to_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Run the study end to end: build the panel from raw downloads, describe it, and evaluate the models."""
    with landed(spark, tables) as downloads:
        return run_study(spark, downloads, tables, new_scratch_dir(spark, "study"))


def linear_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the test year with ordinary least squares on the selected features."""
    return main_experiment(spark, tables).predictions(fit_linear)


def linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Report the linear model's coefficients with uncertainty and multicollinearity diagnostics."""
    return diagnostics.coefficient_report(main_experiment(spark, tables))


def robust_linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the linear coefficients with a loss that is robust to outliers from reporting backlogs."""
    return diagnostics.robust_coefficients(main_experiment(spark, tables))


def linear_fit_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a weekly regression of deaths on cases and admissions per area, to compare the relationship across areas."""
    return variations.fits_by_area(read_area_weeks(spark, tables))


def lagged_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each area's death rate one week ahead from the previous four weeks of cases and admissions."""
    return variations.week_ahead_forecast(read_area_weeks(spark, tables))


def excess_rate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly excess deaths per 100,000, in place of reported ones, predicted from the same features."""
    return variations.excess_rate_predictions(read_area_weeks(spark, tables))


def knn_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each test period as the mean of its five nearest training periods, including ties."""
    return diagnostics.knn_predictions(main_experiment(spark, tables))


def knn_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Select the number of neighbours by five-fold cross-validation and report each candidate's errors."""
    return diagnostics.knn_tuning(main_experiment(spark, tables))


def knn_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """List the five nearest training area-months for each test month, to explain its prediction."""
    return diagnostics.neighbour_lists(
        main_experiment(spark, tables, MONTHLY)
    ).selectExpr(
        "state",
        "period AS month",
        "position",
        "neighbour_state",
        "neighbour_period AS neighbour_month",
        "distance",
        "neighbour_actual AS neighbour_deaths100k",
    )


def approx_knn_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each test week from five approximate nearest neighbours, scanning fewer cells than exact search."""
    return diagnostics.neighbour_lists(
        main_experiment(spark, tables, WEEKLY), certain=CERTAIN_NEIGHBOURS
    ).selectExpr(
        "state",
        "period AS epi_week",
        "position",
        "neighbour_state",
        "neighbour_period AS neighbour_week",
        "distance",
        "actual",
        "predicted",
    )


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the test year with a random forest of 50 trees."""
    return main_experiment(spark, tables).predictions(fit_forest)


def forest_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Report the forest's out-of-bag and test error after each tree, to check whether 50 trees are enough."""
    return diagnostics.forest_curve(main_experiment(spark, tables))


def forest_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Report the depth and leaf sizes of each tree in the forest, to check that none stopped growing early."""
    return diagnostics.forest_shape(main_experiment(spark, tables))


def boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the test year with 50 rounds of gradient boosting."""
    return main_experiment(spark, tables).predictions(fit_boosted)


def boosting_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Report training and test error after each boosting round, to check whether 50 rounds overfit."""
    return diagnostics.boosting_curve(main_experiment(spark, tables))


def yearly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the monthly models with an expanding training window, to check whether their ranking holds each year."""
    return variations.yearly_backtest(read_area_weeks(spark, tables))


def saved_model_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the four monthly models, then load them and score the year after the test year."""
    run_dir = new_scratch_dir(spark, "saved-models")
    train_models(spark, tables, f"{run_dir}/models")
    return score_year(
        spark, tables, f"{run_dir}/models", run_dir, DEFAULT_STUDY.test_year + 1
    )


def stored_panel_study(spark: SparkSession, tables: str) -> DataFrame:
    """Store and describe the whole-week panel, train and save models, and score the two years after training."""
    return run_stored_study(spark, tables, new_scratch_dir(spark, "stored-study"))


def configured_model_study(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the four models at predicting admissions from cases and vaccination, and deaths from bed occupancy."""
    run_setup = partial(
        compare.study_target, spark, tables, new_scratch_dir(spark, "targets")
    )
    reports = run_concurrently(
        spark, [partial(run_setup, *setup) for setup in SETUPS.values()]
    )
    metrics_df = union_with_label(
        {name: report["metrics"] for name, report in zip(SETUPS, reports, strict=True)},
        "setup",
    )
    return metrics_df.select(
        "setup", "model", "kept", "n_train", "n_test", "rmse", "mae", "r2"
    )


def point_in_time_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each test week's death rate from the data available one, two and four weeks after the week ended."""
    return replay_test_year(spark, tables, new_scratch_dir(spark, "replay"))[
        "predictions"
    ]


def partial_pooling_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the test year with slopes shared across areas and a per-area intercept."""
    return variations.pooled_predictions(main_experiment(spark, tables))
