"""Experiment diagnostics: feature screening, model internals and feature importance."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    when,
)

from epipanel.functions.numeric import root_mean_square
from epipanel.models import knn
from epipanel.models.forest import fit_forest
from epipanel.models.linear import estimates, fit_linear
from epipanel.models.registry import MODELS
from epipanel.models.robust import fit_huber
from epipanel.models.training import Fitter, assign_random_buckets
from epipanel.models.trees import fit_boosted
from epipanel.plans.experiments import (
    KEYS,
    PREDICTION_SCHEMA,
    Experiment,
    Trial,
    run_per_model,
)
from epipanel.plans.features import DEATH_RATE_VARIABLES, FEATURES, ModelVariables
from epipanel.runtime import run_concurrently, materialize

_UNPERMUTED_LABEL = "(none)"


def screening_report(
    experiment: Experiment, variables: ModelVariables = DEATH_RATE_VARIABLES
) -> DataFrame:
    """Return each feature's screening ``verdict`` and, if selected, its ``position`` among the model inputs."""

    def build_verdict_rows(trial: Trial) -> Iterable[tuple]:
        positions = {
            name: position
            for position, name in enumerate(trial.training.features, start=1)
        }
        verdicts = trial.training.verdicts.items()
        return [
            (variables.label(name), verdict, positions.get(name))
            for name, verdict in verdicts
        ]

    return experiment.summary(
        build_verdict_rows, "feature string, verdict string, position int"
    )


def standardize_trials(experiment: Experiment) -> DataFrame:
    """Standardize the selected features with each trial's training statistics and set the other features to null."""
    columns = {name: lit(None).cast("double") for name in FEATURES}
    for key, trial in experiment.trials.items():
        in_trial = col(experiment.label) == key
        for name, scaled in trial.training.scaling().columns().items():
            columns[name] = when(in_trial, scaled).otherwise(columns[name])
    return experiment.splits.withColumns(columns)


def knn_predictions(experiment: Experiment, k: int = knn.DEFAULT_K) -> DataFrame:
    """Return k-nearest-neighbour predictions with the number of ``neighbours`` used for each."""

    def predict(trial: Trial) -> DataFrame:
        predictions = knn.fit_knn(trial.training, k).predict_with_support(trial.test)
        return predictions.selectExpr(
            *KEYS, f"{trial.training.target} AS actual", "predicted", "neighbours"
        )

    return experiment.table(predict, f"{PREDICTION_SCHEMA}, neighbours bigint")


def knn_tuning(experiment: Experiment) -> DataFrame:
    """Return the cross-validation and test RMSE of each candidate k. Only cross-validation is used to select k."""

    def evaluate_candidates(trial: Trial) -> Iterable[tuple]:
        training = trial.training
        cv_rmse, test_rmse = run_concurrently(
            experiment.spark,
            [
                partial(knn.cross_validate, training),
                partial(knn.fit_knn(training).rmse_per_k, trial.test, training.target),
            ],
        )
        best_k = knn.select_best_k(cv_rmse)
        return [
            (k, training.size, rmse, k == best_k, test_rmse[k])
            for k, rmse in cv_rmse.items()
        ]

    return experiment.summary(
        evaluate_candidates,
        "k int, n_train bigint, cv_rmse double, chosen boolean, test_rmse double",
    )


def neighbour_lists(
    experiment: Experiment, k: int = knn.DEFAULT_K, certain: int | None = None
) -> DataFrame:
    """List the k nearest training rows of every test row, one per row; ``predicted`` is their mean target."""

    def explode_neighbours(trial: Trial) -> DataFrame:
        target = trial.training.target
        mean_sql = f"aggregate(neighbours, 0D, (total, other) -> total + other.{target}) / size(neighbours)"
        return (
            knn.find_nearest_training_rows(trial.training, trial.test, k, certain)
            .selectExpr(
                *KEYS, f"{target} AS actual", f"{mean_sql} AS predicted", "neighbours"
            )
            .selectExpr("*", "posexplode(neighbours) AS (place, other)")
            .selectExpr(
                *KEYS,
                "actual",
                "predicted",
                "place + 1 AS position",
                "other.state AS neighbour_state",
                "other.period AS neighbour_period",
                "sqrt(other.squared_distance) AS distance",
                f"other.{target} AS neighbour_actual",
            )
        )

    neighbour_schema = "position int, neighbour_state string, neighbour_period int, distance double, neighbour_actual double"
    return experiment.table(
        explode_neighbours, f"{PREDICTION_SCHEMA}, {neighbour_schema}"
    )


def coefficient_report(experiment: Experiment) -> DataFrame:
    """Return the ``coefficient``, ``standard_error`` and ``variance_inflation`` of each linear model term."""
    schema = "term string, coefficient double, standard_error double, variance_inflation double"
    return experiment.summary(lambda trial: estimates(trial.training), schema)


def robust_coefficients(experiment: Experiment) -> DataFrame:
    """Compare each term's Huber regression ``coefficient`` with its ``least_squares`` estimate."""

    def compare_coefficients(trial: Trial) -> Iterable[tuple]:
        ols_terms = fit_linear(trial.training).terms
        return [
            (term, value, ols_terms[term])
            for term, value in fit_huber(trial.training).terms.items()
        ]

    return experiment.summary(
        compare_coefficients, "term string, coefficient double, least_squares double"
    )


def boosting_curve(experiment: Experiment) -> DataFrame:
    """Return the training and test RMSE after each boosting ``round``; ``best`` flags the lowest test RMSE."""

    def evaluate_rounds(trial: Trial) -> Iterable[tuple]:
        n_test = trial.test.count()
        if n_test == 0:
            return []
        model = fit_boosted(trial.training)
        train_rmse, test_rmse = run_concurrently(
            experiment.spark,
            [
                partial(model.rmse_per_round, df)
                for df in (trial.training.rows, trial.test)
            ],
        )
        best_index = test_rmse.index(min(test_rmse))
        return [
            (
                i + 1,
                trial.training.size,
                n_test,
                train_rmse[i],
                test_rmse[i],
                i == best_index,
            )
            for i in range(len(test_rmse))
        ]

    schema = "round int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, best boolean"
    return experiment.summary(evaluate_rounds, schema)


def forest_curve(experiment: Experiment) -> DataFrame:
    """Return the random forest's out-of-bag and test RMSE as the number of ``trees`` increases."""

    def compute_errors(trial: Trial) -> DataFrame:
        return fit_forest(trial.training).errors_by_size(trial.training, trial.test)

    return experiment.table(
        compute_errors,
        "trees int, n_out_of_bag bigint, out_of_bag_rmse double, test_rmse double",
    )


def forest_shape(experiment: Experiment) -> DataFrame:
    """Return each tree's sample size (``rows``), number of ``leaves``, ``depth`` and largest leaf size.

    ``largest_divisible_leaf`` excludes leaves with constant targets or constant features, and is null if none remain.
    """

    def compute_tree_stats(trial: Trial) -> DataFrame:
        leaves = fit_forest(trial.training).leaves(trial.training)
        return leaves.groupBy((col("tree") + 1).cast("int").alias("tree")).agg(
            F.sum("rows").alias("rows"),
            count("*").alias("leaves"),
            F.max("depth").alias("depth"),
            F.max("rows").alias("largest_leaf"),
            expr("max(if(divisible, rows, NULL)) AS largest_divisible_leaf"),
        )

    schema = "tree int, rows bigint, leaves bigint, depth bigint, largest_leaf bigint, largest_divisible_leaf bigint"
    return experiment.table(compute_tree_stats, schema)


def permutation_importance(
    experiment: Experiment, models: Mapping[str, Fitter] = MODELS
) -> DataFrame:
    """Return each model's test RMSE before and after permuting each selected feature.

    All permuted copies of the test set share one DataFrame, so each model is fitted once and predicts once.
    """

    def score_permutations(trial: Trial) -> DataFrame:
        features = trial.training.features
        target = trial.training.target
        _, window = assign_random_buckets(KEYS, trial.test.count(), trial.training.seed)
        shifted = {
            f"other_{name}": coalesce(lead(name).over(window), first(name).over(window))
            for name in features
        }
        permuted = trial.test.withColumns(shifted).withColumn(
            "feature", explode(lit([_UNPERMUTED_LABEL, *features]))
        )
        feature_exprs = (
            f"if(feature = '{name}', other_{name}, {name}) AS {name}"
            for name in features
        )
        permuted = materialize(permuted.selectExpr("feature", target, *feature_exprs))

        def compute_rmse(fit: Fitter) -> DataFrame:
            rmse = root_mean_square(col("predicted") - col(target)).alias(
                "shuffled_rmse"
            )
            return fit(trial.training).predict(permuted).groupBy("feature").agg(rmse)

        baseline_sql = f"max(if(feature = '{_UNPERMUTED_LABEL}', shuffled_rmse, NULL)) OVER (PARTITION BY model) AS rmse"
        model_errors = run_per_model(experiment.spark, models, compute_rmse)
        with_baseline = model_errors.selectExpr(
            "model", "feature", baseline_sql, "shuffled_rmse"
        )
        return with_baseline.filter(col("feature") != _UNPERMUTED_LABEL)

    scores = experiment.table(
        score_permutations,
        "model string, feature string, rmse double, shuffled_rmse double",
    )
    return scores.withColumn("importance", expr("shuffled_rmse - rmse"))
