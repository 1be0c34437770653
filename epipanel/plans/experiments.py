"""Train models on earlier periods and evaluate them on later ones."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epipanel.models.registry import MODELS
from epipanel.models.training import Fitter, TrainingSet, build_training_sets
from epipanel.operators.metrics import regression_metrics
from epipanel.operators.reshape import union_with_label
from epipanel.plans.features import (
    DEATH_RATE_VARIABLES,
    FREQUENCIES,
    ModelVariables,
    temporal_split,
)
from epipanel.runtime import (
    run_concurrently,
    lean_driver,
    materialize,
    create_summary_df,
)
from epipanel.study import DEFAULT_STUDY, Study

KEYS = ("state", "period")
PREDICTION_SCHEMA = "state string, period int, actual double, predicted double"

T = TypeVar("T")


def run_per_model(
    spark: SparkSession, models: Mapping[str, T], func: Callable[[T], DataFrame]
) -> DataFrame:
    """Apply ``func`` to all models concurrently and union the results with a ``model`` column."""
    results = run_concurrently(
        spark, [partial(func, model) for model in models.values()]
    )
    return union_with_label(dict(zip(models, results, strict=True)), "model")


@dataclass(frozen=True)
class Trial:
    """A training set and its corresponding test set."""

    training: TrainingSet
    test: DataFrame

    def predictions(self, fit: Fitter) -> DataFrame:
        """Fit one model and return the keys, ``actual`` and ``predicted`` for every test row."""
        predictions = fit(self.training).predict(self.test)
        return predictions.selectExpr(
            *KEYS, f"{self.training.target} AS actual", "predicted"
        )


class Experiment:
    """A set of trials on one table, one for each value of the ``label`` column that has training rows.

    The table is materialized and its features screened once, regardless of how many models are fitted. Trials
    and models run concurrently, since a tree ensemble spends most of its time between small Spark stages.

    Args:
        splits: complete rows with ``label``, ``split`` ('train' or 'test'), the keys, features and target.
    """

    def __init__(
        self,
        splits: DataFrame,
        label: str,
        seed: int = DEFAULT_STUDY.seed,
        variables: ModelVariables = DEATH_RATE_VARIABLES,
    ) -> None:
        self.spark = splits.sparkSession
        self.label = label
        self.splits = materialize(splits)
        train_df = self.splits.filter("split = 'train'")
        test_df = self.splits.filter("split = 'test'")
        training_sets = build_training_sets(
            train_df, label, KEYS, variables.features, variables.target, seed
        )
        self.trials = {
            key: Trial(
                training,
                test_df.filter(col(label) == key).select(
                    *KEYS, *training.features, training.target
                ),
            )
            for key, training in training_sets.items()
        }

    @classmethod
    def by_frequency(
        cls,
        panel: DataFrame,
        frequencies: Iterable[str] = FREQUENCIES,
        study: Study = DEFAULT_STUDY,
        variables: ModelVariables = DEATH_RATE_VARIABLES,
    ) -> "Experiment":
        """Build the study's main experiment: per frequency, train on the training year and test on the next."""
        return cls(
            temporal_split(panel, frequencies, study, variables),
            "frequency",
            study.seed,
            variables,
        )

    def _labelled(self, schema: str) -> str:
        return f"{self.label} {dict(self.splits.dtypes)[self.label]}, {schema}"

    def _each(self, func: Callable[[Trial], T]) -> dict[Hashable, T]:
        with lean_driver(self.spark):
            results = run_concurrently(
                self.spark, [partial(func, trial) for trial in self.trials.values()]
            )
        return dict(zip(self.trials, results, strict=True))

    def table(self, func: Callable[[Trial], DataFrame], schema: str) -> DataFrame:
        """Apply ``func`` to each trial and union the results with the label column. Empty if there are no trials."""
        if not self.trials:
            return create_summary_df(self.spark, [], self._labelled(schema))
        return union_with_label(self._each(func), self.label)

    def summary(
        self, func: Callable[[Trial], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Like ``table``, but ``func`` returns a few driver-side rows, such as one per coefficient."""
        rows = [
            (key, *row)
            for key, result in self._each(lambda trial: list(func(trial))).items()
            for row in result
        ]
        return create_summary_df(self.spark, rows, self._labelled(schema))

    def predictions(self, fit: Fitter) -> DataFrame:
        """Return one model's predictions for all test rows."""
        return self.table(lambda trial: trial.predictions(fit), PREDICTION_SCHEMA)

    def all_predictions(self, models: Mapping[str, Fitter] = MODELS) -> DataFrame:
        """Return every ``model``'s predictions for all test rows, in long format.

        Predictions are materialized as soon as a model is fitted. The driver can then release that model's plans and
        broadcasts instead of retaining those of all models for one large final plan.
        """

        def predict(trial: Trial) -> DataFrame:
            return run_per_model(
                self.spark, models, lambda fit: materialize(trial.predictions(fit))
            )

        return self.table(predict, f"model string, {PREDICTION_SCHEMA}")

    def scores(self, predictions: DataFrame) -> DataFrame:
        """Return ``n_train``, ``n_test`` and the regression metrics of ``predictions`` per trial and model."""
        train_sizes = self.summary(
            lambda trial: [(trial.training.size,)], "n_train bigint"
        )
        metrics = regression_metrics(predictions, [self.label, "model"]).join(
            train_sizes, self.label
        )
        return metrics.selectExpr(
            self.label, "model", "n_train", "n AS n_test", "rmse", "mae", "mape", "r2"
        )
