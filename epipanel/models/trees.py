"""Gradient-boosted tree regression using MLlib."""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from epipanel.models.training import TrainingSet, feature_array
from epipanel.operators.keys import require_columns
from epipanel.runtime import materialize, small_broadcasts

TREES = 50

BOOSTING_DEPTH = 6
BOOSTING_BINS = 64
LEARNING_RATE = 0.3
# MLlib does not regularize leaf values, so use a minimum leaf size to avoid overfitting to a single reporting backlog.
BOOSTING_LEAF_ROWS = 10

# Target MIN_PART_ROWS per partition until there are SMALL_PARTS partitions, then let them grow up to MAX_PART_ROWS.
MIN_PART_ROWS = 8_000
MAX_PART_ROWS = 500_000
SMALL_PARTS = 8
_VECTOR = "_features"


def _with_feature_vector(rows: DataFrame, features: list[str]) -> DataFrame:
    require_columns(rows, features)
    return rows.withColumn(_VECTOR, array_to_vector(feature_array(features)))


def _training_examples(training: TrainingSet) -> DataFrame:
    """Partition and sort the training rows deterministically, so that a seeded fit is reproducible.

    Each level of each tree runs a Spark job, so small inputs use few tasks and large inputs use tasks of bounded size.
    """
    num_partitions = max(
        min(math.ceil(training.size / MIN_PART_ROWS), SMALL_PARTS),
        math.ceil(training.size / MAX_PART_ROWS),
    )
    sorted_df = training.rows.repartition(
        num_partitions, *training.keys
    ).sortWithinPartitions(*training.keys)
    return materialize(
        _with_feature_vector(sorted_df, training.features).select(
            _VECTOR, training.target
        )
    )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient-boosted tree model."""

    features: list[str]
    trees: GBTRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(_with_feature_vector(rows, self.features)).drop(
            _VECTOR
        )

    def rmse_per_round(self, rows: DataFrame) -> list[float]:
        """Return the RMSE after each boosting iteration. ``rows`` must include the target column."""
        mse_per_round = self.trees.evaluateEachIteration(
            _with_feature_vector(rows, self.features), "squared"
        )
        return [math.sqrt(mse) for mse in mse_per_round]

    def save(self, path: str) -> dict[str, Any]:
        self.trees.save(path)
        return {"features": self.features}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> "BoostedModel":
        return cls(
            trees=GBTRegressionModel.read().session(spark).load(path), **document
        )


def fit_boosted(training: TrainingSet) -> BoostedModel:
    """Fit a sequence of shallow trees, each on the residuals of the previous ones (Friedman 2001)."""
    regressor = GBTRegressor(
        maxIter=TREES,
        maxDepth=BOOSTING_DEPTH,
        maxBins=BOOSTING_BINS,
        minInstancesPerNode=BOOSTING_LEAF_ROWS,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=LEARNING_RATE / 2,
        checkpointInterval=4,
        featuresCol=_VECTOR,
        labelCol=training.target,
        predictionCol="predicted",
        seed=training.seed,
    )
    train_df = _training_examples(training)
    with small_broadcasts(train_df.sparkSession):
        return BoostedModel(training.features, regressor.fit(train_df))
