"""K-nearest-neighbour regression on standardized features, with k selected by cross-validation.

All training rows tied with the k-th nearest neighbour are included, so predictions do not depend on row order.
Training rows with identical features are aggregated into one weighted point before the search.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, stddev_samp, when

from epipanel.functions.numeric import has_variance
from epipanel.models.training import (
    Scaling,
    TrainingSet,
    feature_array,
    assign_random_buckets,
)
from epipanel.operators.keys import require_columns
from epipanel.operators.neighbours import PointSet, nearest_neighbours
from epipanel.runtime import materialize

DEFAULT_K = 5
CANDIDATE_KS = (5, 7, 9, 11, 13, 15, 17)
NUM_FOLDS = 5

_POINTS_SCHEMA = "position array<double>, weight bigint, total double"


def _with_scaled_vector(rows: DataFrame, scaling: Scaling) -> DataFrame:
    require_columns(rows, scaling.features)
    return rows.withColumn("position", feature_array(list(scaling.columns().values())))


def _num_dimensions(scaling: Scaling) -> int:
    return max(len(scaling.features), 1)


def _merged(rows: DataFrame, target: str, *group_cols: str) -> DataFrame:
    return rows.groupBy("position", *group_cols).agg(
        count("*").alias("weight"), F.sum(target).alias("total")
    )


def _votes(k_values: Sequence[int]) -> Column:
    """For each k, average the target over the nearest ``neighbours`` that cover k rows, including distance ties."""

    @arrow_udf("array<struct<predicted double, neighbours bigint>>")
    def predict_per_k(neighbour_lists: pa.Array) -> pa.Array:
        neighbours = neighbour_lists.flatten()
        num_rows = len(neighbour_lists)
        level, weight, total = (
            neighbours.field(name).to_numpy() for name in ("level", "weight", "total")
        )
        row_index = np.arange(num_rows).repeat(
            neighbour_lists.value_lengths().to_numpy()
        )
        preceding_weight = np.cumsum(weight) - weight
        is_new_row = np.diff(row_index, prepend=-1) != 0
        is_new_level = is_new_row | (level != np.roll(level, 1))
        num_closer = np.maximum.accumulate(
            preceding_weight * is_new_level
        ) - np.maximum.accumulate(preceding_weight * is_new_row)
        weights, totals = (
            np.column_stack(
                [
                    np.bincount(
                        row_index[num_closer < k], values[num_closer < k], num_rows
                    )
                    for k in k_values
                ]
            ).ravel()
            for values in (weight, total)
        )
        means = pa.array(totals / np.maximum(weights, 1), mask=weights == 0)
        predictions = pa.StructArray.from_arrays(
            [means, weights.astype(np.int64)], ["predicted", "neighbours"]
        )
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * len(k_values), predictions
        )

    return predict_per_k("neighbours")


def _rmse_per_k(
    neighbours_df: DataFrame, actual_col: str, *group_cols: str
) -> DataFrame:
    predictions_df = neighbours_df.select(
        *group_cols, actual_col, _votes(CANDIDATE_KS).alias("votes")
    )
    rmse_exprs = (
        f"sqrt(avg(pow(votes[{i}].predicted - {actual_col}, 2))) AS k{k}"
        for i, k in enumerate(CANDIDATE_KS)
    )
    return predictions_df.groupBy(*group_cols).agg(*map(expr, rmse_exprs))


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted KNN model: the distributed training points, their scaling and the number of neighbours."""

    k: int
    scaling: Scaling
    points: DataFrame
    training_rows: int

    @property
    def features(self) -> list[str]:
        return list(self.scaling.features)

    def _search(self, rows: DataFrame, k: int) -> DataFrame:
        points = PointSet(
            self.points, _num_dimensions(self.scaling), self.training_rows
        )
        return nearest_neighbours(
            _with_scaled_vector(rows, self.scaling), points, k, sum_ties=True
        )

    def predict_with_support(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with ``predicted`` and the number of ``neighbours`` averaged to produce it."""
        predictions_df = self._search(rows, self.k).select(
            *rows.columns, _votes([self.k])[0].alias("vote")
        )
        return predictions_df.select(*rows.columns, "vote.*")

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.predict_with_support(rows).drop("neighbours")

    def rmse_per_k(self, rows: DataFrame, actual_col: str) -> dict[int, float | None]:
        """Compute the RMSE on ``rows`` for every candidate k, using a single neighbour search."""
        neighbours_df = self._search(
            rows.select(*self.features, actual_col), max(CANDIDATE_KS)
        )
        return dict(
            zip(
                CANDIDATE_KS,
                _rmse_per_k(neighbours_df, actual_col).first(),
                strict=True,
            )
        )

    def save(self, path: str) -> dict[str, Any]:
        self.points.write.parquet(path)
        return {
            "k": self.k,
            "scaling": asdict(self.scaling),
            "training_rows": self.training_rows,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> "NeighbourModel":
        points_df = spark.read.schema(_POINTS_SCHEMA).parquet(path)
        return cls(
            document["k"],
            Scaling(**document["scaling"]),
            points_df,
            document["training_rows"],
        )


def fit_knn(training: TrainingSet, k: int = DEFAULT_K) -> NeighbourModel:
    """Fit a KNN model with a fixed number of neighbours."""
    scaling = training.scaling()
    return NeighbourModel(
        k,
        scaling,
        _merged(_with_scaled_vector(training.rows, scaling), training.target),
        training.size,
    )


def with_folds(training: TrainingSet) -> DataFrame:
    """Add a ``fold`` column to the training rows that depends only on the keys and the seed.

    Folds are assigned round-robin within each random bucket. Unlike a plain hash, this avoids empty or
    unbalanced folds on small datasets.
    """
    bucket, window = assign_random_buckets(training.keys, training.size, training.seed)
    return training.rows.withColumn(
        "fold", ((bucket + F.row_number().over(window)) % NUM_FOLDS).cast("int")
    )


def _fold_scale_factors(folds_df: DataFrame, num_dimensions: int) -> list[list[float]]:
    """Compute each fold's feature scale factors from the standard deviations of the other folds only.

    A feature that is constant in those folds gets a factor of 0 and is ignored. Centring is skipped because it
    does not affect distances.
    """
    feature_cols = (col("position")[i] for i in range(num_dimensions))
    factors = array(
        *(
            when(has_variance(x), 1 / stddev_samp(x)).otherwise(0.0)
            for x in feature_cols
        )
    )
    train_folds_df = folds_df.selectExpr(
        "position",
        f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold)) AS held_out",
    )
    return [
        fold_factors
        for _, fold_factors in sorted(
            train_folds_df.groupBy("held_out").agg(factors).collect()
        )
    ]


def cross_validate(training: TrainingSet) -> dict[int, float]:
    """Return each candidate k's mean RMSE across folds, or an empty dict if there are fewer rows than folds.

    A single search covers all folds and candidates: each row is matched against the other folds' points using
    the largest k, and smaller values of k reuse the same neighbour list.
    """
    if training.size < NUM_FOLDS:
        return {}
    scaling = training.scaling()
    target = training.target
    folds_df = materialize(
        _with_scaled_vector(with_folds(training), scaling).select(
            "position", "fold", target
        )
    )
    points = PointSet(
        _merged(folds_df, target, "fold"), _num_dimensions(scaling), training.size
    )
    scale_factors = _fold_scale_factors(folds_df, points.dimensions)
    neighbours_df = nearest_neighbours(
        folds_df, points, max(CANDIDATE_KS), sum_ties=True, fold_stretch=scale_factors
    )
    rmse_per_fold = np.array(
        sorted(_rmse_per_k(neighbours_df, target, "fold").collect())
    )
    return dict(
        zip(CANDIDATE_KS, rmse_per_fold[:, 1:].mean(axis=0).tolist(), strict=True)
    )


def select_best_k(rmse_by_k: dict[int, float]) -> int:
    """Return the k with the lowest RMSE. Ties go to the larger k, which gives smoother predictions."""
    return min(rmse_by_k, key=lambda k: (rmse_by_k[k], -k), default=DEFAULT_K)


def fit_tuned_knn(training: TrainingSet) -> NeighbourModel:
    """Fit a KNN model with k selected by cross-validation."""
    return fit_knn(training, select_best_k(cross_validate(training)))


def find_nearest_training_rows(
    training: TrainingSet, rows: DataFrame, k: int, certain: int | None = None
) -> DataFrame:
    """Add ``neighbours``: each row's k nearest training rows, with their keys, target and ``squared_distance``.

    Ties are broken by ascending key. Among training rows with identical features, only the first k can therefore
    be returned, so the rest are dropped before the shuffle. See ``nearest_neighbours`` for ``certain``.
    """
    scaling = training.scaling()
    row_number = F.row_number().over(
        Window.partitionBy("position").orderBy(*training.keys)
    )
    ranked_df = _with_scaled_vector(training.rows, scaling).withColumn(
        "turn", row_number
    )
    candidates_df = ranked_df.filter(f"turn <= {k}").select(
        "position", *training.keys, training.target
    )
    points = PointSet(candidates_df, _num_dimensions(scaling), training.size)
    neighbours_df = nearest_neighbours(
        _with_scaled_vector(rows, scaling), points, k, certain=certain
    )
    return neighbours_df.withColumn("neighbours", F.slice("neighbours", 1, k))
