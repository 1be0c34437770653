"""Partial pooling: a linear model with a random intercept per group, fitted by maximum likelihood.

For a fixed *ratio* of random-intercept variance to residual variance, the optimal coefficients are a weighted
least-squares solution. This needs only the within-group scatter matrix and the moments of the group means for each
group size. Spark aggregates those once, so optimizing the ratio involves only a few small matrices.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from epipanel.functions.numeric import exact_mean
from epipanel.models.linear import LinearModel, fit_linear
from epipanel.models.training import TrainingSet
from epipanel.operators.moments import Moments, compute_group_moments
from epipanel.runtime import materialize

# A sum of squares below this fraction of the total is treated as rounding error.
_MIN_RESIDUAL_VARIATION = 1e-11
_VARIANCE_RATIO_GRID = np.append(0, np.logspace(-8, 14, 221))


@dataclass(frozen=True)
class PooledModel:
    """Fixed effects (``shared``) and a table with the random ``effect`` of each ``group``.

    If the standard deviations are ``None``, all random effects are 0.
    """

    shared: LinearModel
    group: str
    effects: DataFrame
    group_sd: float | None
    noise_sd: float | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with ``predicted`` and the group's ``effect``, which is 0 for groups unseen in training."""
        joined_df = (
            self.shared.predict(rows)
            .join(self.effects, self.group, "left")
            .fillna({"effect": 0.0})
        )
        return joined_df.withColumn("predicted", col("predicted") + col("effect"))


def fit_partial_pooling(training: TrainingSet, group_col: str) -> PooledModel:
    """Fit shared slopes and a random intercept per ``group_col`` value. Smaller groups are shrunk more towards 0.

    If there is no residual variance within groups (e.g. one row per group), the likelihood has no unique maximum and
    the OLS fit is returned. Assumes few distinct group sizes, as with areas observed over the periods of one year.
    """
    ols_model = fit_linear(training)
    target = training.target
    columns = [*ols_model.slopes, target]
    means_df = materialize(
        training.rows.groupBy(group_col).agg(
            count("*").alias("size"), *map(exact_mean, columns)
        )
    )
    moments_by_size = {
        size: moments
        for (size,), moments in compute_group_moments(
            means_df, ["size"], columns
        ).items()
    }
    likelihood = _ProfileLikelihood(training.moments.of(columns), moments_by_size)
    if not likelihood.has_noise():
        return PooledModel(
            ols_model,
            group_col,
            means_df.select(group_col, lit(0.0).alias("effect")),
            None,
            None,
        )

    ratio = likelihood.best_ratio()
    intercept, slopes, noise_sd = likelihood.estimates(ratio)
    shared_model = LinearModel(
        ols_model.features, intercept, dict(zip(ols_model.slopes, slopes, strict=True))
    )
    shrinkage_factor = col("size") * ratio / (col("size") * ratio + 1)
    effects_df = shared_model.predict(means_df).select(
        group_col,
        ((col(target) - col("predicted")) * shrinkage_factor + 0.0).alias("effect"),
    )
    return PooledModel(
        shared_model, group_col, effects_df, noise_sd * math.sqrt(ratio), noise_sd
    )


class _ProfileLikelihood:
    """Profile likelihood of the variance ratio, computed on an intercept column and the standardized columns."""

    def __init__(self, total: Moments, moments_by_size: dict[int, Moments]) -> None:
        self._rows, self._mean = total.n, total.mean
        self._scale = np.sqrt(
            np.where(np.diag(total.covariance) > 0, np.diag(total.covariance), 1)
        )
        self._sizes = np.array(list(moments_by_size), dtype=float)
        self._groups = np.array([moments.n for moments in moments_by_size.values()])
        self._between = np.array(
            [self._products(moments) for moments in moments_by_size.values()]
        )
        self._within = self._products(total) - np.tensordot(
            self._sizes, self._between, 1
        )
        self._within[0, :] = self._within[:, 0] = 0

    def has_noise(self) -> bool:
        """Return whether the target has within-group variance that the features do not explain."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._within[:-1, :-1])
        is_nonzero = eigenvalues > _MIN_RESIDUAL_VARIATION * self._rows
        explained_ss = (
            (eigenvectors.T @ self._within[:-1, -1])[is_nonzero] ** 2
            / eigenvalues[is_nonzero]
        ).sum()
        return (
            self._within[-1, -1] - explained_ss > _MIN_RESIDUAL_VARIATION * self._rows
        )

    def best_ratio(self) -> float:
        """Return the maximum-likelihood ratio among 0 and the local maxima found by grid search and bisection."""
        is_increasing = [self._slope(ratio) > 0 for ratio in _VARIANCE_RATIO_GRID]
        candidates = [0.0]
        for i in np.flatnonzero(np.diff(np.array(is_increasing, dtype=int)) < 0):
            low, high = _VARIANCE_RATIO_GRID[i : i + 2]
            while high - low > 1e-14 * high > 1e-30:
                middle = (low + high) / 2
                low, high = (middle, high) if self._slope(middle) > 0 else (low, middle)
            candidates.append(float(low))
        return max(candidates, key=self._log_likelihood)

    def estimates(self, ratio: float) -> tuple[float, list[float], float]:
        """Return the intercept, slopes and residual standard deviation in the original units."""
        residual_coefs, rss = self._fit(ratio)
        slopes = -residual_coefs[1:-1] * self._scale[-1] / self._scale[:-1]
        intercept = (
            self._mean[-1]
            - residual_coefs[0] * self._scale[-1]
            - slopes @ self._mean[:-1]
        )
        return (
            float(intercept),
            slopes.tolist(),
            float(self._scale[-1] * math.sqrt(rss / self._rows)),
        )

    def _products(self, moments: Moments) -> np.ndarray:
        """Return the Gram matrix of the intercept column and the standardized columns."""
        scaled_mean = np.append(1, (moments.mean - self._mean) / self._scale)
        gram = np.outer(scaled_mean, scaled_mean)
        gram[1:, 1:] += moments.covariance / np.outer(self._scale, self._scale)
        return moments.n * gram

    def _weights(self, ratio: float) -> np.ndarray:
        return self._sizes / (1 + self._sizes * ratio)

    def _fit(self, ratio: float) -> tuple[np.ndarray, float]:
        """Return the column coefficients that form the residual, and the weighted residual sum of squares."""
        gram = self._within + np.tensordot(self._weights(ratio), self._between, 1)
        residual_coefs = np.append(
            -np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1])[0], 1
        )
        return residual_coefs, residual_coefs @ gram @ residual_coefs

    def _log_likelihood(self, ratio: float) -> float:
        return -self._rows * math.log(self._fit(ratio)[1]) - self._groups @ np.log1p(
            self._sizes * ratio
        )

    def _slope(self, ratio: float) -> float:
        (residual_coefs, rss), weights = self._fit(ratio), self._weights(ratio)
        return (
            self._rows
            * weights**2
            @ (self._between @ residual_coefs @ residual_coefs)
            / rss
            - self._groups @ weights
        )
