"""Outlier-robust linear regression using the Huber loss (Huber 1964).

MLlib's Huber regression re-estimates the scale during fitting. Here the threshold is fixed up front
from the OLS residuals, which makes the loss piecewise quadratic. Newton's method then converges in a
few iterations, each requiring one aggregation over the training rows.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from epipanel.models.linear import LinearModel, fit_linear
from epipanel.models.training import TrainingSet
from epipanel.operators.moments import symmetric_matrix
from epipanel.operators.order_statistics import Distribution

HUBER_THRESHOLD_MULTIPLIER = 2
MAX_ITERATIONS = 200
TOLERANCE = 1e-11


@dataclass(frozen=True)
class _LossDerivatives:
    """A model's loss, negative gradient (``downhill``), and curvature matrices for inliers and outliers."""

    loss: float
    downhill: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Solve for the update: damping 0 gives a Newton step, and 1 an IRLS step, which never increases the loss."""
        return np.linalg.lstsq(
            self.inliers + damping * self.outliers, self.downhill, rcond=None
        )[0]


def _compute_loss_derivatives(
    design_df: DataFrame,
    terms: list[str],
    model: LinearModel,
    target: str,
    threshold: float,
) -> _LossDerivatives:
    def weighted_sums_sql(weight_col: str, exprs: list[str]) -> str:
        return (
            "array(" + ", ".join(f"sum({weight_col} * {expr})" for expr in exprs) + ")"
        )

    threshold_sql = f"{threshold!r}D"
    cross_products = [f"{x} * {y}" for x, y in combinations_with_replacement(terms, 2)]
    residuals_df = model.predict(design_df).selectExpr(
        *terms, f"{target} - predicted AS r"
    )
    weighted_df = residuals_df.selectExpr(
        "*",
        f"greatest(-{threshold_sql}, least({threshold_sql}, r)) AS pull",
        f"if(abs(r) <= {threshold_sql}, 1D, 0D) AS inlier",
        f"if(abs(r) <= {threshold_sql}, 0D, {threshold_sql} / abs(r)) AS outlier",
    )
    [(loss, neg_gradient, inlier_sums, outlier_sums)] = weighted_df.selectExpr(
        "sum(pull * (r - pull / 2))",
        weighted_sums_sql("pull", terms),
        weighted_sums_sql("inlier", cross_products),
        weighted_sums_sql("outlier", cross_products),
    ).collect()
    return _LossDerivatives(
        loss,
        np.array(neg_gradient),
        *(symmetric_matrix(sums, len(terms)) for sums in (inlier_sums, outlier_sums)),
    )


def fit_huber(training: TrainingSet) -> LinearModel:
    """Minimize the Huber loss, with the threshold set to twice the median absolute OLS residual."""
    model = fit_linear(training)
    target = training.target
    abs_residuals_df = model.predict(training.rows).selectExpr(
        "0 AS fit", f"abs({target} - predicted) AS miss"
    )
    threshold = (
        HUBER_THRESHOLD_MULTIPLIER
        * Distribution(abs_residuals_df, ["fit"], "miss").summary().first()["median"]
    )
    abs_tolerance = TOLERANCE * np.sqrt(training.moments.of([target]).uncentred.item())
    if threshold <= abs_tolerance:
        return model

    # Compute steps on standardized features to keep the curvature matrix well conditioned.
    scaling = training.scaling(list(model.slopes))
    scaled_cols = {
        f"standard_{name}": column for name, column in scaling.columns().items()
    }
    design_df = training.rows.withColumns(scaled_cols).selectExpr("*", "1D AS unit")
    terms = ["unit", *scaled_cols]

    def apply_step(base_model: LinearModel, step: np.ndarray) -> LinearModel:
        slope_deltas = step[1:] / scaling.deviations
        slopes = (np.array(list(base_model.slopes.values())) + slope_deltas).tolist()
        intercept = base_model.intercept + step[0] - slope_deltas @ scaling.means
        return LinearModel(
            base_model.features,
            float(intercept),
            dict(zip(base_model.slopes, slopes, strict=True)),
        )

    derivatives = _compute_loss_derivatives(design_df, terms, model, target, threshold)
    damping = 0.01
    for _ in range(MAX_ITERATIONS):
        step = derivatives.step(damping)
        candidate = apply_step(model, step)
        if np.abs(step).max() <= abs_tolerance:
            return candidate
        candidate_derivatives = _compute_loss_derivatives(
            design_df, terms, candidate, target, threshold
        )
        if candidate_derivatives.loss <= derivatives.loss * (1 + 1e-12) or damping == 1:
            model = candidate
            derivatives = candidate_derivatives
            damping = max(damping / 30, 1e-9)
        else:
            damping = min(damping * 10, 1)
    raise RuntimeError(f"the Huber fit did not converge in {MAX_ITERATIONS} steps")
