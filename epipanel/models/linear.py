"""Ordinary least squares (OLS) regression, solved from moments that Spark aggregates in a single pass."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr

from epipanel.functions.numeric import has_variance
from epipanel.models.training import TrainingSet
from epipanel.operators.keys import require_columns
from epipanel.operators.moments import Moments, relative_residual_norms

# A feature whose standard deviation is below this fraction of its magnitude is collinear with the intercept.
CONSTANT_TOLERANCE = 1e-7
MAX_SQUARED_CORRELATION = 0.999999


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and slopes. Prediction is a plain SQL expression, so it works on streaming DataFrames.

    ``features`` lists all input features; redundant ones have no entry in ``slopes``.
    """

    features: list[str]
    intercept: float
    slopes: dict[str, float]

    @property
    def terms(self) -> dict[str, float]:
        """All coefficients by name, ``intercept`` first."""
        return {"intercept": self.intercept, **self.slopes}

    def predict(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.features)
        formula = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{slope!r}D * {name}" for name, slope in self.slopes.items()),
            ]
        )
        return rows.withColumn("predicted", expr(formula))

    def save(self, path: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> "LinearModel":
        return cls(**document)


def least_squares(
    moments: Moments, features: Sequence[str], target: str
) -> LinearModel:
    """Fit OLS with an intercept, dropping features that are collinear with the intercept and earlier features."""
    feature_moments = moments.of(features)
    is_nonconstant = np.diag(
        feature_moments.covariance
    ) > CONSTANT_TOLERANCE**2 * np.diag(feature_moments.uncentred)
    residual_norms = relative_residual_norms(
        feature_moments.covariance * np.outer(is_nonconstant, is_nonconstant)
    )
    selected_features = [
        name for name, norm in zip(features, residual_norms, strict=True) if norm > 0
    ]

    joint_moments = moments.of([*selected_features, target])
    scale = np.sqrt(np.diag(joint_moments.covariance)[:-1])
    correlations = joint_moments.covariance[:-1, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.solve(correlations, joint_moments.covariance[:-1, -1] / scale) / scale
    )
    intercept = joint_moments.mean[-1] - slopes @ joint_moments.mean[:-1]
    return LinearModel(
        list(features),
        float(intercept),
        dict(zip(selected_features, slopes.tolist(), strict=True)),
    )


def fit_linear(training: TrainingSet) -> LinearModel:
    """Fit OLS on the screened features. Reuses the moments computed during screening, so no rows are read."""
    return least_squares(training.moments, training.features, training.target)


class CoefficientEstimate(NamedTuple):
    """One term of an OLS fit. ``inflation`` is its variance inflation factor (VIF)."""

    term: str
    coefficient: float
    standard_error: float | None
    inflation: float | None


def estimates(training: TrainingSet) -> list[CoefficientEstimate]:
    """Return the ``fit_linear`` coefficients with classical standard errors, which assume independent rows.

    Standard errors are ``None`` when there are no residual degrees of freedom.
    """
    model = fit_linear(training)
    moments = training.moments.of(list(model.slopes))
    residual_dof = training.size - len(model.terms)
    scale = np.sqrt(np.diag(moments.covariance))
    inverse_corr = np.linalg.inv(moments.covariance / np.outer(scale, scale))
    scaled_mean = moments.mean / scale
    unscaled_variances = (
        np.array(
            [
                1 + scaled_mean @ inverse_corr @ scaled_mean,
                *np.diag(inverse_corr) / scale**2,
            ]
        )
        / training.size
    )
    std_errors = [None] * len(unscaled_variances)
    if residual_dof > 0:
        [(rss,)] = (
            model.predict(training.rows)
            .selectExpr(f"sum(pow(predicted - {training.target}, 2))")
            .collect()
        )
        std_errors = np.sqrt(unscaled_variances * rss / residual_dof).tolist()
    return list(
        map(
            CoefficientEstimate,
            model.terms,
            model.terms.values(),
            std_errors,
            [None, *np.diag(inverse_corr).tolist()],
        )
    )


def with_group_regression(
    rows: DataFrame,
    group_cols: Sequence[str],
    x: str,
    z: str,
    target: str,
    train_filter: str,
) -> DataFrame:
    """Regress ``target`` on two features per group, training on the rows matching the SQL predicate ``train_filter``.

    Adds the group's ``intercept``, ``x_slope`` and ``z_slope`` to every row, along with ``predicted``. These are
    null if the group has fewer than three training rows, a constant feature, or nearly collinear features.
    Intended for many groups of bounded size, such as the weekly rows of each area.
    """

    def window_agg(agg_func: str, *columns: str) -> Column:
        arguments = ", ".join(f"if({train_filter}, {name}, NULL)" for name in columns)
        return expr(f"{agg_func}({arguments})").over(Window.partitionBy(*group_cols))

    x_varies, z_varies = (
        has_variance(
            expr(f"if({train_filter}, {name}, NULL)"), Window.partitionBy(*group_cols)
        )
        for name in (x, z)
    )
    moments = {
        "_varied": x_varies & z_varies,
        "_n": window_agg("count", target),
        "_mean_x": window_agg("avg", x),
        "_mean_z": window_agg("avg", z),
        "_mean_y": window_agg("avg", target),
        "_xx": window_agg("var_pop", x),
        "_zz": window_agg("var_pop", z),
        "_xz": window_agg("covar_pop", x, z),
        "_xy": window_agg("covar_pop", x, target),
        "_zy": window_agg("covar_pop", z, target),
    }
    is_solvable = f"_n >= 3 AND _varied AND _xx * _zz > 0 AND _xz * _xz <= {MAX_SQUARED_CORRELATION}D * _xx * _zz"
    return (
        rows.withColumns(moments)
        .selectExpr("*", f"if({is_solvable}, _xx * _zz - _xz * _xz, NULL) AS _volume")
        .selectExpr(
            "*",
            "(_xy * _zz - _zy * _xz) / _volume AS x_slope",
            "(_zy * _xx - _xy * _xz) / _volume AS z_slope",
        )
        .selectExpr("*", "_mean_y - x_slope * _mean_x - z_slope * _mean_z AS intercept")
        .selectExpr("*", f"intercept + x_slope * {x} + z_slope * {z} AS predicted")
        .drop("_volume", *moments)
    )
