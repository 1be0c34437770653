"""Single-pass means and covariances, and the correlations and linear dependence checks derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from epipanel.functions.numeric import FLOAT_TOLERANCE
from epipanel.runtime import create_summary_df

# Second moments give a squared norm to about 15 significant digits, so smaller residuals are rounding error.
DEPENDENCE_TOLERANCE = 3e-6

# Centring raw sums loses two digits of precision per factor of ten in the ratio of mean to standard deviation.
MAX_MEAN_IN_DEVIATIONS = 30


@dataclass(frozen=True)
class Moments:
    """Summary statistics over ``n`` rows without nulls. ``covariance`` is the population covariance (divisor ``n``)."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    covariance: np.ndarray

    def of(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns, in the order given."""
        indices = np.array([self.columns.index(name) for name in columns], dtype=int)
        stats = (
            self.mean[indices],
            self.lowest[indices],
            self.highest[indices],
            self.covariance[np.ix_(indices, indices)],
        )
        return Moments(tuple(columns), self.n, *stats)

    @property
    def deviation(self) -> np.ndarray:
        """The sample standard deviations; exactly 0 for a constant column or a single row."""
        return np.sqrt(np.diag(self.covariance) * self.n / max(self.n - 1, 1))

    @property
    def uncentred(self) -> np.ndarray:
        """The matrix of raw (uncentred) second moments."""
        return self.covariance + np.outer(self.mean, self.mean)


def symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order and including the diagonal."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _moment_aggregates(columns: Sequence[str], origin: np.ndarray) -> list[Column]:
    shifted = [
        f"({name} - {offset!r}D)"
        for name, offset in zip(columns, origin.tolist(), strict=True)
    ]
    exprs_by_alias = {
        "lowest": (f"min({name})" for name in columns),
        "highest": (f"max({name})" for name in columns),
        "sums": (f"sum({x})" for x in shifted),
        "products": (
            f"sum({x} * {y})" for x, y in combinations_with_replacement(shifted, 2)
        ),
    }
    array_aggs = (
        expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in exprs_by_alias.items()
    )
    return [expr("count(*) AS n"), *array_aggs]


def _moments_from_sums(
    agg_row: Row, columns: Sequence[str], origin: np.ndarray
) -> Moments:
    mins = np.array(agg_row.lowest)
    maxs = np.array(agg_row.highest)
    offset = np.array(agg_row.sums) / agg_row.n
    covariance = symmetric_matrix(
        agg_row.products, len(columns)
    ) / agg_row.n - np.outer(offset, offset)
    has_variance = (
        maxs - mins > FLOAT_TOLERANCE * np.maximum(abs(mins), abs(maxs))
    ) & (np.diag(covariance) > 0)
    return Moments(
        tuple(columns),
        agg_row.n,
        origin + offset,
        mins,
        maxs,
        covariance * np.outer(has_variance, has_variance),
    )


def compute_group_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of ``columns``, which must not contain nulls, for each group.

    One small matrix per group is collected to the driver, so keep the number of groups low.

    Raw sums of products stay within whole-stage codegen, unlike dozens of ``covar_pop`` calls. They lose precision
    when a column's mean is large relative to its spread, so such groups are aggregated again, centred on their means.
    """
    moments_by_group = {}
    zero_origin = np.zeros(len(columns))
    for agg_row in (
        df.groupBy(*group_cols)
        .agg(*_moment_aggregates(columns, zero_origin))
        .filter("n > 0")
        .collect()
    ):
        moments = _moments_from_sums(agg_row, columns, zero_origin)
        has_large_mean = (
            np.abs(moments.mean) > MAX_MEAN_IN_DEVIATIONS * moments.deviation
        )
        if np.any(has_large_mean & (moments.lowest < moments.highest)):
            group_df = df
            for name in group_cols:
                group_df = group_df.filter(col(name).eqNullSafe(agg_row[name]))
            moments = _moments_from_sums(
                group_df.agg(*_moment_aggregates(columns, moments.mean)).first(),
                columns,
                moments.mean,
            )
        moments_by_group[tuple(agg_row[name] for name in group_cols)] = moments
    return moments_by_group


def _cosine_similarities(gram_matrix: np.ndarray) -> np.ndarray:
    """Normalize inner products to cosine similarities, using 0 for columns with zero norm."""
    norms = np.sqrt(np.diag(gram_matrix))
    scale = np.outer(norms, norms)
    cosines = np.divide(gram_matrix, scale, out=np.zeros_like(scale), where=scale > 0)
    np.fill_diagonal(cosines, norms > 0)
    return cosines.clip(-1, 1)


def relative_residual_norms(gram_matrix: np.ndarray) -> np.ndarray:
    """Return each column's distance from the span of the preceding independent columns, relative to its norm.

    ``gram_matrix`` holds the columns' inner products. A linearly dependent column gets 0 and is excluded from the span.
    """
    residual_gram = _cosine_similarities(gram_matrix)
    relative_norms = np.zeros(len(residual_gram))
    for i in range(len(residual_gram)):
        pivot = residual_gram[i, i]
        if pivot >= DEPENDENCE_TOLERANCE**2:
            relative_norms[i] = np.sqrt(pivot)
            residual_gram = (
                residual_gram - np.outer(residual_gram[i], residual_gram[i]) / pivot
            )
    return relative_norms


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each ordered column pair as ``var1``, ``var2``, ``n`` and ``correlation``.

    Rows with a null in any of the columns are excluded from all pairs. Correlations with a constant column are null.
    """
    moments = compute_group_moments(df.dropna(subset=list(columns)), [], columns).get(
        ()
    )
    n, covariance = (
        (moments.n, moments.covariance)
        if moments
        else (0, np.zeros((len(columns), len(columns))))
    )
    matrix = _cosine_similarities(covariance).tolist()
    records = [
        (x, y, n, matrix[i][j] if matrix[i][i] and matrix[j][j] else None)
        for (i, x), (j, y) in product(enumerate(columns), repeat=2)
    ]
    return create_summary_df(
        df.sparkSession,
        records,
        "var1 string, var2 string, n bigint, correlation double",
    )
