"""Training sets, with the feature screening results and statistics computed before any model is fitted."""

import math
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

from epipanel.operators.moments import Moments, compute_group_moments
from epipanel.operators.screening import KEPT, near_zero_variance, classify_features
from epipanel.runtime import run_concurrently

ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation used to standardize each feature."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    def columns(self) -> dict[str, Column]:
        """Return a standardized column expression for each feature, keyed by name."""
        feature_stats = zip(self.features, self.means, self.deviations, strict=True)
        return {
            name: expr(f"({name} - {mean!r}D) / {stddev!r}D")
            for name, mean, stddev in feature_stats
        }


@dataclass(frozen=True)
class TrainingSet:
    """Rows without missing values, uniquely identified by ``keys``, with their screening results and moments.

    This is the only data available to a model during fitting, which prevents leakage from the test set.
    """

    rows: DataFrame
    keys: Sequence[str]
    target: str
    verdicts: dict[str, str]
    moments: Moments
    seed: int

    @property
    def features(self) -> list[str]:
        """The features that passed screening, in their original order."""
        return [name for name, status in self.verdicts.items() if status == KEPT]

    @property
    def size(self) -> int:
        return self.moments.n

    @property
    def target_mean(self) -> float:
        return self.moments.of([self.target]).mean.item()

    def scaling(self, features: Sequence[str] | None = None) -> Scaling:
        """Return the standardization parameters for ``features``, defaulting to all that passed screening."""
        moments = self.moments.of(self.features if features is None else features)
        return Scaling(
            list(moments.columns), moments.mean.tolist(), moments.deviation.tolist()
        )


def assign_random_buckets(
    keys: Sequence[str], num_rows: int, seed: int
) -> tuple[Column, WindowSpec]:
    """Hash about ``num_rows`` rows into buckets of bounded size.

    Return the bucket ID column and a window that orders each bucket randomly. Both depend only on the keys and
    the seed, so a recomputed partition gets the same assignment.
    """
    row_hash = xxhash64(lit(seed), *keys)
    bucket = pmod(row_hash, lit(max(1, math.ceil(num_rows / ROWS_PER_BUCKET))))
    return bucket, Window.partitionBy(bucket).orderBy(row_hash, *keys)


class Model(Protocol):
    """A fitted regressor."""

    @property
    def features(self) -> Sequence[str]:
        """The columns required by ``predict``. They must not contain nulls."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with a ``predicted`` column added."""

    def save(self, path: str) -> dict[str, Any]:
        """Write any large artifacts to the new directory ``path`` and return the remaining state as a JSON document."""


Fitter = Callable[[TrainingSet], Model]


def build_training_sets(
    rows: DataFrame,
    group_col: str,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    seed: int,
) -> dict[Hashable, TrainingSet]:
    """Build a training set per ``group_col`` value, screening features and computing moments in two shared passes.

    ``rows`` must have no missing values. It is read by both passes and by every fit, so it should be materialized.
    """
    low_variance_df = (
        near_zero_variance(rows, [group_col], features)
        .filter("flagged")
        .select(group_col, "feature")
    )
    flagged, moments_by_group = run_concurrently(
        rows.sparkSession,
        [
            low_variance_df.collect,
            lambda: compute_group_moments(rows, [group_col], [*features, target]),
        ],
    )
    training_sets = {}
    for (group_key,), moments in sorted(moments_by_group.items()):
        statuses = classify_features(
            features, {name for group, name in flagged if group == group_key}, moments
        )
        training_sets[group_key] = TrainingSet(
            rows.filter(col(group_col) == group_key),
            keys,
            target,
            statuses,
            moments,
            seed,
        )
    return training_sets


def feature_array(columns: Sequence[Column | str]) -> Column:
    """Combine features into one array column. With no features, use a constant so that all rows are identical."""
    return array(*columns) if columns else array(lit(0.0))
