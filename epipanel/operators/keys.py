"""Join and validation helpers for null, duplicate or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from epipanel.runtime import materialize, materialize_and_count

# A key is hot if it reaches both this row count and this fraction of all rows.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SHARE = 0.002

_SAMPLED_PER_HOT_KEY = 200


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. The output key columns come from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _has_hot_key(rows: DataFrame, keys: Sequence[str], count: int) -> bool:
    """Estimate from a sample whether any key has too many rows for one task. Affects only the plan, not the result."""
    threshold = max(HOT_KEY_ROWS, count * HOT_KEY_SHARE)
    if count < threshold:
        return False
    sample_df = (
        rows.select(*keys)
        .sample(min(1.0, _SAMPLED_PER_HOT_KEY / threshold), seed=0)
        .dropna()
    )
    return (
        not sample_df.groupBy(*keys)
        .count()
        .filter(f"count >= {_SAMPLED_PER_HOT_KEY}")
        .isEmpty()
    )


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``, handling key skew in ``right``.

    The more expensive ``splittable_left_join`` is used only if a hot key is detected. The merge hints prevent a
    broadcast join, since Spark underestimates the size of generated rows.
    """
    keys = list(keys)
    right, right_count = materialize_and_count(right)
    if not _has_hot_key(right, keys, right_count):
        return left.join(right.hint("merge"), keys, "left")
    return splittable_left_join(materialize(left).hint("merge"), right, keys)


def splittable_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``, handling key skew on either side. Both inputs are scanned twice.

    Adaptive query execution can split skewed partitions on both sides of an inner join, but only on the left side
    of a left join. The result is therefore the union of an inner join and an anti-join for the unmatched rows.
    """
    unmatched_df = left.join(right.select(*keys).distinct(), list(keys), "left_anti")
    return left.join(right, list(keys)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*order)).alias("winner"))
        .select(*keys, "winner.*")
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example duplicate if ``keys`` are not unique."""
    duplicate = rows.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"key {tuple(keys)} is not unique: {duplicate.asDict()}")


def require_columns(rows: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of ``required_cols`` is missing from ``rows``."""
    missing_cols = [name for name in required_cols if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"input lacks the column(s) {', '.join(missing_cols)}")
