"""Feature screening: detect near-zero-variance and linearly dependent features (Kuhn 2008)."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from epipanel.functions.numeric import round_for_comparison
from epipanel.operators.moments import (
    Moments,
    compute_group_moments,
    relative_residual_norms,
)
from epipanel.runtime import create_summary_df

# A feature has near-zero variance if the frequency ratio of its two most common values exceeds 95/5
# and its distinct count is at most 10% of the row count.
MAX_FREQUENCY_RATIO = 19
MIN_DISTINCT_PERCENT = 10

KEPT = "kept"
NEAR_ZERO_VARIANCE = "near_zero_variance"
DEPENDENT = "dependent"


def near_zero_variance(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``distinct_values``, ``freq_ratio`` and ``flagged`` per group and ``feature``.

    Expects complete rows. The top two frequencies come from a histogram of the value counts, which avoids
    ranking the values. The histogram is small: n rows have at most sqrt(2n) distinct counts.
    """
    keys = [*group_cols, "feature"]
    long_df = df.unpivot(list(group_cols), list(features), "feature", "value")
    value_counts = long_df.groupBy(*keys, round_for_comparison(col("value"))).agg(
        count("*").alias("times")
    )
    count_histogram = value_counts.groupBy(*keys, "times").agg(
        count("*").alias("values")
    )
    summary = (
        count_histogram.withColumn(
            "most", F.max("times").over(Window.partitionBy(*keys))
        )
        .groupBy(*keys)
        .agg(
            expr("sum(times * values) AS n"),
            expr("sum(values) AS distinct_values"),
            expr(
                "max(times) / max(if(times < most OR values > 1, times, NULL)) AS freq_ratio"
            ),
        )
    )
    is_imbalanced = f"freq_ratio > {MAX_FREQUENCY_RATIO} AND 100 * distinct_values <= {MIN_DISTINCT_PERCENT} * n"
    return summary.selectExpr(
        "*", f"distinct_values = 1 OR ({is_imbalanced}) AS flagged"
    )


def linear_dependencies(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the ``residual_share`` given the preceding features, and a ``dependent`` flag, per group and ``feature``.

    The features are not centred, so ``a + 1`` is not a linear combination of ``a``.
    """
    report_rows = [
        (*group, feature, share, share == 0)
        for group, moments in compute_group_moments(df, group_cols, features).items()
        for feature, share in zip(
            features, relative_residual_norms(moments.uncentred).tolist(), strict=True
        )
    ]
    key_schema = "".join(
        f"{name} {dtype}, " for name, dtype in df.select(*group_cols).dtypes
    )
    return create_summary_df(
        df.sparkSession,
        report_rows,
        f"{key_schema}feature string, residual_share double, dependent boolean",
    )


def classify_features(
    features: Sequence[str], flagged: Collection[str], moments: Moments
) -> dict[str, str]:
    """Return each feature's status, excluding ``flagged`` ones first, then linear combinations of earlier kept ones."""
    candidates = [name for name in features if name not in flagged]
    shares = relative_residual_norms(moments.of(candidates).uncentred)
    statuses = dict.fromkeys(features, NEAR_ZERO_VARIANCE)
    return statuses | {
        name: KEPT if share > 0 else DEPENDENT
        for name, share in zip(candidates, shares, strict=True)
    }
