"""Regression metrics over ``actual`` and ``predicted`` columns, each computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bround, col, count, expr, when

from epipanel.functions.numeric import safe_corr, root_mean_square, has_variance


def with_errors(predictions_df: DataFrame) -> DataFrame:
    """Add ``residual`` (positive for an overestimate) and its absolute value, ``abs_error``."""
    return predictions_df.selectExpr(
        "*", "predicted - actual AS residual", "abs(predicted - actual) AS abs_error"
    )


def regression_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``mape``, ``mape_nonzero`` and ``r2`` per group.

    ``mape`` is infinite if any actual of 0 has a nonzero prediction; ``mape_nonzero`` excludes actuals of 0.
    ``r2`` is relative to the group mean, may be negative, and is null if the actuals are constant.
    """
    r2 = expr("1 - try_divide(avg(residual * residual), var_pop(actual))")
    return (
        with_errors(predictions_df)
        .withColumn("relative", expr("abs(try_divide(residual, actual))"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            root_mean_square(col("residual")).alias("rmse"),
            avg("abs_error").alias("mae"),
            expr(
                "100 * avg(if(actual = 0 AND predicted != 0, double('Infinity'), relative)) AS mape"
            ),
            expr("100 * avg(relative) AS mape_nonzero"),
            when(has_variance("actual"), r2).alias("r2"),
        )
    )


def fit_summary(
    predictions_df: DataFrame, group_cols: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute ``n``, the squared correlation ``r2_corr`` and ``rmse`` per group, rounded for chart labels.

    Unlike ``r2``, the squared correlation is insensitive to a constant bias.
    """
    return predictions_df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        bround(safe_corr("actual", "predicted") ** 2, decimals).alias("r2_corr"),
        bround(root_mean_square(expr("predicted - actual")), decimals).alias("rmse"),
    )
