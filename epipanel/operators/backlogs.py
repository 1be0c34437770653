"""Detect and redistribute reporting backlogs: runs of zero-count weeks followed by a catch-up spike."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    last,
    row_number,
    struct,
    when,
)

# If the preceding week's count is below this threshold, a run of zeros may be genuine.
MIN_LEVEL = 10


def redistribute_backlogs(
    weekly_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    min_level: float = MIN_LEVEL,
) -> DataFrame:
    """Add ``adjusted``, which spreads each backlog evenly over its weeks, and a ``backlog`` flag for those weeks.

    A backlog is ``k`` consecutive zero-count weeks plus the closing week that follows. The preceding week must report
    at least ``min_level``, and the closing week more than ``1 + k / 2`` times the preceding count. A missing or null
    week disqualifies the run. Totals are preserved. ``weekly_df`` has one row per entity and ``week_end``, so each
    window partition is bounded by the number of calendar weeks.
    """
    week_window = Window.partitionBy(*group_cols).orderBy("week_end")
    numbered_df = weekly_df.withColumn("_row", row_number().over(week_window))
    nonzero_week = when(
        ~col(value_col).eqNullSafe(0),
        struct("_row", "week_end", col(value_col).alias("count")),
    )
    # Use lead() with the same ordering to avoid a second sort, which would buffer all of a task's rows again.
    boundaries_df = numbered_df.withColumn("_own", nonzero_week).withColumns(
        {
            "_before": last("_own", True).over(
                week_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_closing": coalesce(
                "_own", expr("lead(_own) IGNORE NULLS").over(week_window)
            ),
        }
    )
    preceding = col("_before")
    closing = col("_closing")
    zero_weeks = closing["_row"] - preceding["_row"] - 1
    is_contiguous = datediff(closing["week_end"], preceding["week_end"]) == 7 * (
        zero_weeks + 1
    )
    is_spike = (preceding["count"] >= min_level) & (
        closing["count"] > preceding["count"] * (1 + zero_weeks / 2)
    )
    is_backlog = ((zero_weeks >= 1) & is_contiguous & is_spike).eqNullSafe(True)
    adjusted = when(is_backlog, closing["count"] / (zero_weeks + 1)).otherwise(
        col(value_col)
    )
    return boundaries_df.select(
        *weekly_df.columns, adjusted.alias("adjusted"), is_backlog.alias("backlog")
    )
