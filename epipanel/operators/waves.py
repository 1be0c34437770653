"""Segment a smooth, non-negative series into waves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
)

MIN_PROMINENCE = 0.05


def _descent(side_expr: str, value_col: str, stop_operator: str) -> Column:
    """Return the largest drop along ``side_expr`` before it passes ``value_col``, or the drop to 0 if it never does."""
    return expr(f"""aggregate(
            {side_expr},
            struct({value_col} AS lowest, false AS passed),
            (walk, v) -> if(
                walk.passed, walk, struct(least(walk.lowest, v) AS lowest, v {stop_operator} {value_col} AS passed)),
            walk -> {value_col} - if(walk.passed, walk.lowest, 0))""")


def with_waves(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    min_prominence: float = MIN_PROMINENCE,
) -> DataFrame:
    """Add a 1-based ``wave`` number to each row. An all-zero series has no waves and returns no rows.

    Each wave contains a peak whose prominence (the smallest descent needed to reach a higher point) is
    at least ``min_prominence`` times the series' maximum. It ends at the trough before the next peak.
    ``df`` is a fitted curve with one row per group and step, so its groups have a small, fixed size.
    """
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(order_col)
    with_neighbours = df.withColumns(
        {
            "_before": collect_list(value_col).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_after": collect_list(value_col).over(
                ordered_window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "_top": F.max(value_col).over(group_window),
        }
    )
    # Ties go to the earliest point, so an equal value stops the scan only on the left side.
    prominence = least(
        _descent("reverse(_before)", value_col, ">="),
        _descent("_after", value_col, ">"),
    )
    on_slope = expr(
        f"(try_element_at(_before, -1) >= {value_col} OR try_element_at(_after, 1) > {value_col}) IS TRUE"
    )
    with_peaks = with_neighbours.withColumn(
        "_peak", ~on_slope & (prominence >= col("_top") * min_prominence)
    ).filter("_top > 0")
    with_peak_counts = with_peaks.withColumns(
        {
            "_passed": count_if("_peak").over(ordered_window),
            "_peaks": count_if("_peak").over(group_window),
        }
    )
    trough = F.min(struct(value_col, order_col)).over(
        Window.partitionBy(*group_cols, "_passed")
    )[order_col]
    wave = greatest(
        lit(1), least(col("_passed") + (col(order_col) > trough).cast("int"), "_peaks")
    )
    return with_peak_counts.select(*df.columns, wave.cast("int").alias("wave"))
