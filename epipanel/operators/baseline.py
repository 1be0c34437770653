"""Seasonal baselines, and the excess of observed over expected values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
)

from epipanel.functions.numeric import round_half_even
from epipanel.operators.keys import null_safe_join


def _season_totals(
    history_df: DataFrame, group_cols: Sequence[str], season_col: str, value_col: str
) -> DataFrame:
    return history_df.groupBy(*group_cols, season_col).agg(
        count(value_col).alias("n"), F.sum(value_col).alias("total")
    )


def seasonal_baseline(
    history_df: DataFrame, group_cols: Sequence[str], season_col: str, value_col: str
) -> DataFrame:
    """Return the non-null count ``n``, ``season_mean`` and all-season ``entity_mean`` per entity and season."""
    entity_window = Window.partitionBy(*group_cols)
    return _season_totals(history_df, group_cols, season_col, value_col).select(
        *group_cols,
        season_col,
        "n",
        try_divide("total", "n").alias("season_mean"),
        try_divide(
            F.sum("total").over(entity_window), F.sum("n").over(entity_window)
        ).alias("entity_mean"),
    )


def with_excess(
    df: DataFrame,
    group_cols: Sequence[str],
    season_col: str,
    value_col: str,
    in_baseline: Column,
) -> DataFrame:
    """Add ``expected`` (the seasonal baseline mean, falling back to the entity mean) and the rounded ``excess``.

    Each entity's seasonal means are collected into a small map column, so ``df`` needs one join instead of two.
    """
    season_totals_df = _season_totals(
        df.filter(in_baseline & isnotnull(value_col)), group_cols, season_col, value_col
    )
    baselines_df = season_totals_df.groupBy(*group_cols).agg(
        map_from_entries(
            collect_list(struct(season_col, try_divide("total", "n")))
        ).alias("_season_means"),
        try_divide(F.sum("total"), F.sum("n")).alias("_entity_mean"),
    )
    return (
        null_safe_join(df, baselines_df, group_cols, "left")
        .withColumn(
            "expected",
            coalesce(try_element_at("_season_means", season_col), "_entity_mean"),
        )
        .withColumn("excess", round_half_even(col(value_col) - col("expected")))
        .drop("_season_means", "_entity_mean")
    )
