"""Helpers for unioning DataFrames and unpivoting from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_label: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def unpivot_years(
    df: DataFrame, id_cols: Sequence[str], prefix: str, value_col: str
) -> DataFrame:
    """Unpivot the ``<prefix><year>`` columns into rows of ``id_cols``, ``year`` and ``value_col``, keeping nulls."""
    year_by_col = {
        name: name.removeprefix(prefix)
        for name in df.columns
        if name.startswith(prefix)
    }
    if not year_by_col:
        raise ValueError(f"no column starts with {prefix!r}")
    long_df = df.withColumnsRenamed(year_by_col).unpivot(
        list(id_cols), list(year_by_col.values()), "year", value_col
    )
    return long_df.withColumn("year", col("year").cast("int"))
