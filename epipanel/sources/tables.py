"""Readers for the Parquet input tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources import schemas
from epipanel.sources.feeds import FEEDS, Feed


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns, because aggregates skip nulls but propagate NaN."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return nan_to_null(
        spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{tables_dir}/{name}.parquet"
        )
    )


@dataclass(frozen=True)
class Inputs:
    """Provides input tables by name, independent of storage location and format."""

    table: Callable[[str], DataFrame]

    @classmethod
    def from_parquet(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(lambda name: read_table(spark, tables_dir, name))

    def feeds(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the raw DataFrame for each feed."""
        return {feed: self.table(feed.name) for feed in feeds}
