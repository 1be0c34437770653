"""Queries for area populations, regions and the area-by-week grid."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans import areas
from epipanel.sources.downloads import from_downloads
from epipanel.sources.tables import Inputs


def population_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the wide census CSV into each listed area's code and population per year."""
    return from_downloads(
        spark, tables, ["population_estimates"], areas.population_by_year
    )


def region_members(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the nested region JSON into each region's member areas, shortening long region names."""
    return from_downloads(spark, tables, ["region_docs"], areas.region_members)


def population_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Return the code, population and region per area and year, from the census CSV and the region JSON."""
    return from_downloads(
        spark,
        tables,
        ["population_estimates", "region_docs"],
        areas.population_dimension,
    )


def population_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per area and study week, with the population for that week's epi-year."""
    return areas.weekly_grid(areas.area_years(Inputs.from_parquet(spark, tables)))
