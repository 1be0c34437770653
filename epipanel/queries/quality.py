"""Data quality queries for feed completeness, consistency and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans import quality
from epipanel.sources.downloads import from_downloads
from epipanel.sources.feeds import DEATH_FEED, FEEDS, HOSPITAL_FEED
from epipanel.sources.tables import Inputs, read_table


def feed_json_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the completeness of each string field in the downloaded JSON responses."""
    feed_names = [feed.name for feed in FEEDS]
    return from_downloads(
        spark, tables, feed_names, lambda inputs: quality.field_profile(inputs.feeds())
    )


def epi_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Return each date in the feeds with its epi-year, epi-week, week-ending Saturday and record count."""
    return quality.feed_calendar(Inputs.from_parquet(spark, tables).feeds())


def feed_panel_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each feed with the panel, reporting losses from unmatched keys, bad dates and month boundaries."""
    return quality.reconciliation(Inputs.from_parquet(spark, tables))


def week_number_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find reported week numbers that do not match the record date, which assigns records to the wrong week."""
    feeds_with_week_field = [feed for feed in FEEDS if feed.week_field]
    return quality.week_number_mismatches(
        Inputs.from_parquet(spark, tables).feeds(feeds_with_week_field)
    )


def repeated_death_weeks(spark: SparkSession, tables: str) -> DataFrame:
    """Find area-weeks with multiple records in the death feed, distinguishing duplicates from revisions."""
    return quality.repeated_death_weeks(read_table(spark, tables, DEATH_FEED.name))


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of consecutive weeks with no records for an area, which appear as zeros in the panel."""
    return quality.reporting_gaps(Inputs.from_parquet(spark, tables).feeds())


def unmatched_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Find feed area keys that are missing from the dimension table and suggest a likely match for each."""
    return quality.unmatched_areas(Inputs.from_parquet(spark, tables))


def approx_feed_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct hospital sites and areas reporting per week and year, to detect drops in coverage."""
    return quality.site_coverage(read_table(spark, tables, HOSPITAL_FEED.name))


def approx_reporting_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each feed's reporting delay, to determine when a week's data is complete."""
    return quality.reporting_delay(Inputs.from_parquet(spark, tables).feeds())
