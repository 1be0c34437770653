"""Single-feed queries: type casting, validation, weekly aggregation and latest-record snapshots."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.jobs.hospital_reports import upsert_hospital_reports
from epipanel.jobs.ingest import ingest_feeds
from epipanel.plans import records
from epipanel.runtime import new_scratch_dir
from epipanel.sources.feeds import CASE_FEED, DEATH_FEED, HOSPITAL_FEED, VACCINE_FEED
from epipanel.sources.tables import Inputs, read_table


def typed_hospital_records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse hospital reports into dates, calendar keys and numbers; unparseable values become null."""
    return records.hospital_records(read_table(spark, tables, HOSPITAL_FEED.name))


def weekly_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Sum reported cases by area, epi-week and calendar month."""
    return records.reported_week_totals(
        Inputs.from_parquet(spark, tables).feeds([CASE_FEED])
    )


def weekly_hospital(spark: SparkSession, tables: str) -> DataFrame:
    """Sum admissions, occupied beds and ICU beds by area, epi-week and calendar month."""
    return records.reported_week_totals(
        Inputs.from_parquet(spark, tables).feeds([HOSPITAL_FEED])
    )


def weekly_vaccination(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate doses and mean coverage by area, reported week and calendar month, using the administration date."""
    return records.reported_week_totals(
        Inputs.from_parquet(spark, tables).feeds([VACCINE_FEED])
    )


def conform_deaths(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the death feed, key it by its reported week number, and drop the national total."""
    return records.conformed_deaths(read_table(spark, tables, DEATH_FEED.name))


def vaccination_carry_forward(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill vaccination coverage for each area and week, where the panel would zero-fill missing values."""
    return records.coverage_by_week(read_table(spark, tables, VACCINE_FEED.name))


def feed_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and store the four feeds, then count records by validation result and month received."""
    return ingest_feeds(spark, tables, new_scratch_dir(spark, "ingest"))


def latest_hospital_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the hospital feed in yearly batches and return the latest report for each site and day."""
    return upsert_hospital_reports(
        spark, tables, new_scratch_dir(spark, "hospital-reports")
    )
