"""Backfill queries that replay archived tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from epipanel.jobs.scoring import train_models
from epipanel.models.linear import fit_linear
from epipanel.plans.features import WEEKLY
from epipanel.runtime import new_scratch_dir
from epipanel.sources.feeds import (
    CASE_FEED,
    DEATH_FEED,
    FEEDS,
    HOSPITAL_FEED,
    VACCINE_FEED,
)
from epipanel.streaming.distinct_cases import read_distinct_cases, start_distinct_cases
from epipanel.streaming.excess_deaths import read_excess_deaths, start_excess_deaths
from epipanel.streaming.hospital_totals import (
    read_hospital_totals,
    start_hospital_totals,
)
from epipanel.streaming.inbox import replayed
from epipanel.streaming.latest_coverage import (
    read_latest_coverage,
    start_latest_coverage,
)
from epipanel.streaming.live_panel import read_live_panel, start_live_panel
from epipanel.streaming.model_scoring import (
    MODEL_NAME,
    read_scored_weeks,
    start_model_scoring,
)


def stream_weekly_hospital(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly hospital totals per area, accumulated batch by batch."""
    output_dir = new_scratch_dir(spark, "hospital-totals")
    with replayed(spark, tables, HOSPITAL_FEED.name) as [inbox]:
        start_hospital_totals(spark, inbox, output_dir).awaitTermination()
    return read_hospital_totals(spark, output_dir)


def stream_distinct_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate case records across micro-batches."""
    output_dir = new_scratch_dir(spark, "distinct-cases")
    with replayed(spark, tables, CASE_FEED.name) as [inbox]:
        start_distinct_cases(spark, inbox, output_dir).awaitTermination()
    return read_distinct_cases(spark, output_dir)


def stream_excess_deaths(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly excess deaths per area, from the latest revision of every count."""
    output_dir = new_scratch_dir(spark, "excess-deaths")
    with replayed(spark, tables, DEATH_FEED.name) as [inbox]:
        start_excess_deaths(spark, inbox, output_dir).awaitTermination()
    return read_excess_deaths(spark, output_dir)


def stream_latest_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest vaccination coverage for each area, regardless of arrival order."""
    output_dir = new_scratch_dir(spark, "latest-coverage")
    with replayed(spark, tables, VACCINE_FEED.name) as [inbox]:
        start_latest_coverage(spark, inbox, output_dir).awaitTermination()
    return read_latest_coverage(spark, output_dir)


def stream_panel_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Build the whole-week panel by upserting micro-batches from the four feeds."""
    output_dir = new_scratch_dir(spark, "live-panel")
    feed_names = [feed.name for feed in FEEDS]
    with replayed(spark, tables, *feed_names) as inboxes:
        start_live_panel(
            spark, dict(zip(feed_names, inboxes)), tables, output_dir
        ).awaitTermination()
    return read_live_panel(spark, output_dir)


def stream_model_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score each panel week from the test year onward as it arrives, using the saved weekly linear model."""
    run_dir = new_scratch_dir(spark, "model-scoring")
    if train_models(
        spark,
        tables,
        f"{run_dir}/models",
        frequency=WEEKLY,
        models={MODEL_NAME: fit_linear},
    ).models:
        with replayed(spark, tables, "area_weeks") as [inbox]:
            start_model_scoring(
                spark, inbox, f"{run_dir}/models", f"{run_dir}/scores"
            ).awaitTermination()
    return read_scored_weeks(spark, f"{run_dir}/scores")
