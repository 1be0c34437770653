"""Weekly excess deaths per area, kept current as counts arrive and are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, year
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.calendar import epi_week, week_ending
from epipanel.operators.keys import max_row_per_key
from epipanel.plans.descriptive import with_excess_deaths
from epipanel.plans.records import eligible_records
from epipanel.sources.feeds import DEATH_FEED
from epipanel.sources.stored_table import PartitionedTable
from epipanel.streaming.inbox import FileStreamSource, start_merge_stream
from epipanel.study import DEFAULT_STUDY, Study

_SCHEMA = "state_full string, week_end date, received_at timestamp_ntz, total_deaths double, year int"


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SCHEMA, "year", _get_latest_counts)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    latest = max_row_per_key(
        counts, ["state_full", "week_end"], ["received_at", "total_deaths"]
    )
    return latest.withColumn("year", year("week_end"))


def start_excess_deaths(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    interval: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingQuery:
    """Start a stream that upserts the most recently received death count for each area and study week."""
    counts = eligible_records(
        inbox.stream(spark, DEATH_FEED.name), DEATH_FEED, study
    ).select(
        col("area").alias("state_full"),
        week_ending("day").alias("week_end"),
        "received_at",
        "total_deaths",
    )
    is_valid = isnotnull("total_deaths") & col("week_end").between(
        study.first_week, study.last_week
    )
    return start_merge_stream(
        _open_table(spark, output),
        counts,
        interval,
        lambda batch_df: batch_df.filter(is_valid),
    )


def read_excess_deaths(
    spark: SparkSession, output: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The current counts with their expected and excess deaths.

    These are derived on reading, so revising one baseline week need not rewrite all of an area's years.
    """
    weekly_counts = (
        _open_table(spark, output).read().withColumn("epi_week", epi_week("week_end"))
    )
    excess = with_excess_deaths(weekly_counts, "state_full", study)
    return excess.select(
        "state_full", "week_end", "total_deaths", "expected_deaths", "excess_deaths"
    )
