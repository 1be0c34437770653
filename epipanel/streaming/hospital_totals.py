"""Weekly hospital totals per area, kept current however late the reports come."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.calendar import week_ending
from epipanel.plans.records import parse_records, weekly_aggregate
from epipanel.sources.feeds import HOSPITAL_FEED
from epipanel.sources.stored_table import PartitionedTable
from epipanel.streaming.inbox import FileStreamSource, start_merge_stream

_SCHEMA = "state string, week_end date, records bigint, new_hosp double, total_hosp double, icu_hosp double, year int"


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SCHEMA, "year", _aggregate_totals)


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    agg_exprs = (weekly_aggregate(measure) for measure in HOSPITAL_FEED.measures)
    totals = rows.groupBy("state", "week_end").agg(
        F.sum("records").alias("records"), *agg_exprs
    )
    return totals.withColumn("year", year("week_end"))


def start_hospital_totals(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that adds each batch of hospital reports to the stored totals by area and week."""
    reports = parse_records(
        inbox.stream(spark, HOSPITAL_FEED.name), HOSPITAL_FEED
    ).select(
        col("area").alias("state"),
        week_ending("day").alias("week_end"),
        lit(1).alias("records"),
        *HOSPITAL_FEED.measure_names,
    )
    return start_merge_stream(
        _open_table(spark, output),
        reports.dropna(subset=["state", "week_end"]),
        interval,
    )


def read_hospital_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return the current hospital totals by area and week."""
    return _open_table(spark, output).read().drop("year")
