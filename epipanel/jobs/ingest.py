"""Validate landed feeds, storing valid records with parsed types and quarantining invalid ones with a reason.

Each feed is read once and written once, partitioned by ``status``. Both partitions therefore commit together,
and every record ends up in exactly one of them.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from epipanel.functions.calendar import month_start
from epipanel.functions.parsing import is_blank
from epipanel.operators.reshape import union_with_label
from epipanel.plans.records import parse_records
from epipanel.runtime import (
    run_concurrently,
    repartition_small_scan,
    create_concurrent_writer_session,
)
from epipanel.sources.feeds import FEEDS, Feed
from epipanel.sources.reports import write_report
from epipanel.sources.tables import read_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def _validation_verdict(feed: Feed) -> Column:
    """Return the first validation error, or ``accepted``. Missing or negative numbers and unknown areas are valid."""
    has_bad_number = reduce(
        or_, (isnotnull(f"raw.{m.field}") & isnull(m.name) for m in feed.measures)
    )
    return (
        when(is_blank("area"), "no_area")
        .when(isnull("day"), "bad_date")
        .when(isnull("stated_week") if feed.week_field else lit(False), "bad_week")
        .when(has_bad_number, "bad_number")
        .otherwise(ACCEPTED)
    )


def validate(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse records and add ``verdict`` and ``status``. Quarantined records retain their text in the ``raw`` struct."""
    parsed_df = parse_records(raw.withColumn("raw", struct(*feed.text_fields)), feed)
    is_invalid = col("verdict") != ACCEPTED
    return parsed_df.withColumn("verdict", _validation_verdict(feed)).withColumns(
        {
            "raw": when(is_invalid, col("raw")),
            "status": when(is_invalid, QUARANTINED).otherwise(ACCEPTED),
        }
    )


def ingest_feeds(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Validate the four feeds, write them to ``<output>/<feed>/status=<status>`` and count verdicts per arrival month.

    Each run fully overwrites every feed's table, so reruns and restarts do not create duplicates.
    """
    writer_session = create_concurrent_writer_session(spark)

    def ingest_feed(feed: Feed) -> tuple[str, DataFrame]:
        validated_df = validate(
            repartition_small_scan(read_table(writer_session, tables, feed.name)), feed
        )
        write_report(validated_df, f"{output}/{feed.name}", partition_by=["status"])
        stored_df = spark.read.schema(validated_df.schema).parquet(
            f"{output}/{feed.name}"
        )
        return feed.name, stored_df.select(
            month_start("received_at").alias("received_month"), "verdict"
        )

    verdicts = union_with_label(
        dict(run_concurrently(spark, [partial(ingest_feed, feed) for feed in FEEDS])),
        "feed",
    )
    return verdicts.groupBy("feed", "received_month", "verdict").agg(
        count("*").alias("records")
    )


def read_accepted(spark: SparkSession, output: str, feed: Feed) -> DataFrame:
    """Read a feed's valid, parsed records."""
    accepted_df = spark.read.parquet(f"{output}/{feed.name}").filter(
        col("status") == ACCEPTED
    )
    return accepted_df.drop("raw", "verdict", "status")


def read_quarantine(spark: SparkSession, output: str, feed: Feed) -> DataFrame:
    """Read a feed's quarantined records with their raw text and ``verdict``."""
    quarantined_df = spark.read.parquet(f"{output}/{feed.name}").filter(
        col("status") == QUARANTINED
    )
    raw_columns = (
        f"raw.{name}" if name in feed.text_fields else name for name, _ in feed.fields
    )
    return quarantined_df.select(*raw_columns, "received_at", "verdict")
