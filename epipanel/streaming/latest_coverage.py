"""Latest vaccination coverage per area. A late-arriving older record never overwrites a newer one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from epipanel.operators.keys import max_row_per_key
from epipanel.plans.records import coverage_readings
from epipanel.sources.feeds import VACCINE_FEED
from epipanel.sources.stored_table import PartitionedTable
from epipanel.streaming.inbox import FileStreamSource, start_merge_stream

_SCHEMA = "state string, as_of date, received_at timestamp_ntz, vacc_pct double, boost_pct double, bucket int"
_NUM_BUCKETS = 4


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SCHEMA, "bucket", _get_latest_readings)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest = max_row_per_key(
        readings, ["state"], ["as_of", "received_at", "vacc_pct", "boost_pct"]
    )
    return latest.withColumn("bucket", pmod(F.hash("state"), lit(_NUM_BUCKETS)))


def start_latest_coverage(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each area's latest reading by date, breaking ties by latest arrival, then highest coverage."""
    readings = coverage_readings(inbox.stream(spark, VACCINE_FEED.name)).selectExpr(
        "area AS state",
        "day AS as_of",
        "received_at",
        "series_complete_pct AS vacc_pct",
        "bivalent_booster_pct AS boost_pct",
    )
    return start_merge_stream(_open_table(spark, output), readings, interval)


def read_latest_coverage(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest coverage for every area ingested so far."""
    return (
        _open_table(spark, output)
        .read()
        .select("state", "as_of", "vacc_pct", "boost_pct")
    )
