"""Deduplicate the case feed, in which overlapping downloads redeliver records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.calendar import week_ending
from epipanel.functions.parsing import parse_date, parse_number
from epipanel.operators.keys import null_safe_join
from epipanel.runtime import materialize
from epipanel.sources.feeds import CASE_FEED
from epipanel.sources.stored_table import PartitionedTable
from epipanel.streaming.inbox import FileStreamSource, start_merge_stream

_NULL_DATE_PARTITION = 0


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        f"{CASE_FEED.text_schema}, week_end date, cases double, year int",
        "year",
    )


def start_distinct_cases(
    spark: SparkSession,
    inbox: FileStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends case records to a table, deduplicated on their raw text fields.

    The stored table serves as the deduplication state, and each batch is anti-joined against only the affected weeks. A
    streaming ``dropDuplicates`` would duplicate that data in the state store, and would cause skew by sending every
    copy of a heavily duplicated record to the same task.
    """
    table = _open_table(spark, output)
    parsed_columns = {
        "week_end": week_ending(parse_date("start_date")),
        "cases": parse_number("new_cases"),
    }
    year = coalesce(F.year("week_end"), lit(_NULL_DATE_PARTITION))

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        records = materialize(
            batch_df.distinct().withColumns(parsed_columns).withColumn("year", year)
        )
        # Safe to collect: the number of distinct weeks is bounded by the calendar.
        years, weeks = records.select(
            collect_set("year"), collect_set("week_end")
        ).first()
        is_affected = col("year").isin(years) & (
            col("week_end").isin(weeks) | isnull("week_end")
        )
        return null_safe_join(
            records,
            table.read().filter(is_affected),
            CASE_FEED.text_fields,
            "left_anti",
        )

    return start_merge_stream(
        table,
        inbox.stream(spark, CASE_FEED.name).select(CASE_FEED.text_fields),
        interval,
        deduplicate_batch,
    )


def read_distinct_cases(spark: SparkSession, output: str) -> DataFrame:
    """Return the deduplicated records ingested so far, with raw and parsed columns."""
    return _open_table(spark, output).read().drop("year")
