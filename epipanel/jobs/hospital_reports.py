"""Maintain a table of the latest hospital report per site and day, deduplicating restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, year

from epipanel.functions.calendar import quarter_start
from epipanel.plans.records import parse_records
from epipanel.runtime import repartition_small_scan, temporary_folder
from epipanel.sources.feeds import HOSPITAL_FEED
from epipanel.sources.reports import write_report
from epipanel.sources.stored_table import LoadId, PartitionedTable, content_checksum
from epipanel.sources.tables import read_table

KEY_COLUMNS = ["jurisdiction", "site_id", "day"]
MISSING_KEY_LOAD = "unkeyed"

_SCHEMA = (
    "jurisdiction string, site_id bigint, day date, new_hosp double, total_hosp double, icu_hosp double, "
    "received_at timestamp_ntz, first_received_at timestamp_ntz, quarter date"
)


def current_reports_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by ``upsert_hospital_reports`` under ``output``."""
    return PartitionedTable(
        spark, f"{output}/current", _SCHEMA, "quarter", _get_latest_reports
    )


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report and earliest arrival time per key, breaking ties by the larger measure values."""
    latest_df = reports.groupBy("quarter", *KEY_COLUMNS).agg(
        F.max(struct("received_at", *HOSPITAL_FEED.measure_names)).alias("winner"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return latest_df.select("quarter", *KEY_COLUMNS, "winner.*", "first_received_at")


def assign_report_loads(raw_df: DataFrame) -> DataFrame:
    """Parse reports and add a ``load`` column: the arrival year, or ``unkeyed`` if a key column is null.

    Reports with an incomplete key retain their raw date string so they can be repaired later.
    """
    parsed_df = parse_records(
        raw_df.withColumn("date_text", col(HOSPITAL_FEED.date_field)), HOSPITAL_FEED
    )
    has_null_key = isnull("jurisdiction") | isnull("site_id") | isnull("day")
    return parsed_df.withColumnRenamed("area", "jurisdiction").withColumns(
        {
            "load": when(has_null_key, MISSING_KEY_LOAD).otherwise(
                year("received_at").cast("string")
            ),
            "date_text": when(has_null_key, col("date_text")),
        }
    )


def upsert_load(table: PartitionedTable, load_id: LoadId, reports: DataFrame) -> None:
    """Upsert parsed reports that have a complete key. Loads can be applied in any order."""
    updates_df = reports.select(
        *KEY_COLUMNS,
        *HOSPITAL_FEED.measure_names,
        "received_at",
        col("received_at").alias("first_received_at"),
        quarter_start("day").alias("quarter"),
    )
    table.merge(load_id, updates_df)


def upsert_hospital_reports(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Upsert the hospital feed into ``<output>/current``, one load per arrival year, and return the table.

    Loads are identified by content checksum. A load that matches the last one applied for its year is skipped, so an
    interrupted job resumes at the unfinished load. All other loads are applied, and the upsert is idempotent. Records
    with an incomplete key are quarantined in ``<output>/unkeyed``, with one directory per distinct delivery.
    """
    table = current_reports_table(spark, output)
    reports = assign_report_loads(
        repartition_small_scan(read_table(spark, tables, HOSPITAL_FEED.name))
    )
    with temporary_folder(spark, "hospital-loads") as staging_dir:
        staged_df = write_report(reports, f"{staging_dir}/loads", partition_by=["load"])
        for load_name, checksum in sorted(
            staged_df.groupBy("load").agg(content_checksum(staged_df)).collect()
        ):
            load_df = staged_df.filter(col("load") == load_name).drop("load")
            if load_name == MISSING_KEY_LOAD:
                write_report(
                    load_df, f"{output}/{MISSING_KEY_LOAD}/delivery={checksum}"
                )
            else:
                upsert_load(
                    table, LoadId(f"received_in_{load_name}", checksum), load_df
                )
    return table.read().drop("quarter")
