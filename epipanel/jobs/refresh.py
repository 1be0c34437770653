"""Incrementally refresh a stored whole-week panel with new and late-arriving records."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epipanel.operators.reshape import union_by_name
from epipanel.plans.areas import whole_week_grid, whole_week_years
from epipanel.plans.panel import (
    AREA_YEAR,
    ACCUMULATOR_SCHEMA,
    combine_tallies,
    union_feed_records,
    compute_panel_deltas,
    panel_from_accumulators,
)
from epipanel.runtime import estimate_num_partitions, materialize_and_count
from epipanel.sources.stored_table import LoadId, PartitionedTable
from epipanel.sources.tables import Inputs
from epipanel.study import DEFAULT_STUDY, Study

REFRESHED_SCHEMA = f"{ACCUMULATOR_SCHEMA}, inserted_by int, updated_by int"

_SOURCE_KEY = "received_before"
_LOAD_FORMAT = "%Y%m%d"
# A load has up to three rows per area-week: one from the grid, one matched by area code and one by area name.
_ROWS_PER_AREA_YEAR = 3 * 53


def refreshed_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the panel's accumulator table, which tracks the loads that inserted and last updated each row."""
    return PartitionedTable(
        spark, path, REFRESHED_SCHEMA, "epi_year", combine_tallies, AREA_YEAR
    )


def _is_received_before(cutoff: date) -> Column:
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def refresh_panel(
    spark: SparkSession,
    tables: str,
    output: str,
    until: date,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge records received and weeks completed between the previous refresh and ``until`` into the panel.

    Only new records are parsed, and only new or affected area-weeks are written. Reruns are always safe: an
    already committed refresh is a no-op, and an interrupted one leaves the previous table intact. The areas
    of stored weeks are fixed, so changing the areas or the study requires a new ``output``.
    """
    table = refreshed_table(spark, output)
    load_id = LoadId(_SOURCE_KEY, int(until.strftime(_LOAD_FORMAT)))
    last_watermark = table.manifest().loads.get(_SOURCE_KEY, 0)
    if load_id.mark <= last_watermark:
        return read_refreshed_panel(spark, output)

    inputs = Inputs.from_parquet(spark, tables)
    week_end = col("week_end")
    records = union_feed_records(inputs.feeds(), study).filter(
        _is_received_before(until)
    )
    new_rows = whole_week_grid(inputs, study).filter(week_end < until)
    if last_watermark:
        since = datetime.strptime(str(last_watermark), _LOAD_FORMAT).date()
        records = records.filter(~_is_received_before(since))
        new_rows = new_rows.filter(week_end >= since)
    area_years, num_area_years = materialize_and_count(whole_week_years(inputs, study))
    deltas = compute_panel_deltas(records, area_years, study)
    watermark = lit(load_id.mark)
    df = union_by_name(
        [
            new_rows.withColumn("inserted_by", watermark),
            deltas.withColumn("updated_by", watermark),
        ]
    )
    table.merge(
        load_id,
        df.repartition(
            estimate_num_partitions(spark, num_area_years * _ROWS_PER_AREA_YEAR),
            *AREA_YEAR,
        ),
    )
    return read_refreshed_panel(spark, output)


def read_refreshed_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored panel, with a ``change`` column showing how the latest refresh affected each row."""
    table = refreshed_table(spark, path)
    watermark = table.manifest().loads.get(_SOURCE_KEY, 0)
    change = f"CASE {watermark} WHEN inserted_by THEN 'inserted' WHEN updated_by THEN 'updated' ELSE 'unchanged' END"
    return panel_from_accumulators(table.read(), f"{change} AS change")
