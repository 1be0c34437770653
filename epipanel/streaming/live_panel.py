"""The whole-week panel, updated incrementally from all four feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epipanel.plans.areas import whole_week_grid, whole_week_years
from epipanel.plans.panel import (
    AREA_YEAR,
    ACCUMULATOR_SCHEMA,
    combine_tallies,
    union_feed_records,
    compute_panel_deltas,
    panel_from_accumulators,
    with_empty_accumulators,
)
from epipanel.runtime import materialize
from epipanel.sources.feeds import FEEDS
from epipanel.sources.stored_table import PartitionedTable
from epipanel.sources.tables import Inputs
from epipanel.streaming.inbox import FileStreamSource, start_merge_stream
from epipanel.study import DEFAULT_STUDY, Study


def _open_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, ACCUMULATOR_SCHEMA, "epi_year", combine_tallies, AREA_YEAR
    )


def start_live_panel(
    spark: SparkSession,
    inboxes: Mapping[str, FileStreamSource],
    tables: str,
    output: str,
    interval: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingQuery:
    """Initialize an empty panel from the area ``tables`` on the first run, then merge each batch into it.

    ``inboxes`` maps each feed name to its source. The feeds are unioned into one stream, so the table has a single writer.
    The table stores accumulators rather than means, so results do not depend on how records are split across batches.
    """
    table = _open_table(spark, output)
    inputs = Inputs.from_parquet(spark, tables)
    if table.manifest().version == 0:
        table.replace(with_empty_accumulators(whole_week_grid(inputs, study)))
    area_years = materialize(whole_week_years(inputs, study))
    records = union_feed_records(
        {feed: inboxes[feed.name].stream(spark, feed.name) for feed in FEEDS}, study
    )
    return start_merge_stream(
        table,
        records,
        interval,
        lambda batch_df: compute_panel_deltas(batch_df, area_years, study),
    )


def read_live_panel(spark: SparkSession, output: str) -> DataFrame:
    """Return the panel as of the last committed batch."""
    return panel_from_accumulators(_open_table(spark, output).read())
