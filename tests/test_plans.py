"""Test the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, rand, when

from epipanel.operators import keys
from epipanel.plans.descriptive import with_excess_deaths
from epipanel.plans.panel import whole_week_panel
from epipanel.queries.catalog import all_queries
from epipanel.sources.tables import Inputs
from tests.helpers import get_executed_plan, settings

FULL_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.debug.maxToStringFields": "200",
}

# These thresholds make Spark treat a few thousand rows as too large to broadcast or process in a single task.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan(spark, tiny):
    def get_query_plan(name: str) -> str:
        with settings(spark, FULL_PLAN_CONF):
            return get_executed_plan(all_queries()[name](spark, tiny))

    return get_query_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one area."""
    area = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    return spark.range(0, 90_000, numPartitions=8).select(
        area.alias("state"), rand(1).alias("total_deaths")
    )


@pytest.mark.parametrize(
    "name",
    [
        "population_grid",
        "vaccination_carry_forward",
        "feed_panel_reconciliation",
        "wave_periods",
        "lagged_correlation",
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    ["weekly_hospital", "weekly_vaccination", "temporal_split", "area_mean_death_rate"],
)
def test_aggregates_scan_once_and_shuffle_once_after_partial_aggregation(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        1,
        1,
    ) and "partial_" in plan_text


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(date_type,Admin)" in plan("weekly_vaccination")
    assert "GreaterThanOrEqual(week_end,2021-01-03)" in plan("temporal_split")
    assert "footnote" not in plan("repeated_death_weeks")
    assert "ReadSchema: struct<week_end:date,state:string,total_deaths:double>" in plan(
        "seasonal_baseline"
    )


def test_calendar_filters_do_not_reparse_dates(plan):
    assert plan("reporting_gaps").count("RLIKE") == 4


def test_panel_scans_each_feed_once(spark, tiny):
    with settings(spark, FULL_PLAN_CONF):
        assert (
            get_executed_plan(whole_week_panel(Inputs.from_parquet(spark, tiny))).count(
                "_feed.parquet"
            )
            == 4
        )


def test_baseline_join_splits_skewed_partition(spark, hot_rows):
    weekly_df = hot_rows.selectExpr(
        "*",
        "date_add(DATE'2020-02-01', int(total_deaths * 700)) AS week_end",
        "5 AS epi_week",
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(with_excess_deaths(weekly_df))


def test_death_join_handles_right_side_skew(spark, hot_rows, monkeypatch):
    monkeypatch.setattr(keys, "HOT_KEY_ROWS", 5_000)
    areas_df = spark.range(1100).selectExpr("if(id = 0, 'hot', string(id)) AS state")
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = keys.skew_aware_left_join(areas_df, hot_rows, ["state"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.count() == areas_df.join(hot_rows, "state", "left").count()
