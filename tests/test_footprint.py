"""Tests for the disk and per-task memory footprint of the jobs."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from epipanel import runtime
from epipanel.jobs import ingest
from epipanel.jobs.refresh import refresh_panel
from epipanel.plans import panel
from epipanel.queries import descriptive, models
from epipanel.sources.stored_table import PartitionedTable
from epipanel.sources.tables import Inputs
from tests.awkward_tables import write_tables
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    get_executed_plan,
    settings,
    stop,
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RECORDS = [
    {"state": "ALD", "start_date": "2021-03-04", "new_cases": str(count)}
    for count in range(900)
]


@pytest.fixture(scope="module")
def cases(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("cases"), case_feed=RECORDS)


def stored_bytes(directory: str | Path) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))


def test_backlog_repair_sorts_once_with_bounded_partition_size(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 500)
    repaired_df = descriptive.backlog_repair(spark, tiny)
    assert get_executed_plan(repaired_df).count(" Sort [") == 1
    assert repaired_df.rdd.getNumPartitions() >= repaired_df.count() / 500 > 1


def test_panel_deltas_are_aggregated_without_sort(spark, table, cases):
    years_df = table(
        "state_full string, state string, epi_year int", [("Alder", "ALD", 2021)]
    )
    records_df = panel.union_feed_records(Inputs.from_parquet(spark, cases).feeds())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deltas_df = panel.combine_tallies(
            panel.compute_panel_deltas(records_df, years_df)
        )
        assert "Sort" not in get_executed_plan(deltas_df)
    assert_rows_equal(
        deltas_df.select("state_full", "region", "cases"),
        [("Alder", None, float(sum(range(900))))],
    )


def test_refresh_bounds_partition_size(spark, tiny, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 1000)
    monkeypatch.setattr(
        PartitionedTable, "_write", lambda _, df: stop(written_dfs.append(df))
    )
    with pytest.raises(SimulatedCrash):
        refresh_panel(spark, tiny, str(tmp_path), date.max)
    partition_ids = (
        written_dfs[0].selectExpr("spark_partition_id() AS task").toPandas().task
    )
    assert partition_ids.value_counts().max() < 1000 < len(partition_ids)


def test_add_accumulators_counts_each_aggregate_once_from_its_stage_onward(table):
    week = date(2022, 1, 8)
    schema = "state_full string, state string, week_end date, stage array<int>"
    df = panel.with_empty_accumulators(
        table(schema, [("Alder", "ALD", week, [1, 2, 3]), ("Birch", None, week, [3])])
    )
    keys = [
        (key, area, week, stage)
        for key, area in (("state", "ALD"), ("state_full", "Alder"))
        for stage in (2, 3)
    ]
    aggregates_df = table(
        "area_key string, area string, week_end date, stage int", keys
    )
    aggregates_df = aggregates_df.selectExpr(
        "*", *(f"double(stage) AS {name}" for name in panel.ACCUMULATORS)
    )
    result_df = panel.add_accumulators(df, aggregates_df, "stage").select(
        "state", "stage", "cases", "covid_deaths"
    )
    assert_rows_equal(
        result_df,
        [
            ("ALD", 1, None, None),
            ("ALD", 2, 2.0, 2.0),
            ("ALD", 3, 5.0, 3.0),
            (None, 3, None, None),
        ],
    )


def test_ingest_uses_concurrent_writers_to_avoid_sort(
    spark, cases, tmp_path, monkeypatch
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    def fake_write_report(df, *_, **__):
        assert spark.conf.get(key) == "0"
        stop(writer_limits.append(int(df.sparkSession.conf.get(key))))

    monkeypatch.setattr(ingest, "write_report", fake_write_report)
    with pytest.raises(SimulatedCrash):
        ingest.ingest_feeds(spark, cases, str(tmp_path))
    assert (
        len(writer_limits) == 4
        and min(writer_limits) > 2
        and spark.conf.get(key) == "0"
    )
