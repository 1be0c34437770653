"""Tests for batch job output, idempotency and crash recovery."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epipanel import Study
from epipanel.jobs import hospital_reports
from epipanel.jobs.census import load_census_release
from epipanel.jobs.ingest import ingest_feeds, read_accepted, read_quarantine
from epipanel.jobs.refresh import read_refreshed_panel, refresh_panel, refreshed_table
from epipanel.models import trees
from epipanel.plans.features import FEATURES, model_table
from epipanel.plans.panel import reported_week_panel, whole_week_panel
from epipanel.queries import feeds_sql, panels_sql
from epipanel.sources.feeds import FEEDS
from epipanel.sources.folder import Folder
from epipanel.sources.stored_table import LoadId
from epipanel.sources.tables import Inputs, read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    assert_results_equal,
    run_sql,
    stop,
)


def test_reported_and_whole_week_panels_differ_at_month_boundary(spark, tmp_path):
    arrival = {"received_at": datetime(2020, 2, 3)}
    input_dir = write_tables(
        tmp_path,
        population_estimates=[
            {"name": "Alder", "sumlev": "area", "popestimate2020": 1e6}
        ],
        area_codes=[{"name": "Alder", "code": "ALD"}],
        region_docs=[{"region": "1", "states": ["Alder"]}],
        hospital_feed=[
            {
                "jurisdiction": "ALD",
                "collection_date": day,
                "new_covid_19_hospital": count,
                **arrival,
            }
            for day, count in (
                ("2020-01-30", "3"),
                ("2020-01-31", None),
                ("2020-02-01", "4"),
            )
        ],
        death_feed=[
            {
                "state": "Alder",
                "start_date": "2020-01-26",
                "mmwr_week": "5",
                "covid_19_deaths": "10",
                **arrival,
            }
        ],
    )
    inputs = Inputs.from_parquet(spark, input_dir)
    study = Study(first_week=date(2020, 2, 1), last_week=date(2020, 2, 1))
    columns = ["month", "new_hosp", "covid_deaths", "covid_death_rate"]
    assert_rows_equal(
        reported_week_panel(inputs, study).select(columns), [(2, 4.0, 0.0, 0.0)]
    )
    assert_rows_equal(
        whole_week_panel(inputs, study).select(columns), [(1, 7.0, 10.0, 1.0)]
    )


def test_incremental_refresh_matches_full_build_after_crash_and_reruns(
    spark, awkward, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    refresh_panel(spark, awkward, output_dir, date(2020, 12, 30))
    before_crash = refresh_panel(spark, awkward, output_dir, date(2022, 1, 1)).toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", stop)
        refresh_panel(spark, awkward, output_dir, date(2030, 1, 1))
    assert_results_equal(read_refreshed_panel(spark, output_dir), before_crash)

    recovered_df = refresh_panel(spark, awkward, output_dir, date(2030, 1, 1))
    assert_results_equal(
        recovered_df.drop("change"),
        run_sql(awkward, panels_sql.WEEKLY_PANEL_WHOLE_WEEKS),
    )
    for cutoff in (date(2030, 1, 1), date(2022, 1, 1)):
        assert_results_equal(
            refresh_panel(spark, awkward, output_dir, cutoff), recovered_df
        )
    assert refreshed_table(spark, output_dir).manifest().version == 3


def test_refresh_does_not_need_records_received_before_previous_cutoff(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path / "panel")
    pruned_dir = tmp_path / "tables"
    midweek_cutoff = datetime(2020, 12, 30)
    shutil.copytree(awkward, pruned_dir)
    for feed in FEEDS:
        new_records = pq.read_table(
            pruned_dir / f"{feed.name}.parquet",
            filters=[("received_at", ">=", midweek_cutoff)],
        )
        pq.write_table(new_records, pruned_dir / f"{feed.name}.parquet")
    refresh_panel(spark, awkward, output_dir, midweek_cutoff.date())
    refreshed_df = refresh_panel(spark, str(pruned_dir), output_dir, date.max)
    assert_results_equal(
        refreshed_df.drop("change"),
        run_sql(awkward, panels_sql.WEEKLY_PANEL_WHOLE_WEEKS),
    )


def test_ingest_is_idempotent_and_quarantines_raw_invalid_records(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)
    for _ in range(2):
        ingest_feeds(spark, awkward, output_dir)
    for feed in FEEDS:
        raw_df = read_table(spark, awkward, feed.name)
        accepted_df = read_accepted(spark, output_dir, feed)
        quarantined_df = read_quarantine(spark, output_dir, feed)
        assert accepted_df.count() + quarantined_df.count() == raw_df.count()
        assert accepted_df.filter("area IS NULL OR day IS NULL").isEmpty()
        assert dict(accepted_df.dtypes)[feed.measure_names[0]] == "double"
        assert quarantined_df.drop("verdict").exceptAll(raw_df).isEmpty()


def test_hospital_upsert_handles_out_of_order_and_duplicate_loads(
    spark, awkward, tmp_path
):
    table = hospital_reports.current_reports_table(spark, str(tmp_path))
    reports_df = hospital_reports.assign_report_loads(
        read_table(spark, awkward, "hospital_feed")
    ).filter("load != 'unkeyed'")
    is_late = F.year("received_at") >= 2022
    for name, predicate in (
        ("late", is_late),
        ("early", ~is_late),
        ("late again", is_late),
    ):
        hospital_reports.upsert_load(table, LoadId(name), reports_df.filter(predicate))
    assert_results_equal(
        table.read().drop(table.partition_by),
        run_sql(awkward, feeds_sql.LATEST_HOSPITAL_REPORTS),
    )


def test_hospital_upsert_resumes_from_uncommitted_load(
    spark, tiny, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    publish = Folder.publish_version
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Folder,
            "publish_version",
            lambda directory, version, text: (
                stop() if version == 3 else publish(directory, version, text)
            ),
        )
        hospital_reports.upsert_hospital_reports(spark, tiny, output_dir)
    current_df = hospital_reports.upsert_hospital_reports(spark, tiny, output_dir)
    assert_results_equal(current_df, run_sql(tiny, feeds_sql.LATEST_HOSPITAL_REPORTS))
    manifest = hospital_reports.current_reports_table(spark, output_dir).manifest()
    assert manifest.version == len(manifest.loads) > 3
    null_key_sql = f"FROM ({feeds_sql.TYPED_HOSPITAL}) WHERE area ISNULL OR site_id ISNULL OR day ISNULL"
    assert (
        spark.read.parquet(f"{output_dir}/unkeyed").count()
        == len(run_sql(tiny, null_key_sql))
        > 0
    )


def test_hospital_upsert_is_order_independent_for_any_batch_size(spark, tmp_path):
    def write_batch(name, *reports):
        (tmp_path / name).mkdir()
        columns = (
            "site_id",
            "new_covid_19_hospital",
            "received_at",
            "jurisdiction",
            "collection_date",
        )
        rows = [
            (site, count, datetime(2021, 3, day), "ALD", "2021-03-01")
            for site, count, day in reports
        ]
        return write_tables(
            tmp_path / name,
            hospital_feed=[dict(zip(columns, row, strict=True)) for row in rows],
        )

    first = write_batch("first", (1, "1", 2), (2, "2", 2), (3, "3", 2), (None, "9", 2))
    smaller = write_batch("smaller", (1, "10", 3), (4, "4", 3), (None, "8", 3))
    same_size = write_batch("as-large", (2, "20", 4), (5, "5", 4), (6, "6", 4))
    for name, batches in (
        ("forwards", (first, smaller, same_size, first)),
        ("back", (same_size, smaller, smaller, first)),
    ):
        for batch_dir in batches:
            current_df = hospital_reports.upsert_hospital_reports(
                spark, batch_dir, str(tmp_path / name)
            )
        assert_rows_equal(
            current_df.select("site_id", "new_hosp"),
            enumerate([10.0, 20.0, 3.0, 4.0, 5.0, 6.0], start=1),
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / name / "unkeyed")).select("new_hosp"),
            [(8.0,), (9.0,)],
        )


def test_latest_census_release_takes_precedence_regardless_of_load_order(
    spark, tmp_path
):
    lookup_dir = write_tables(tmp_path, area_codes=[{"name": "Alder", "code": "ALD"}])
    (tmp_path / "2021.csv").write_text(
        "NAME,POPESTIMATE2020,POPESTIMATE2021\nAlder,50,60\nAlder,55,\nNation,900,950\n"
    )
    (tmp_path / "2022.csv").write_text(
        "POPESTIMATE2022,BIRTHS,POPESTIMATE2021,NAME\n,3,58,Alder\n"
    )
    expected = [
        ("Alder", "ALD", *row)
        for row in ((2020, 2021, 55.0), (2021, 2022, 58.0), (2022, 2022, None))
    ]
    for order in ((2021, 2022), (2022, 2021, 2022)):
        for year in order:
            census_df = load_census_release(
                spark,
                f"{tmp_path}/{year}.csv",
                year,
                lookup_dir,
                f"{tmp_path}/from-{order[0]}",
            )
        assert_rows_equal(census_df, expected)


def test_national_total_name_is_configurable(spark, awkward):
    panel_df = whole_week_panel(
        Inputs.from_parquet(spark, awkward), Study(national_total="Alder")
    )
    deaths_by_state = dict(panel_df.groupBy("state_full").sum("total_deaths").collect())
    assert deaths_by_state["Alder"] == 0 and deaths_by_state["Gorse"] > 0
