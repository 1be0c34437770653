"""Test that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from epipanel.queries import streams_sql
from epipanel.sources.feeds import FEEDS
from epipanel.sources.folder import Folder
from epipanel.streaming.distinct_cases import read_distinct_cases, start_distinct_cases
from epipanel.streaming.excess_deaths import read_excess_deaths, start_excess_deaths
from epipanel.streaming.hospital_totals import (
    read_hospital_totals,
    start_hospital_totals,
)
from epipanel.streaming.inbox import FileStreamSource, replayed
from epipanel.streaming.latest_coverage import (
    read_latest_coverage,
    start_latest_coverage,
)
from epipanel.streaming.live_panel import read_live_panel, start_live_panel
from tests.helpers import assert_results_equal, run_sql, stop


def write_stream_input(
    tables_dir: str, table_name: str, root: Path, *parts: int
) -> FileStreamSource:
    """Split a table randomly into three parts and write the selected ones to its stream input directory.

    Each successive part's modification time is backdated by about another year.
    """
    arrow_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    input_dir = root / f"{table_name}.parquet"
    part_ids = np.random.default_rng(10).integers(0, 3, len(arrow_table))
    input_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            arrow_table.filter(part_ids == part), input_dir / f"{part}.parquet"
        )
        os.utime(input_dir / f"{part}.parquet", (1.7e9 - 3e7 * part,) * 2)
    return FileStreamSource(str(input_dir), files_per_batch=1)


def crash_before_checkpoint(monkeypatch, start_query) -> None:
    """Crash a stream after a batch is published but before it is checkpointed, forcing a replay on restart."""
    original_publish = Folder.publish
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish", lambda *args: stop(original_publish(*args)))
        start_query().awaitTermination()


@pytest.mark.parametrize(
    ("feed", "start", "read", "statement"),
    [
        (
            "hospital_feed",
            start_hospital_totals,
            read_hospital_totals,
            streams_sql.STREAM_WEEKLY_HOSPITAL,
        ),
        (
            "case_feed",
            start_distinct_cases,
            read_distinct_cases,
            streams_sql.STREAM_DISTINCT_CASES,
        ),
        (
            "death_feed",
            start_excess_deaths,
            read_excess_deaths,
            streams_sql.STREAM_EXCESS_DEATHS,
        ),
        (
            "vaccine_feed",
            start_latest_coverage,
            read_latest_coverage,
            streams_sql.STREAM_LATEST_COVERAGE,
        ),
    ],
    ids=["hospital totals", "distinct cases", "excess deaths", "latest coverage"],
)
def test_restarted_stream_does_not_lose_or_duplicate_records(
    spark, awkward, tmp_path, monkeypatch, feed, start, read, statement
):
    output_dir = str(tmp_path / "table")
    start(
        spark, write_stream_input(awkward, feed, tmp_path, 0), output_dir
    ).awaitTermination()
    assert not read(spark, output_dir).isEmpty()
    source = write_stream_input(awkward, feed, tmp_path, 1, 2)
    crash_before_checkpoint(monkeypatch, lambda: start(spark, source, output_dir))
    start(spark, source, output_dir).awaitTermination()
    assert_results_equal(read(spark, output_dir), run_sql(awkward, statement))


def test_distinct_cases_writes_each_record_once_across_restart(
    spark, awkward, tmp_path
):
    output_dir = tmp_path / "table"
    for parts in ([0], [1, 2]):
        start_distinct_cases(
            spark,
            write_stream_input(awkward, "case_feed", tmp_path, *parts),
            str(output_dir),
        ).awaitTermination()
    written_df = spark.read.parquet(str(output_dir / "data")).drop("write", "year")
    assert_results_equal(
        written_df, run_sql(awkward, streams_sql.STREAM_DISTINCT_CASES)
    )


def test_live_panel_starts_zero_filled_and_ingests_feeds_independently(
    spark, awkward, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "panel")
    expected = run_sql(awkward, streams_sql.STREAM_PANEL_UPSERT)
    sources = {
        feed.name: write_stream_input(awkward, feed.name, tmp_path) for feed in FEEDS
    }
    start_live_panel(spark, sources, awkward, output_dir).awaitTermination()
    assert read_live_panel(spark, output_dir).filter(
        "cases = 0 AND series_complete_pct = 0"
    ).count() == len(expected)

    write_stream_input(awkward, "vaccine_feed", tmp_path, 0, 1, 2)
    crash_before_checkpoint(
        monkeypatch, lambda: start_live_panel(spark, sources, awkward, output_dir)
    )
    for feed_name in ("case_feed", "hospital_feed", "death_feed"):
        write_stream_input(awkward, feed_name, tmp_path, 0, 1, 2)
    start_live_panel(spark, sources, awkward, output_dir).awaitTermination()
    assert_results_equal(read_live_panel(spark, output_dir), expected)


def test_replay_uses_multiple_batches_and_copies_only_single_file_tables(
    spark, tiny, tmp_path
):
    with replayed(spark, tiny, "vaccine_feed") as [temp_source]:
        query = start_latest_coverage(spark, temp_source, str(tmp_path / "table"))
        query.awaitTermination()
    assert len(query.recentProgress) == 3 and not Path(temp_source.path).exists()
    multi_file_source = write_stream_input(tiny, "vaccine_feed", tmp_path, 0, 1, 2)
    with replayed(spark, str(tmp_path), "vaccine_feed") as sources:
        assert sources == [multi_file_source]
    assert Path(multi_file_source.path).exists()


def test_stream_rejects_missing_mismatched_or_stale_checkpoint(
    spark, awkward, tmp_path
):
    output_dir, missing, mismatched, stale = (
        tmp_path / name for name in ("table", "lost", "foreign", "stale")
    )
    source = write_stream_input(awkward, "vaccine_feed", tmp_path, 0)
    for table_dir in (output_dir, tmp_path / "other"):
        start_latest_coverage(spark, source, str(table_dir)).awaitTermination()
    shutil.copytree(output_dir / "checkpoint", stale / "checkpoint")
    shutil.copytree(tmp_path / "other" / "checkpoint", mismatched / "checkpoint")
    start_latest_coverage(
        spark,
        write_stream_input(awkward, "vaccine_feed", tmp_path, 1, 2),
        str(output_dir),
    ).awaitTermination()
    for table_dir, expected_error in (
        (missing, "another checkpoint"),
        (mismatched, "another checkpoint"),
        (stale, "older than"),
    ):
        shutil.copytree(
            output_dir,
            table_dir,
            ignore=shutil.ignore_patterns("checkpoint"),
            dirs_exist_ok=True,
        )
        with pytest.raises(Exception, match=expected_error):
            start_latest_coverage(spark, source, str(table_dir)).awaitTermination()
