"""Test CSV and JSON round trips, partitioned tables and the shared directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epipanel.operators.keys import require_unique
from epipanel.runtime import (
    run_concurrently,
    materialize,
    new_scratch_dir,
    get_shared_dir,
    temporary_folder,
)
from epipanel.sources.csv_files import (
    check_panel_header,
    read_csv,
    read_population_csv,
    write_csv,
)
from epipanel.sources.folder import Folder
from epipanel.sources.stored_table import (
    MAX_DIRS_PER_PARTITION,
    LoadId,
    PartitionedTable,
    content_checksum,
)
from tests.helpers import SimulatedCrash, assert_rows_equal, stop

# Synthetic strings that naive quoting or trimming would corrupt.
EDGE_CASE_STRINGS = [
    'a,"b"',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "#hash",
    "é😀",
    '"',
    "x" * 50_000,
    None,
]


def test_csv_round_trip_preserves_special_characters_and_precision(
    spark, table, tmp_path
):
    df = table(
        "text string, value double",
        [(text, 0.1 + 10.0**i) for i, text in enumerate(EDGE_CASE_STRINGS)],
    )
    write_csv(df, str(tmp_path / "export"))
    reloaded_df = read_csv(spark, str(tmp_path / "export"), "text string, value double")
    assert reloaded_df.sort("value").collect() == df.collect()


def test_read_csv_accepts_crlf_and_missing_numbers(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b'"text","value"\r\n"a",1\r\nNA,\r\nc,NaN\r\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "text string, value double"),
        [("a", 1.0), (None, None), ("c", None)],
    )


@pytest.mark.parametrize("content", ["value,text\n1,2\n", "text,value\na,many\n"])
def test_read_csv_rejects_mismatched_header_or_invalid_number(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "text string, value double").collect()
    with pytest.raises(ValueError, match="not a panel export"):
        check_panel_header(spark, str(tmp_path))


def test_read_population_csv_accepts_extra_columns_and_any_years(spark, tmp_path):
    header = "SUMLEV,POPESTIMATE2025,NAME,POPESTIMATE042020,RATE (%),POPESTIMATE2019"
    (tmp_path / "census.csv").write_text(f'{header}\n040,12,"Alder, East",7,X,\n')
    estimates_df = read_population_csv(spark, str(tmp_path / "census.csv"))
    assert estimates_df.first().asDict() == {
        "name": "Alder, East",
        "popestimate2025": 12,
        "popestimate2019": None,
    }
    (tmp_path / "other.csv").write_text("NAME,AREA\nAlder,3\n")
    with pytest.raises(ValueError, match="not a census file"):
        read_population_csv(spark, str(tmp_path / "other.csv"))


class TestStoredTable:
    SCHEMA = "key string, amount bigint, year int"

    @pytest.fixture
    def stored(self, spark, table, tmp_path):
        stored = PartitionedTable(spark, str(tmp_path), self.SCHEMA, "year", self.add)
        stored.replace(table(self.SCHEMA, [("a", 1, 2020), ("a", 2, 2021)]))
        return stored

    @staticmethod
    def add(df):
        return df.groupBy("key", "year").agg(F.sum("amount").alias("amount"))

    def test_merge_is_idempotent_and_updates_only_affected_partitions(
        self, stored, table
    ):
        partitions_before = stored.manifest().partitions
        snapshot_df = stored.read()
        for _ in range(2):
            stored.merge(
                LoadId("late"), table(self.SCHEMA, [("a", 5, 2021), ("b", 7, 2022)])
            )
        assert_rows_equal(
            stored.read(), [("a", 1, 2020), ("a", 7, 2021), ("b", 7, 2022)]
        )
        assert (
            stored.manifest().partitions["year=2020"] == partitions_before["year=2020"]
        )
        assert_rows_equal(snapshot_df, [("a", 1, 2020), ("a", 2, 2021)])

    def test_crash_between_write_and_publish_leaves_table_unchanged(
        self, stored, table, monkeypatch
    ):
        changes_df = table(self.SCHEMA, [("a", 5, 2021)])
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Folder, "publish", stop)
            stored.merge(LoadId("late"), changes_df)
        assert_rows_equal(stored.read(), [("a", 1, 2020), ("a", 2, 2021)])
        stored.merge(LoadId("late"), changes_df)
        assert_rows_equal(stored.read(), [("a", 1, 2020), ("a", 7, 2021)])

    def test_empty_load_is_recorded_in_manifest(self, stored, table):
        stored.merge(LoadId("stream", 4), table(self.SCHEMA, []))
        assert stored.manifest().loads == {"stream": 4} and stored.read().count() == 2

    def test_rows_failing_validation_are_not_published(self, stored, table):
        with pytest.raises(ValueError, match="not unique"):
            stored.replace(
                table(self.SCHEMA, [("b", 1, 2020)] * 2),
                lambda df: require_unique(df, ["key"]),
            )
        assert stored.read().count() == 2

    def test_merge_aggregates_rows_with_null_keys(self, stored, table):
        for batch_id in range(2):
            stored.merge(
                LoadId("stream", batch_id),
                table(self.SCHEMA, [("a", 9, 2020), (None, 4, 2020)]),
            )
        assert_rows_equal(
            stored.read(), [("a", 19, 2020), ("a", 2, 2021), (None, 8, 2020)]
        )

    def test_small_loads_have_bounded_write_amplification_and_directory_count(
        self, spark, stored, table
    ):
        stored.replace(
            spark.range(20_000).selectExpr(
                "string(id) AS key", "id AS amount", "2020 AS year"
            )
        )
        num_loads = 2 * MAX_DIRS_PER_PARTITION
        for batch_id in range(num_loads):
            stored.merge(
                LoadId("stream", batch_id), table(self.SCHEMA, [("0", 1, 2020)])
            )
            assert (
                len(stored.manifest().partitions["year=2020"]) <= MAX_DIRS_PER_PARTITION
            )
        assert (
            spark.read.parquet(f"{stored.path}/data").count() <= 20_002 + 2 * num_loads
        )
        assert_rows_equal(stored.read().filter("key = '0'"), [("0", num_loads, 2020)])
        assert stored.read().count() == 20_000


def test_content_checksum_ignores_row_order_but_detects_swapped_column_values(table):
    def compute_checksum(rows):
        df = table("a int, b int", rows)
        return df.select(content_checksum(df)).first()[0]

    assert (
        compute_checksum([(1, None), (2, 3)])
        == compute_checksum([(2, 3), (1, None)])
        != compute_checksum([(None, 1), (2, 3)])
    )


def test_publishing_existing_version_fails(spark, tmp_path):
    directory = Folder(spark, str(tmp_path))
    directory.publish_version(1, "first")
    with pytest.raises(FileExistsError):
        directory.publish_version(1, "second")
    assert directory.newest_version() == (1, "first")


def test_checkpoints_and_scratch_dirs_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert new_scratch_dir(spark, "run").startswith(checkpoint_dir)


def test_temporary_folder_removes_only_its_own_directory_on_failure(spark):
    with temporary_folder(spark, "run") as outer_dir:
        with pytest.raises(SimulatedCrash), temporary_folder(spark, "run") as inner_dir:
            stop(Path(inner_dir, "page.json").write_text("[]"))
        assert Path(outer_dir).is_dir() and not Path(inner_dir).exists()


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    def create_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_shared_dir(create_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_stub_session("yarn"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [spark.range(3).count, stop])
