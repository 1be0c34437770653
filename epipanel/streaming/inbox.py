"""Parquet file stream sources, and streaming queries that merge each micro-batch into a stored table.

Records arrive months late and none may be dropped, so a watermark cannot be used to expire state. The jobs
therefore keep their state in the stored table itself, and each batch adds only its own aggregated rows.
The query ID and batch ID are committed with the data, so a batch that is replayed after a
failure is skipped, and a stream that has lost its checkpoint is rejected.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epipanel.runtime import run_concurrently, repartition_small_scan, temporary_folder
from epipanel.sources import schemas
from epipanel.sources.folder import Folder
from epipanel.sources.stored_table import LoadId, PartitionedTable
from epipanel.sources.tables import nan_to_null, read_table

REPLAY_BATCHES = 3

_STREAM_SOURCE = "stream"


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for Parquet files, with a limit on the number of files per micro-batch."""

    path: str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a streaming DataFrame, using the declared schema for ``table_name``."""
        reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # A late file may keep its old modification time, and by default Spark skips those after a week.
        return nan_to_null(reader.option("maxFileAge", "36500d").parquet(self.path))


@contextmanager
def replayed(
    spark: SparkSession, tables: str, *names: str, batches: int = REPLAY_BATCHES
) -> Iterator[list[FileStreamSource]]:
    """Yield stream sources that replay archived tables in several micro-batches, for a backfill.

    A table is copied only if it has too few files. The copies are deleted when the context exits.
    """

    def create_source(name: str, temp_dir: str) -> FileStreamSource:
        source_dir = tables
        archive_df = read_table(spark, tables, name)
        if len(archive_df.inputFiles()) < batches:
            repartition_small_scan(archive_df, 3 * batches).write.parquet(
                f"{temp_dir}/{name}.parquet"
            )
            source_dir = temp_dir
            archive_df = read_table(spark, temp_dir, name)
        return FileStreamSource(
            f"{source_dir}/{name}.parquet",
            max(1, math.ceil(len(archive_df.inputFiles()) / batches)),
        )

    with temporary_folder(spark, "replay") as temp_dir:
        yield run_concurrently(
            spark, [partial(create_source, name, temp_dir) for name in names]
        )


def read_checkpoint_id(spark: SparkSession, output: str) -> str | None:
    """Return the query ID from the checkpoint in ``output``, or None if it is missing. A new checkpoint has a new ID."""
    checkpoint = Folder(spark, f"{output}/checkpoint")
    return checkpoint.read("metadata")["id"] if checkpoint.has("metadata") else None


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, without one, processes the available files and stops.

    The checkpoint is stored under ``output``, so that a table and its checkpoint are moved or dropped together.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_merge_stream(
    table: PartitionedTable,
    records: DataFrame,
    interval: str | None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a stream that applies ``transform_batch`` to each batch of ``records`` and merges the result into ``table``.

    Fails if the table was written with a different checkpoint, or if the checkpoint is older than the table. Batch IDs
    would then refer to different records than before, and some would be lost or double-counted.
    """

    def get_validated_source_id() -> str:
        source_id = f"{_STREAM_SOURCE} {read_checkpoint_id(table.spark, table.path)}"
        if any(
            other_id.startswith(_STREAM_SOURCE) and other_id != source_id
            for other_id in table.manifest().loads
        ):
            raise ValueError(
                f"{table.path} was filled by a stream with another checkpoint; restore it or start anew"
            )
        return source_id

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(get_validated_source_id(), batch_id)
        if batch_id < table.manifest().loads.get(load_id.source, 0):
            raise ValueError(f"the checkpoint in {table.path} is older than the table")
        table.merge(load_id, transform_batch(batch_df))

    get_validated_source_id()
    return start(records.writeStream.foreachBatch(merge_batch), table.path, interval)
