"""A partitioned Parquet table with atomic, idempotent merges that tolerate job failures and reruns.

Plain Parquet cannot be updated in place, and an interrupted overwrite corrupts the table. Instead, each load writes
only its own rows to a new directory, then commits a small manifest listing the current directories and the loads
applied so far::

    <table>/data/write=<id>/<partition column>=<value>/*.parquet
    <table>/manifests/<version>.json

Rows with the same key from different loads are merged on read, and compacted once a partition has too many directories.
Readers always see a consistent snapshot from before or after a load, and a replayed load is skipped. Files are never
deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from epipanel.runtime import estimate_num_partitions, create_summary_df
from epipanel.sources.folder import Folder
from epipanel.sources.schemas import column_names

MAX_DIRS_PER_PARTITION = 8

# Maps each partition directory name to the write directories that contain its data, oldest first.
PartitionDirs = dict[str, list[str]]


class LoadId(NamedTuple):
    """Idempotency key for a load. ``mark``, such as a batch ID, distinguishes it from the source's previous load."""

    source: str
    mark: int = 0


def content_checksum(rows: DataFrame) -> Column:
    """Return an aggregate expression for a checksum of all values in ``rows``, independent of row order."""
    return xxhash64(
        count("*"),
        F.sum(xxhash64(to_json(struct(*rows.columns))).cast("decimal(38, 0)")),
    )


@dataclass
class Manifest:
    """Metadata for one table version: its schema, its partitions and the ``mark`` of each source's latest load."""

    version: int = 0
    schema: str = ""
    partitions: PartitionDirs = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Manifest":
        """Read the latest manifest of the table at ``path``, or return an empty version 0 if there is none."""
        _, document = Folder(spark, f"{path}/manifests").newest_version()
        return cls(**document or {})

    def includes(self, load_id: LoadId) -> bool:
        return self.loads.get(load_id.source) == load_id.mark


@dataclass(frozen=True)
class PartitionedTable:
    """A versioned table at ``path``. ``partition_by`` must be a non-null, low-cardinality integer or date column.

    ``combine`` reduces rows to one per key, and each key must belong to a single partition. It must be associative and
    commutative, like sum or max. It can be omitted for tables that are only ever replaced.

    ``cluster_by`` optionally lists key columns whose values are shared by a bounded number of keys. Stored rows are
    repartitioned by these columns before being combined, which bounds task size. Keys are unique within each directory,
    so partial aggregation before the shuffle would not reduce the data.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    cluster_by: tuple[str, ...] = ()

    def manifest(self) -> Manifest:
        """Return the current manifest. Version 0 represents the table before its first load."""
        return Manifest.of(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later loads. Single-directory partitions are read without merging."""
        partitions = self.manifest().partitions
        fragmented = {
            name: write_dirs
            for name, write_dirs in partitions.items()
            if len(write_dirs) > 1
        }
        compacted_df = self._scan(
            {
                name: write_dirs
                for name, write_dirs in partitions.items()
                if name not in fragmented
            }
        )
        return (
            compacted_df.unionByName(self._combined(fragmented))
            if fragmented
            else compacted_df
        )

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``rows``. If ``check`` raises on the written data, nothing is committed."""
        version = self.manifest().version
        new_partitions = self._write(rows)
        if check:
            check(self._scan(new_partitions))
        self._publish(Manifest(version + 1, self.schema, new_partitions))

    def merge(self, load_id: LoadId, updates_df: DataFrame) -> None:
        """Merge ``updates_df`` into the table. Existing data is read and rewritten only if compaction is triggered."""
        current = self.manifest()
        if current.includes(load_id):
            return
        partitions = self._compacted(
            _append_partition_dirs(
                current.partitions, self._write(self.combine(updates_df))
            )
        )
        self._publish(
            Manifest(
                current.version + 1,
                self.schema,
                partitions,
                current.loads | {load_id.source: load_id.mark},
            )
        )

    def _compacted(self, partitions: PartitionDirs) -> PartitionDirs:
        to_compact = {
            name: self._newest_of_a_size(name, write_dirs)
            for name, write_dirs in partitions.items()
            if len(write_dirs) > MAX_DIRS_PER_PARTITION
        }
        if not to_compact:
            return partitions
        retained = partitions | {
            name: partitions[name][: -len(write_dirs)]
            for name, write_dirs in to_compact.items()
        }
        return _append_partition_dirs(retained, self._write(self._combined(to_compact)))

    def _newest_of_a_size(self, partition: str, write_dirs: list[str]) -> list[str]:
        """Select the newest directories for compaction, stopping at one that is larger than their combined size.

        This size-tiered selection keeps small loads from repeatedly rewriting a large table.
        """
        sizes = [
            Folder(self.spark, f"{self.path}/data/{write_dir}/{partition}").size()
            for write_dir in write_dirs
        ]
        start = len(write_dirs) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return write_dirs[start:]

    def _combined(self, partitions: PartitionDirs) -> DataFrame:
        rows = self._scan(partitions)
        if self.cluster_by:
            rows = rows.repartition(
                estimate_num_partitions(self.spark, rows.count()), *self.cluster_by
            )
        return self.combine(rows)

    def _scan(self, partitions: PartitionDirs) -> DataFrame:
        paths = [
            f"{self.path}/data/{write_dir}/{name}"
            for name, write_dirs in partitions.items()
            for write_dir in write_dirs
        ]
        if not paths:
            return create_summary_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, write string").option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*paths).selectExpr(*column_names(self.schema))

    def _write(self, rows: DataFrame) -> PartitionDirs:
        write_dir = f"write={uuid.uuid4().hex}"
        output_dir = Folder(self.spark, f"{self.path}/data/{write_dir}")
        rows.selectExpr(*column_names(self.schema)).write.partitionBy(
            self.partition_by
        ).parquet(output_dir.path)
        return {name: [write_dir] for name in output_dir.names()}

    def _publish(self, manifest: Manifest) -> None:
        Folder(self.spark, f"{self.path}/manifests").publish_version(
            manifest.version, asdict(manifest)
        )


def _append_partition_dirs(
    partitions: PartitionDirs, new_partitions: PartitionDirs
) -> PartitionDirs:
    return partitions | {
        name: partitions.get(name, []) + write_dirs
        for name, write_dirs in new_partitions.items()
    }
