"""An exact k-nearest-neighbour join that uses spatial partitioning to prune comparisons.

Space is partitioned into cells with roughly equal numbers of points. Then:

1. Each query is shuffled to its home cell. The k-th squared distance found there is its search radius, ``reach``.
2. The query also probes every other cell whose bounding box is within that radius; the rest cannot hold a neighbour.
3. The candidate lists from these cells are merged per query.

Each task processes a bounded number of points and queries: cells with too many points are sharded,
and cells with too many queries are replicated. A cell returns at most k entries per query, regardless
of ties. The points are broadcast only when they are known to fit in a single cell, which avoids
shuffling the queries and does not change the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
)

from epipanel.operators import cell_search
from epipanel.operators.cell_search import (
    BoundingBoxes,
    Cell,
    Halving,
    quartile_range,
    to_matrix,
)
from epipanel.operators.reshape import union_by_name
from epipanel.runtime import (
    run_concurrently,
    cores,
    repartition_small_scan,
    materialize,
    materialize_and_count,
    create_summary_df,
)

cloudpickle.register_pickle_by_value(cell_search)

CELL_POINTS = 65_536
# Approximate search saves work by probing fewer cells, so it uses small cells regardless of the number of points.
APPROXIMATE_CELL_POINTS = 2_048
CELLS_PER_SHARD = 16
MIN_TASK_QUERIES = 2_000
MAX_TASK_QUERIES = 50_000
MAX_PARTITIONS = 50_000

# These limits bound the data that is collected and broadcast: the sample and a few statistics per cell.
MAX_DEPTH = 17
MAX_SAMPLE = 2_000_000
SAMPLE_PER_CELL = 256

_NO_FOLD = -1


@dataclass(frozen=True)
class PointSet:
    """The reference points that the join searches for neighbours.

    Attributes:
        rows: a ``position`` column (a numeric array without nulls) and any payload columns to return per neighbour.
            Rows with equal positions always tie, so pre-aggregating them speeds up the search.
        dimensions: the length of each position array.
        at_most: a known upper bound on the row count.
    """

    rows: DataFrame
    dimensions: int
    at_most: int


def nearest_neighbours(
    queries_df: DataFrame,
    points: PointSet,
    k: int,
    *,
    sum_ties: bool = False,
    fold_stretch: Sequence[Sequence[float]] = (),
    certain: int | None = None,
) -> DataFrame:
    """Replace each query's ``position`` with its ``neighbours`` among ``points``, by Euclidean distance.

    The array starts with the ``k`` nearest points and may include farther ones. Each entry holds ``level`` (equal
    for tied distances), the point's payload columns and ``squared_distance``. Entries are sorted by these fields,
    which also break ties.

    Args:
        queries_df: query rows with a ``position`` column.
        points: the reference points to search.
        k: the number of neighbours to find.
        sum_ties: include all points that tie with the k-th. Points with the same cell and level are merged into one
            entry, with their payload columns summed.
        fold_stretch: per-fold axis scale factors for single-pass cross-validation. Both sides must then have a
            zero-based ``fold`` column. Each query excludes points in its own fold and uses that fold's factors.
        certain: enables approximate search, which probes fewer cells. Only this many of the nearest neighbours are
            guaranteed exact; the rest of the k are the best candidates from the cells that were probed.
    """
    packed_queries_df = queries_df.selectExpr(
        f"struct({', '.join(name for name in queries_df.columns if name != 'position')}) AS row",
        "position",
        "fold" if fold_stretch else f"{_NO_FOLD} AS fold",
        "double('Infinity') AS reach",
    )
    points_df = (
        points.rows if fold_stretch else points.rows.selectExpr("*", "0 AS fold")
    )
    payload_ddl = "".join(
        f"{name} {dtype}, "
        for name, dtype in points_df.dtypes
        if name not in ("position", "fold")
    )
    search = _NeighbourSearch(
        k,
        sum_ties,
        np.array([*fold_stretch, np.ones(points.dimensions)]),
        f"neighbours array<struct<level double, {payload_ddl}squared_distance double>>",
    )
    if certain:
        result_df = search.by_cells(
            packed_queries_df, points_df, certain, APPROXIMATE_CELL_POINTS
        )
    elif points.at_most <= CELL_POINTS:
        result_df = search.by_broadcast(packed_queries_df, points_df)
    else:
        result_df = search.by_cells(packed_queries_df, points_df, k, CELL_POINTS)
    return result_df.selectExpr("row.*", "sort_array(neighbours) AS neighbours")


@dataclass(frozen=True)
class _Cells:
    """The points with their assigned ``cell``, the shard count of each non-empty cell, and all bounding boxes."""

    points: DataFrame
    shards: dict[int, int]
    boxes: BoundingBoxes

    @classmethod
    def measure(cls, points_df: DataFrame, cells: int, dimensions: int) -> "_Cells":
        points_df = materialize(points_df)
        bound_aggs = (
            array(*(agg_fn(col("position")[axis]) for axis in range(dimensions)))
            for agg_fn in (F.min, F.max)
        )
        low = np.full((cells, dimensions), np.inf)
        high = np.full((cells, dimensions), -np.inf)
        shard_counts = {}
        for cell, count, mins, maxs in (
            points_df.groupBy("cell").agg(F.count("*"), *bound_aggs).collect()
        ):
            shard_counts[cell], low[cell], high[cell] = (
                math.ceil(count / (CELLS_PER_SHARD * CELL_POINTS)),
                mins,
                maxs,
            )
        return cls(points_df, shard_counts, BoundingBoxes(low, high))


def _build_spatial_partitioning(
    points_df: DataFrame, count: int, points_per_cell: int
) -> Halving:
    """Fit the cell boundaries on a sample. The sample affects only how balanced the cells are, never the result.

    On a long-tailed feature most points are concentrated near the median, so most search radii would cross a split
    there. Each split therefore uses the axis with the largest interquartile range.
    """
    if count <= points_per_cell:
        return Halving([], [])
    depth = min(math.ceil(math.log2(count / points_per_cell)), MAX_DEPTH)
    sample_size = min(SAMPLE_PER_CELL * 2**depth, MAX_SAMPLE)
    sample = (
        points_df.select("position")
        .sample(min(1.0, sample_size / count), seed=0)
        .toArrow()
    )
    return Halving.fit(to_matrix(sample["position"]), depth, quartile_range)[0]


def _count_per_cell(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("cell").count().collect())


@dataclass(frozen=True)
class _NeighbourSearch:
    """Settings and execution strategies for one join. The last row of ``fold_stretch`` (``_NO_FOLD``) is all ones."""

    k: int
    sum_ties: bool
    fold_stretch: np.ndarray
    neighbours_column: str

    def by_broadcast(self, queries_df: DataFrame, points_df: DataFrame) -> DataFrame:
        spark = queries_df.sparkSession
        k = self.k
        sum_ties = self.sum_ties
        fold_stretch = self.fold_stretch
        broadcast_points = spark.sparkContext.broadcast(points_df.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell = Cell(broadcast_points.value, sum_ties)
            for batch in batches:
                yield from cell.search(pa.table(batch), k, fold_stretch).to_batches()

        repartitioned_df = repartition_small_scan(queries_df, cores(spark))
        return repartitioned_df.mapInArrow(
            search_partition, f"{queries_df.schema.toDDL()}, {self.neighbours_column}"
        )

    def by_cells(
        self,
        queries_df: DataFrame,
        points_df: DataFrame,
        certain: int,
        points_per_cell: int,
    ) -> DataFrame:
        spark = queries_df.sparkSession
        fold_stretch = self.fold_stretch
        keyed_queries_df = queries_df.withColumn(
            "query_id", monotonically_increasing_id()
        )
        points_df, num_points = materialize_and_count(points_df)
        partitioner = _build_spatial_partitioning(
            points_df, num_points, points_per_cell
        )

        @arrow_udf("int")
        def assign_cell(position: pa.Array) -> pa.Array:
            return pa.array(partitioner.part_of(to_matrix(position)), pa.int32())

        home_probes_df, cell_points_df = (
            df.withColumn("cell", assign_cell("position"))
            for df in (keyed_queries_df, points_df)
        )
        compute_cell_stats = partial(
            _Cells.measure,
            cell_points_df,
            2 ** len(partitioner.cuts),
            fold_stretch.shape[1],
        )
        home_probes_df, cells = run_concurrently(
            spark, [partial(materialize, home_probes_df), compute_cell_stats]
        )
        boxes = cells.boxes

        @arrow_udf("array<int>")
        def find_other_cells(
            position: pa.Array, fold: pa.Array, reach: pa.Array
        ) -> pa.Array:
            positions = to_matrix(position)
            rows, cell_ids, _ = boxes.within(
                positions, fold_stretch[fold.to_numpy()], reach.to_numpy()
            )
            is_other_cell = cell_ids != partitioner.part_of(positions)[rows]
            offsets = np.searchsorted(
                rows[is_other_cell], np.arange(len(positions) + 1)
            )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), cell_ids[is_other_cell].astype(np.int32)
            )

        reach = col("reach")
        if certain < self.k:
            reach = expr(
                f"if(size(neighbours) >= {self.k}, neighbours[{certain - 1}].squared_distance, reach)"
            )
        first_pass_df = materialize(
            self._visit(home_probes_df, cells).withColumn(
                "others", find_other_cells("position", "fold", reach)
            )
        )
        other_probes_df = first_pass_df.filter("shard = 0").selectExpr(
            "query_id", "position", "fold", "reach", "explode(others) AS cell"
        )
        second_pass_df = self._visit(other_probes_df, cells).filter(
            "size(neighbours) > 0"
        )
        # Most queries are fully resolved in their home cell, so their results can skip the merge shuffle.
        is_resolved = (size("others") == 0) & lit(
            all(num_shards == 1 for num_shards in cells.shards.values())
        )
        candidates_df = union_by_name(
            [first_pass_df.filter(~is_resolved), second_pass_df]
        ).select("query_id", "row", "neighbours")
        # Merge with as many partitions as the first pass, so that memory per task stays bounded.
        by_query = candidates_df.repartition(
            max(first_pass_df.rdd.getNumPartitions(), 1), "query_id"
        ).groupBy("query_id")
        merged_df = by_query.agg(
            first("row", ignorenulls=True).alias("row"),
            flatten(collect_list("neighbours")).alias("neighbours"),
        )
        return (
            first_pass_df.filter(is_resolved)
            .select("row", "neighbours")
            .unionByName(merged_df.drop("query_id"))
        )

    def _visit(self, probes_df: DataFrame, cells: _Cells) -> DataFrame:
        """Search the ``cell`` of each probe, returning one row per probe and shard of that cell."""
        spark = probes_df.sparkSession
        k = self.k
        sum_ties = self.sum_ties
        fold_stretch = self.fold_stretch
        probes_per_cell = _count_per_cell(probes_df)
        probes_per_task = np.clip(
            sum(probes_per_cell.values()) / cores(spark),
            MIN_TASK_QUERIES,
            MAX_TASK_QUERIES,
        )
        task_layout, num_tasks = [], 0
        for cell, num_probes in sorted(probes_per_cell.items()):
            num_shards = cells.shards.get(cell, 1)
            num_replicas = math.ceil(num_probes / probes_per_task)
            task_layout.append((cell, num_tasks, num_shards, num_replicas))
            num_tasks += num_shards * num_replicas
        task_layout = broadcast(
            create_summary_df(
                spark, task_layout, "cell int, first_task int, shards int, copies int"
            )
        )

        def repartition_by_task(
            rows: DataFrame, shard_sql: str, replica_sql: str
        ) -> DataFrame:
            assigned_df = rows.join(task_layout, "cell").selectExpr(
                "*", f"{shard_sql} AS shard", f"{replica_sql} AS copy"
            )
            # Re-alias the columns so that the two sides have distinct attribute IDs when they share a source table.
            aliased_cols = (
                f"{name} AS {name}" for name in rows.columns if name != "cell"
            )
            assigned_df = assigned_df.selectExpr(
                "first_task + shard * copies + copy AS task", "shard", *aliased_cols
            )
            return assigned_df.repartitionById(
                min(max(num_tasks, 1), MAX_PARTITIONS), "task"
            )

        def search_shard(queries: pa.Table, points: pa.Table) -> pa.Table:
            return Cell(points.drop_columns(["task", "shard"]), sum_ties).search(
                queries, k, fold_stretch
            )

        probes_df = repartition_by_task(
            probes_df,
            "explode(sequence(0, shards - 1))",
            "pmod(hash(query_id), copies)",
        )
        points_df = repartition_by_task(
            cells.points,
            "pmod(hash(position), shards)",
            "explode(sequence(0, copies - 1))",
        )
        cogrouped = probes_df.groupBy("task").cogroup(points_df.groupBy("task"))
        return cogrouped.applyInArrow(
            search_shard, f"{probes_df.schema.toDDL()}, {self.neighbours_column}"
        )
