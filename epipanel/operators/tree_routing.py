"""Route rows through the trees of a forest without replicating every row for every tree.

A small forest is broadcast. For a large one, the rows are shuffled once into cells of similar positions, and each cell
receives the subtrees pruned to its bounding box. A leaf overlaps few boxes, so the shuffle contains only a few copies
of the forest regardless of the row count. A cell with too many rows is salted, with its subtrees replicated, and a cell
that reaches too much of the forest is sharded by tree.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    length,
    lit,
)

from epipanel.operators import cell_search, tree_growth, tree_pieces
from epipanel.operators.cell_search import Halving, to_matrix
from epipanel.operators.neighbours import MAX_DEPTH, MAX_SAMPLE, SAMPLE_PER_CELL
from epipanel.operators.reshape import union_by_name
from epipanel.operators.tree_pieces import (
    PIECES,
    LeafAssignment,
    route_to_leaves,
    assign_to_roots,
    blocks,
    prune_to_cells,
    find_reachable_leaves,
)
from epipanel.runtime import (
    cores,
    materialize,
    materialize_and_count,
    create_summary_df,
)

for module in (cell_search, tree_growth, tree_pieces):
    cloudpickle.register_pickle_by_value(module)

# Target number of forest nodes per cell, and approximate limit on the bytes of pruned subtrees per task.
CELL_NODES, TASK_BYTES = 1 << 22, 48 << 20
_RANKS = 4096

LeafProcessor = Callable[[pa.Table, Iterator[LeafAssignment]], Iterator[pa.Table]]


@dataclass(frozen=True)
class TreeRouter:
    """Routes rows through ``trees`` trees made of ``layers`` layers of ``subtrees``. With no layers, each is a root.

    Forests of up to ``broadcast_nodes`` nodes are broadcast. A task processes about ``block_rows`` rows at a time.
    """

    subtrees: DataFrame | None
    trees: int
    layers: int
    dimensions: int
    broadcast_nodes: int
    block_rows: int

    def apply(
        self, rows: DataFrame, processor: LeafProcessor, schema: str
    ) -> DataFrame:
        """Apply ``processor`` to blocks of ``rows`` and their leaf assignments. ``rows`` needs a ``position`` column.

        Each row is routed through each tree exactly once. A call covers consecutive trees, usually all of them.
        """
        num_trees, block_rows, broadcast_forest = self.trees, self.block_rows, None
        if self.layers:
            num_nodes = self.subtrees.selectExpr("sum(size(feature))").first()[0] or 0
            if num_nodes > self.broadcast_nodes:
                return self._by_cells(rows, num_nodes, processor, schema)
            unbounded_box = [
                np.full((1, self.dimensions), bound) for bound in (-np.inf, np.inf)
            ]
            forest_df = _prune_subtrees(
                self._with_cells([0], *unbounded_box), *unbounded_box
            )
            broadcast_forest = rows.sparkSession.sparkContext.broadcast(
                forest_df.toArrow()
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_rows):
                assignments = (
                    route_to_leaves(
                        broadcast_forest.value, to_matrix(block["position"])
                    )
                    if broadcast_forest
                    else assign_to_roots(num_trees, len(block))
                )
                for result in processor(block, assignments):
                    yield from result.to_batches()

        return rows.mapInArrow(process_partition, schema)

    def _by_cells(
        self, rows: DataFrame, nodes: int, processor: LeafProcessor, schema: str
    ) -> DataFrame:
        spark, columns = rows.sparkSession, rows.columns
        rows, count = materialize_and_count(rows)
        if not count:
            return create_summary_df(spark, [], schema)
        target_cells = min(
            max(count / self.block_rows, nodes / CELL_NODES, cores(spark)), count
        )
        rows_with_cell = rows.withColumn(
            "cell",
            _assign_cell(
                rows, count, min(math.ceil(math.log2(target_cells)), MAX_DEPTH)
            ),
        )
        cell_sizes, *bounds = self._boxes(rows_with_cell)
        reachable_subtrees = self._with_cells(list(cell_sizes), *bounds)

        # Trees are similar, so estimate each cell's bytes from one. This affects only the task layout, not the result.
        first_tree = _prune_subtrees(reachable_subtrees.filter("tree = 0"), *bounds)
        tree_bytes_by_cell = dict(
            first_tree.groupBy("cell").agg(F.sum(length("nodes"))).collect()
        )
        layout, num_tasks = [], 0
        for cell, size in cell_sizes.items():
            num_shards = min(
                math.ceil(tree_bytes_by_cell.get(cell, 1) * self.trees / TASK_BYTES),
                self.trees,
            )
            num_copies = max(round(size / self.block_rows), 1)
            layout.append((cell, num_tasks, num_shards, num_copies))
            num_tasks += num_shards * num_copies
        layout = broadcast(
            create_summary_df(
                spark, layout, "cell int, first_task int, shards int, copies int"
            )
        )

        def assign_tasks(df: DataFrame, shard_expr: str, copy_expr: str) -> DataFrame:
            replicated = df.join(layout, "cell").selectExpr(
                "*", f"{shard_expr} AS shard", f"{copy_expr} AS copy"
            )
            return replicated.selectExpr(
                "int(first_task + shard * copies + copy) AS task", *df.columns
            ).drop("cell")

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_batches, piece_batches = [], []
            for batch in batches:
                row_batches.append(
                    batch.select(columns).filter(batch["nodes"].is_null())
                )
                piece_batches.append(
                    batch.select(["tree", "node", "layer", "nodes"]).filter(
                        batch["nodes"].is_valid()
                    )
                )
            if sum(map(len, row_batches)):
                block = pa.Table.from_batches(row_batches).combine_chunks()
                for result in processor(
                    block,
                    route_to_leaves(
                        pa.Table.from_batches(piece_batches),
                        to_matrix(block["position"]),
                    ),
                ):
                    yield from result.to_batches()

        task_inputs = [
            assign_tasks(
                rows_with_cell,
                "explode(sequence(0, shards - 1))",
                f"pmod(xxhash64({', '.join(columns)}), copies)",
            ),
            assign_tasks(
                _prune_subtrees(reachable_subtrees, *bounds),
                f"tree * shards DIV {self.trees}",
                "explode(sequence(0, copies - 1))",
            ),
        ]
        return (
            union_by_name(task_inputs)
            .repartitionById(num_tasks, "task")
            .mapInArrow(process_cell, schema)
        )

    def _boxes(
        self, rows_with_cell: DataFrame
    ) -> tuple[dict[int, int], np.ndarray, np.ndarray]:
        """Return each non-empty cell's row count and the bounding boxes' lower and upper bounds. NaN counts as -inf."""
        axis_exprs = [
            f"coalesce(nanvl(position[{axis}], NULL), double('-Infinity'))"
            for axis in range(self.dimensions)
        ]
        bound_cols = (
            array(*(agg_fn(expr(axis_expr)) for axis_expr in axis_exprs))
            for agg_fn in (F.min, F.max)
        )
        cells, sizes, *bounds = zip(
            *sorted(
                rows_with_cell.groupBy("cell").agg(F.count("*"), *bound_cols).collect()
            ),
            strict=True,
        )
        low, high = np.zeros((2, cells[-1] + 1, self.dimensions))
        low[list(cells)], high[list(cells)] = bounds
        return dict(zip(cells, sizes, strict=True)), low, high

    def _with_cells(
        self, cells: list[int], low: np.ndarray, high: np.ndarray
    ) -> DataFrame:
        """Return the subtrees, each with its ``tree`` ID and the ``cells`` whose bounding boxes reach it."""

        def find_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from find_reachable_leaves(batch, low, high)

        all_cells = from_json(lit(str(cells)), "array<int>")
        layers = [
            self.subtrees.filter("layer = 0").withColumns(
                {"tree": col("node"), "cells": all_cells}
            )
        ]
        for layer in range(1, self.layers):
            parent_leaves = (
                layers[-1]
                .filter("NOT final")
                .mapInArrow(find_leaves, "cell int, tree bigint, node bigint")
            )
            cells_by_root = materialize(
                parent_leaves.groupBy("tree", "node").agg(
                    collect_list("cell").alias("cells")
                )
            )
            can_broadcast = (
                cells_by_root.selectExpr("sum(size(cells))").first()[0] or 0
            ) <= self.broadcast_nodes
            layer_subtrees = self.subtrees.filter(col("layer") == layer)
            layers.append(
                layer_subtrees.join(
                    cells_by_root.hint(
                        "broadcast" if can_broadcast else "shuffle_hash"
                    ),
                    "node",
                )
            )
        return union_by_name(layers)


def _prune_subtrees(
    subtrees: DataFrame, low: np.ndarray, high: np.ndarray
) -> DataFrame:
    """Prune each subtree to the bounding box of each of its ``cells``."""

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from prune_to_cells(batch, low, high)

    return subtrees.mapInArrow(prune_partition, PIECES)


def _assign_cell(rows: DataFrame, count: int, depth: int) -> Column:
    """Assign each row to one of ``2 ** depth`` cells. Sampling affects only the balance of the cells, not the result.

    The space is bisected on feature ranks, since trees are also invariant to feature scale.
    """
    sample_size = min(SAMPLE_PER_CELL * 2**depth, MAX_SAMPLE)
    sample = to_matrix(
        rows.select("position")
        .sample(min(1.0, sample_size / count), seed=0)
        .toArrow()["position"]
    )
    quantiles = np.sort(sample, axis=0)[:: math.ceil(len(sample) / _RANKS)].T.copy()

    def to_ranks(positions: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.searchsorted(*axis)
                for axis in zip(quantiles, positions.T, strict=True)
            ]
        )

    partitioner, _ = Halving.fit(to_ranks(sample), depth)

    @arrow_udf("int")
    def find_cell(position: pa.Array) -> pa.Array:
        return pa.array(partitioner.part_of(to_ranks(to_matrix(position))), pa.int32())

    return find_cell("position")
