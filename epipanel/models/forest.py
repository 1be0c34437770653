"""Distributed random forest with fully grown trees, regardless of training set size (Breiman 2001).

A fully grown forest is larger than its training set, so MLlib, which collects every node on the driver, cannot hold
it. Instead, trees are grown in *layers* of subtrees that are stored in a DataFrame. Each node's rows are sent to one
task. If there are few enough, the task grows the entire branch. Otherwise it receives a sample and chooses only the
next few levels of splits; all of the node's rows are then routed through those splits, and each resulting leaf becomes
a subtree root in the next layer.

Rows are never replicated per tree ahead of a join: Spark estimates the replicated data to be no larger than its source
and would collect it on the driver for a broadcast. Rows are replicated inside tasks, and only the copies used to grow
a subtree are shuffled.

All randomness comes from hashing the seed with a row's keys or a node's ID, so the forest is identical on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epipanel.functions.numeric import root_mean_square
from epipanel.models.training import TrainingSet, feature_array
from epipanel.operators.cell_search import to_matrix
from epipanel.operators.keys import require_columns
from epipanel.operators.reshape import union_by_name
from epipanel.operators.tree_growth import TreeParams, grow_subtree
from epipanel.operators.tree_pieces import (
    LeafAssignment,
    packed,
    find_node_indices,
    run_boundaries,
    uniform,
    unpacked,
)
from epipanel.operators.tree_routing import TreeRouter
from epipanel.runtime import estimate_num_partitions, materialize

TREES = 50
NODE_ROWS = 5
# Approximate per-task limits: rows used to grow one subtree, and rows routed through the trees per batch.
GROWING_ROWS, DESCENDING_ROWS = 50_000, 200_000
# Broadcast the forest if it has at most this many nodes (about 10 bytes each).
BROADCAST_NODES = 1 << 20
# When growing from a sample, do not split nodes that hold less than this fraction of it.
_SAMPLED_NODE_SHARE = 1 / 64
# Output batch size for rows that carry one prediction per tree.
_VOTING_ROWS = 10_000

_SUBTREES = "node bigint, final boolean, feature array<bigint>, threshold array<double>, left array<bigint>, mean array<double>"
_RANKS = ("target_rank", "position_rank")


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest, stored as ``subtrees`` keyed by ``layer`` and root ``node``. Tree roots are numbered from 0."""

    features: list[str]
    subtrees: DataFrame
    trees: int
    layers: int
    target_mean: float

    def tree_values(self, positions_df: DataFrame) -> DataFrame:
        """Return each tree's ``predicted`` value for each ``position`` (feature vector)."""

        def append_predictions(
            batch: pa.Table, assignments: Iterator[LeafAssignment]
        ) -> Iterator[pa.Table]:
            return (
                batch.append_column("predicted", [assignment.predicted])
                for assignment in assignments
            )

        return self._descent().apply(
            positions_df.select("position"),
            append_predictions,
            "position array<double>, predicted double",
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        def aggregate_predictions(
            batch: pa.Table, assignments: Iterator[LeafAssignment]
        ) -> Iterator[pa.Table]:
            trees, total, low, high = (
                np.full(len(batch), initial) for initial in (0, 0.0, np.inf, -np.inf)
            )
            for *_, value in assignments:
                trees = trees + 1
                total = total + value
                low = np.minimum(low, value)
                high = np.maximum(high, value)
            yield pa.table(
                {
                    "position": batch["position"],
                    "trees": trees,
                    "total": total,
                    "low": low,
                    "high": high,
                }
            )

        require_columns(rows, self.features)
        vectorized_df = rows.withColumn("position", _feature_vector(self.features))
        schema = "position array<double>, trees bigint, total double, low double, high double"
        partials_df = self._descent().apply(
            vectorized_df.select("position").distinct(), aggregate_predictions, schema
        )
        # If all trees agree, return their value exactly to avoid rounding error from averaging.
        mean = expr(
            "if(min(low) = max(high), min(low), try_divide(sum(total), sum(trees))) AS predicted"
        )
        means_df = materialize(partials_df.groupBy("position").agg(mean))
        # Fall back to the target mean: with very few rows, every bootstrap sample can be empty.
        predicted = coalesce("predicted", lit(self.target_mean)).alias("predicted")
        return vectorized_df.join(means_df.hint("merge"), "position", "left").select(
            *rows.columns, predicted
        )

    def leaves(self, training: TrainingSet) -> DataFrame:
        """Return each leaf's ``tree`` and ``depth`` by re-routing the ``training`` set the forest was fitted on.

        ``rows`` is the number of bootstrap sample rows in the leaf. ``divisible`` is true if both their targets and
        their feature vectors vary, meaning that the leaf could have been split further.
        """
        rows = _training_examples(training, training.rows).withColumn(
            "place", xxhash64("position")
        )
        samples_df = _bootstrap_samples(rows, self._descent(), 0, "place")
        divisible = "min(target) < max(target) AND min(place) < max(place) AS divisible"
        return samples_df.groupBy("tree", "node", "depth").agg(
            F.sum("weight").alias("rows"), expr(divisible)
        )

    def errors_by_size(self, training: TrainingSet, test_df: DataFrame) -> DataFrame:
        """Compute the RMSE of the forest truncated to its first ``trees`` trees, for every forest size.

        ``out_of_bag_rmse`` scores each ``training`` row using only the trees whose bootstrap sample excludes it, so it
        needs no holdout data. It covers the ``n_out_of_bag`` rows that have at least one such tree. ``test_rmse`` is
        computed on ``test_df``.
        """

        def gather_predictions(
            batch: pa.Table, assignments: Iterator[LeafAssignment]
        ) -> Iterator[pa.Table]:
            tree_ids = []
            predictions = []
            is_test = batch["tested"].to_numpy()
            for assignment in assignments:
                in_bag, _ = assignment.sample(batch["draw"].to_numpy(), 0)
                assignment.predicted[in_bag[~is_test[in_bag]]] = np.nan
                tree_ids.append(assignment.tree)
                predictions.append(assignment.predicted)
            for start in range(0, len(batch) if tree_ids else 0, _VOTING_ROWS):
                chunk = batch.drop_columns("position").slice(start, _VOTING_ROWS)
                chunk_predictions = np.column_stack(
                    [values[start : start + _VOTING_ROWS] for values in predictions]
                )
                offsets = np.arange(len(chunk) + 1, dtype=np.int32) * len(tree_ids)
                chunk = chunk.append_column(
                    "trees",
                    pa.ListArray.from_arrays(offsets, np.tile(tree_ids, len(chunk))),
                )
                yield chunk.append_column(
                    "votes",
                    pa.ListArray.from_arrays(offsets, chunk_predictions.ravel()),
                )

        @arrow_udf("array<double>")
        def cumulative_mean(prediction_lists: pa.Array) -> pa.Array:
            values = to_matrix(prediction_lists)
            counts = np.cumsum(~np.isnan(values), axis=1).ravel()
            means = pa.array(
                np.nancumsum(values, axis=1).ravel() / np.maximum(counts, 1),
                mask=counts == 0,
            )
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], means
            )

        train_examples_df = _training_examples(training, training.rows).withColumn(
            "tested", lit(False)
        )
        test_examples_df = _training_examples(training, test_df).withColumn(
            "tested", lit(True)
        )
        schema = "target double, draw bigint, tested boolean, trees array<bigint>, votes array<double>"
        partials_df = self._descent().apply(
            train_examples_df.unionByName(test_examples_df), gather_predictions, schema
        )
        partitioned_df = partials_df.repartition(
            estimate_num_partitions(test_df.sparkSession, 4 * training.size), "draw"
        )
        merged_df = partitioned_df.groupBy("draw", "tested", "target").agg(
            sort_array(collect_list(struct("trees", "votes"))).alias("shares")
        )
        oob_residual, test_residual = (
            when(col("tested") == flag, col("residual")) for flag in (False, True)
        )
        return (
            merged_df.withColumns(
                {
                    "trees": flatten("shares.trees"),
                    "means": cumulative_mean(flatten("shares.votes")),
                }
            )
            .selectExpr(
                "tested", "target", "inline(arrays_zip(trees, means)) AS (tree, mean)"
            )
            .selectExpr("int(tree + 1) AS trees", "tested", "mean - target AS residual")
            .groupBy("trees")
            .agg(
                F.count(oob_residual).alias("n_out_of_bag"),
                root_mean_square(oob_residual).alias("out_of_bag_rmse"),
                root_mean_square(test_residual).alias("test_rmse"),
            )
        )

    def save(self, path: str) -> dict[str, Any]:
        self.subtrees.write.parquet(path, compression="zstd")
        return {name: value for name, value in vars(self).items() if name != "subtrees"}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, document: dict[str, Any]
    ) -> "ForestModel":
        return cls(
            subtrees=spark.read.schema(f"{_SUBTREES}, layer int").parquet(path),
            **document,
        )

    def _descent(self) -> TreeRouter:
        return _descent(self.subtrees, self.trees, self.layers, self.features)


def fit_forest(
    training: TrainingSet,
    trees: int = TREES,
    node_rows: int = NODE_ROWS,
    max_depth: float = math.inf,
    growing_rows: int = GROWING_ROWS,
) -> ForestModel:
    """Fit a random forest, growing each tree on a bootstrap sample.

    Each split considers a third of the features, sampled from the non-constant ones. A node is split until it has at
    most ``node_rows`` rows, or its target or all of its features are constant. ``max_depth`` is unlimited by default.

    ``growing_rows`` bounds task memory: splits for larger nodes are chosen on a sample of about that size. Leaf values
    use all rows regardless of this setting.
    """
    params = TreeParams(max(len(training.features) // 3, 1), node_rows, max_depth)
    layer_dfs = []
    upper_layers_df = None
    for layer in count():
        router = _descent(upper_layers_df, trees, layer, training.features)
        subtrees = materialize(_grow_layer(training, router, params, growing_rows))
        layer_dfs.append(subtrees.withColumn("layer", lit(layer)))
        if subtrees.filter("NOT final").isEmpty():
            return ForestModel(
                training.features,
                union_by_name(layer_dfs),
                trees,
                len(layer_dfs),
                training.target_mean,
            )
        # Recomputing the bootstrap samples and routing them through the upper layers is cheaper than persisting them.
        upper_layers_df = materialize(union_by_name(layer_dfs).filter("NOT final"))


def _descent(
    subtrees: DataFrame | None, trees: int, num_layers: int, features: list[str]
) -> TreeRouter:
    return TreeRouter(
        subtrees,
        trees,
        num_layers,
        max(len(features), 1),
        BROADCAST_NODES,
        DESCENDING_ROWS,
    )


def _feature_vector(features: list[str]) -> Column:
    return feature_array(features).cast("array<double>").alias("position")


def _training_examples(training: TrainingSet, rows: DataFrame) -> DataFrame:
    """Select each row's ``position``, ``target`` and ``draw``, the hash that determines bootstrap sample membership."""
    row_hash = xxhash64(lit(training.seed), *training.keys).alias("draw")
    return rows.select(
        _feature_vector(training.features),
        col(training.target).cast("double").alias("target"),
        row_hash,
    )


def _bootstrap_samples(
    rows: DataFrame, router: TreeRouter, num_layers: int, *hash_cols: str
) -> DataFrame:
    """Return each tree's bootstrap rows that pass through ``num_layers`` layers, with their leaf and ``weight``."""

    def select_in_bag_rows(
        batch: pa.Table, assignments: Iterator[LeafAssignment]
    ) -> Iterator[pa.Table]:
        row_hashes = batch["draw"].to_numpy()
        passthrough = {name: batch[name].to_numpy() for name in ("target", *hash_cols)}
        for assignment in assignments:
            in_bag, weights = assignment.sample(row_hashes, num_layers)
            columns = {
                "tree": np.full(len(batch), assignment.tree),
                "node": assignment.node,
                "depth": assignment.depth,
                **passthrough,
            }
            yield pa.table(
                {"weight": weights}
                | {name: values[in_bag] for name, values in columns.items()}
            )

    schema = "weight bigint, tree bigint, node bigint, depth bigint, target double"
    return router.apply(
        rows,
        select_in_bag_rows,
        ", ".join([schema, *(f"{name} bigint" for name in hash_cols)]),
    )


def _oversized_node_stats(
    rows: DataFrame, router: TreeRouter, growing_rows: int
) -> DataFrame:
    """Aggregate totals and min/max ranks for nodes with more than ``growing_rows`` rows (64 bytes per node)."""
    stats_df = (
        _bootstrap_samples(rows, router, router.layers, *_RANKS)
        .groupBy("node")
        .agg(
            F.count("*").alias("size"),
            F.sum("weight").alias("weight"),
            expr("sum(weight * target) / sum(weight) AS mean"),
            *(
                expr(f"{agg_func}({rank}) AS {agg_func}_{rank}")
                for agg_func in ("min", "max")
                for rank in _RANKS
            ),
        )
    )
    return stats_df.filter(col("size") > growing_rows)


def _grow_layer(
    training: TrainingSet, router: TreeRouter, params: TreeParams, growing_rows: int
) -> DataFrame:
    """Grow one subtree per leaf of the last layer in ``router``. A ``final`` subtree needs no further splits."""
    spark = training.rows.sparkSession
    seed = training.seed
    layer = router.layers
    record_dtype = np.dtype(
        [
            ("position", "<f8", (router.dimensions,)),
            ("target", "<f8"),
            ("draw", "<i8"),
            ("weight", "i1"),
        ]
    )
    # Always sample the min- and max-ranked rows by target and by position: if any rows differ, these do too.
    ranks = (
        expr(f"shiftleft(xxhash64({name}), 32) | shiftrightunsigned(draw, 32)")
        for name in ("target", "position")
    )
    rows = _training_examples(training, training.rows).withColumns(
        dict(zip(_RANKS, ranks, strict=True))
    )
    stats_df = _oversized_node_stats(rows, router, growing_rows)
    oversized_bc = spark.sparkContext.broadcast(
        (stats_df if training.size > growing_rows else stats_df.limit(0)).toArrow()
    )

    def compute_sample_mask(
        batch: pa.Table, indices: np.ndarray, assignment: LeafAssignment
    ) -> np.ndarray:
        stats_indices = find_node_indices(
            assignment.node[indices], oversized_bc.value["node"]
        )
        mask = stats_indices < 0
        candidates = indices[~mask]
        node_stats = oversized_bc.value.take(stats_indices[~mask])
        random_values = uniform(
            assignment.node[candidates],
            batch["draw"].to_numpy()[candidates],
            assignment.depth[candidates],
        )
        is_sampled = random_values * node_stats["size"].to_numpy() < growing_rows
        for name in _RANKS:
            rank = batch[name].to_numpy()[candidates]
            is_sampled |= (rank == node_stats[f"min_{name}"].to_numpy()) | (
                rank == node_stats[f"max_{name}"].to_numpy()
            )
        mask[~mask] = is_sampled
        return mask

    def pack_node_samples(
        batch: pa.Table, assignments: Iterator[LeafAssignment]
    ) -> Iterator[pa.Table]:
        batch, records = batch.combine_chunks(), np.zeros(len(batch), record_dtype)
        records["position"] = to_matrix(batch["position"])
        records["target"], records["draw"] = (
            batch["target"].to_numpy(),
            batch["draw"].to_numpy(),
        )
        for assignment in assignments:
            indices, weights = assignment.sample(records["draw"], layer)
            records["weight"][indices] = weights
            if len(indices := indices[compute_sample_mask(batch, indices, assignment)]):
                indices = indices[np.argsort(assignment.node[indices])]
                sample, bounds = records.take(indices), run_boundaries(
                    assignment.node[indices]
                )
                first_indices = indices[bounds[:-1]]
                payloads = [
                    packed(sample[start:end]) for start, end in pairwise(bounds)
                ]
                yield pa.table(
                    {
                        "node": assignment.node[first_indices],
                        "depth": assignment.depth[first_indices],
                        "records": payloads,
                    }
                )

    def grow_node_subtree(node_table: pa.Table) -> pa.Table:
        node = node_table["node"][0].as_py()
        depth = node_table["depth"][0].as_py()
        sample, _ = unpacked(node_table["records"], record_dtype)
        sample, [stats_index] = sample.take(
            np.argsort(sample["draw"])
        ), find_node_indices(np.array([node]), oversized_bc.value["node"])
        weights = sample["weight"].astype(np.int64)
        has_all_rows = bool(stats_index < 0)
        min_node_size = params.smallest
        if not has_all_rows:
            min_node_size = weights.sum() * max(
                min_node_size / oversized_bc.value["weight"][stats_index].as_py(),
                _SAMPLED_NODE_SHARE,
            )
        subtree_params = TreeParams(params.tries, min_node_size, params.deepest - depth)
        rng = np.random.default_rng([seed % 2**64, node % 2**64])
        subtree = grow_subtree(
            sample["position"].copy(),
            sample["target"].copy(),
            weights,
            subtree_params,
            rng,
        )
        if not has_all_rows:
            subtree.mean[0] = oversized_bc.value["mean"][stats_index].as_py()
        arrays = {name: [values] for name, values in subtree._asdict().items()}
        return pa.table(
            {
                "node": [node],
                "final": [has_all_rows or len(subtree.mean) == 1],
                **arrays,
            }
        )

    num_partitions = estimate_num_partitions(
        spark,
        router.trees * (training.size if layer else min(training.size, growing_rows)),
    )
    samples_df = router.apply(
        rows, pack_node_samples, "node bigint, depth bigint, records binary"
    )
    partitioned_df = samples_df.withColumn(
        "part", pmod("node", lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "part")
    return partitioned_df.groupBy("part", "node").applyInArrow(
        grow_node_subtree, _SUBTREES
    )
