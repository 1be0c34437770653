"""Merkle manifest of a corpus: a root hash that commits to every row, plus the persisted tree.

Each row is a leaf. Within a source, leaves are sorted by id, and each group of ``fan_out`` consecutive nodes is hashed
into a parent until a single *subroot* remains. The subroots, sorted by source, are combined into the root in the same
way, so changing one source does not affect the subroots of the others. Digests are lowercase hex SHA-256, and a
parent's digest is the hash of its children's concatenated digests. A manifest directory contains::

    leaves/        doc_id, position (global leaf index), digest, parent, slot (index among the parent's children)
    nodes/         node, digest, children, parent, slot, is_subroot, first_leaf, last_leaf
    sources/       source, n_leaves, subroot
    summary.json   root hash and build parameters; written last as the commit marker

No source is sorted in a single task: leaves are indexed with a range-partitioned sort, and each group holds only the
children of one parent.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from epipanel.llm.corpus import Materializer, working_tables
from epipanel.operators.reshape import union_by_name
from epipanel.runtime import create_summary_df
from epipanel.sources.folder import Folder

HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
# Enough salt buckets (lanes) per task for hash partitioning to distribute them evenly.
LANES_PER_TASK = 16

_SUMMARY_FILE = "summary.json"
_TOP_TREE_ID = -1
_LEAF_COLUMNS = ("doc_id", "first_leaf AS position", "digest", "parent", "slot")
_NODE_COLUMNS = (
    "node",
    "digest",
    "children",
    "parent",
    "slot",
    "is_subroot",
    "first_leaf",
    "last_leaf",
)


@dataclass(frozen=True)
class Manifest:
    """Manifest tables and metadata. Leaves, if any, are at most ``height`` levels below the ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    sources: DataFrame
    root: str | None
    n_leaves: int
    height: int
    columns: list[str]
    fan_out: int


@dataclass(frozen=True)
class Lanes:
    """Splits leaves into salt buckets (lanes) of ``size`` consecutive leaves, for joins with their ancestors.

    A source or an upper-level node is a hot key because it covers a large share of the leaves. Replicating it to each
    of its lanes spreads the join across tasks.
    """

    size: int

    @classmethod
    def of(cls, spark: SparkSession, n_leaves: int) -> "Lanes":
        return cls(
            1
            + n_leaves
            // (LANES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")))
        )

    def holding(self, position_col: str) -> Column:
        return expr(f"{position_col} DIV {self.size}")

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``lane`` that its ``first_leaf`` to ``last_leaf`` range overlaps."""
        lane_ids = sequence(self.holding("first_leaf"), self.holding("last_leaf"))
        # The planner underestimates exploded rows, so force a sort-merge join to prevent a broadcast.
        return df.withColumn("lane", explode(lane_ids)).hint("merge")


def leaf_digest(columns: Sequence[str] = HASHED_COLUMNS) -> Column:
    """Return the row digest. Each value is encoded as ``<byte length>:<text>``, and null as ``-``."""
    values = [col(name).cast("string") for name in columns]
    fields = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*fields), 256)


def write_manifest(
    docs: DataFrame,
    path: str,
    columns: Sequence[str] = HASHED_COLUMNS,
    source: str = "source",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Write a manifest of the given ``columns`` of ``docs`` to the new directory ``path``, ignoring other columns.

    Texts are read once, in full, and never shuffled. Null hashes differently from the empty string, and null sources
    and ids sort first. Every row becomes a leaf, including duplicates, and ties on id are broken by digest, so the root
    is independent of row order and partitioning. An empty table has no root.
    """
    if fan_out < 2:
        raise ValueError("a parent needs room for at least two children")
    spark = docs.sparkSession
    digest = leaf_digest(columns).alias("digest")
    with working_tables(spark, "manifest") as store:
        digests = store(
            docs.select(
                col(source).cast("string").alias("source"),
                col("doc_id").cast("long"),
                digest,
            )
        )
        indexed_df = _with_row_index(digests, "leaf", store)
        extents = indexed_df.groupBy("source").agg(
            F.min("leaf").alias("first_leaf"), F.max("leaf").alias("last_leaf")
        )
        trees = _with_row_index(store(extents), "tree", store).withColumn(
            "width", expr("last_leaf - first_leaf + 1")
        )
        n_trees, n_leaves, max_width = (
            trees.selectExpr("count(*)", "sum(width)", "max(width)").fillna(0).first()
        )

        builder = _MerkleLevelBuilder(fan_out, n_trees, store)
        lanes = Lanes.of(spark, n_leaves)
        leaves = store(
            builder.linked(_assign_leaves_to_trees(indexed_df, trees, lanes), level=0)
        )
        source_levels = builder.above(leaves, max_width)
        subroots = union_by_name(
            [
                level.select("tree", *_NODE_COLUMNS[3:], "digest")
                for level in (leaves, *source_levels)
            ]
        )
        subroots = store(subroots.filter("is_subroot"))
        top_tree_cols = {
            "tree": lit(_TOP_TREE_ID).cast("long"),
            "place": col("tree"),
            "width": lit(n_trees),
        }
        top_levels = builder.above(subroots.withColumns(top_tree_cols), n_trees)

        leaves.selectExpr(*_LEAF_COLUMNS).write.parquet(f"{path}/leaves")
        union_by_name(
            [level.select(*_NODE_COLUMNS) for level in (*source_levels, *top_levels)]
        ).write.parquet(f"{path}/nodes")
        sources = trees.join(subroots.select("tree", "digest"), "tree")
        sources.selectExpr(
            "source", "width AS n_leaves", "digest AS subroot"
        ).write.parquet(f"{path}/sources")
        root = (
            (top_levels[-1] if n_trees > 1 else subroots)
            .select(F.max("digest"))
            .first()[0]
        )
    summary = {
        "root": root,
        "n_leaves": n_leaves,
        "height": len(source_levels) + len(top_levels),
    }
    Folder(spark, path).publish(
        _SUMMARY_FILE, summary | {"columns": list(columns), "fan_out": fan_out}
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest written to ``path`` by ``write_manifest``."""
    summary = Folder(spark, path).read(_SUMMARY_FILE)
    return Manifest(
        *(
            spark.read.parquet(f"{path}/{name}")
            for name in ("leaves", "nodes", "sources")
        ),
        **summary,
    )


@dataclass(frozen=True)
class _MerkleLevelBuilder:
    """Builds trees in parallel. ``place`` is a node's index among the ``width`` nodes on its level of its ``tree``."""

    fan_out: int
    n_trees: int
    store: Materializer

    def linked(self, nodes: DataFrame, level: int) -> DataFrame:
        """Add each node's ``parent`` and ``slot``. Subroots link into the top tree, and the root has no parent."""

        def build_parent_ref(tree: Column, parent_level: int, index_col: str) -> Column:
            parent = concat_ws(
                "/", tree, lit(parent_level), expr(f"{index_col} DIV {self.fan_out}")
            )
            return struct(
                parent.alias("parent"),
                (col(index_col) % self.fan_out).cast("int").alias("slot"),
            )

        is_subroot = (col("width") == 1) & (col("tree") != _TOP_TREE_ID)
        parent_ref = when(
            col("width") > 1, build_parent_ref(col("tree"), level + 1, "place")
        )
        parent_ref = parent_ref.when(
            is_subroot & lit(self.n_trees > 1),
            build_parent_ref(lit(_TOP_TREE_ID), 1, "tree"),
        )
        return nodes.withColumns(
            {
                "parent": parent_ref["parent"],
                "slot": parent_ref["slot"],
                "is_subroot": is_subroot,
            }
        )

    def above(self, nodes: DataFrame, max_width: int) -> list[DataFrame]:
        """Build the levels above linked ``nodes``, up to the root of the widest tree.

        Always returns at least one level, which may be empty.
        """
        levels = []
        for level in count(1):
            sibling_groups = nodes.filter("width > 1").groupBy(
                "tree", col("parent").alias("node")
            )
            parents = sibling_groups.agg(
                expr(f"min(place) DIV {self.fan_out} AS place"),
                expr(f"(min(width) - 1) DIV {self.fan_out} + 1 AS width"),
                array_join(
                    sort_array(collect_list(struct("slot", "digest")))["digest"], ""
                ).alias("children"),
                F.min("first_leaf").alias("first_leaf"),
                F.max("last_leaf").alias("last_leaf"),
            )
            nodes = self.store(
                self.linked(parents.withColumn("digest", sha2("children", 256)), level)
            )
            levels.append(nodes)
            if (max_width := math.ceil(max_width / self.fan_out)) <= 1:
                return levels


def _with_row_index(df: DataFrame, index_col: str, store: Materializer) -> DataFrame:
    """Add a zero-based index to a materialized ``df``, ordered by all columns. Duplicate rows may span partitions."""
    sort_cols = [*df.columns, "serial"]
    partitioned_df = df.withColumn(
        "serial", monotonically_increasing_id()
    ).repartitionByRange(*sort_cols)
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    sorted_df = store(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(id_cols)
    )
    # Safe to collect: there is only one row per partition.
    stats = sorted(
        sorted_df.groupBy("part")
        .agg(F.min("serial").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    starts = accumulate((stat.rows for stat in stats), initial=0)
    offsets = [
        (stat.part, start - stat.first)
        for stat, start in zip(stats, starts, strict=False)
    ]
    joined_df = sorted_df.join(
        broadcast(create_summary_df(df.sparkSession, offsets, "part int, shift long")),
        "part",
    )
    return joined_df.select(*df.columns, expr("serial + shift").alias(index_col))


def _assign_leaves_to_trees(
    indexed_df: DataFrame, trees: DataFrame, lanes: Lanes
) -> DataFrame:
    join_condition = col("source").eqNullSafe(col("of_tree")) & (
        lanes.holding("leaf") == col("lane")
    )
    joined_df = indexed_df.join(
        lanes.copies(trees.withColumnRenamed("source", "of_tree")), join_condition
    )
    return joined_df.selectExpr(
        "doc_id",
        "digest",
        "tree",
        "leaf - first_leaf AS place",
        "width",
        "leaf AS first_leaf",
        "leaf AS last_leaf",
    )
