"""Generate candidate pairs within large buckets of sets without an all-pairs comparison.

``home`` identifies a bucket and ``node`` a set of ``n_shingles`` shingles. Nodes with the same ``label`` are already
connected, and ``shared`` is an upper bound on a node's overlap with any node in its bucket that it has not been compared
with yet. A bucket is partitioned into blocks and each pair of blocks forms a tile, so the number of tiles is quadratic
in the bucket size.

Expensive buckets are therefore split with prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Rare shingles
that occur in exactly the same nodes form a shingle group (``trait``), and groups are ordered by ascending frequency. Two
nodes are compared in the sub-bucket of their first common group. They share no earlier group, so a node is assigned only
to the few sub-buckets where its remaining shingles can still reach the similarity threshold. A sub-bucket that is still
expensive is split again on the next common group, and so on.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from epipanel.llm.corpus import Materializer
from epipanel.llm.words import owners
from epipanel.llm.workers import Columns, column_to_numpy, map_batches
from epipanel.operators.reshape import union_by_name

# These affect performance only, never the result. In order: the average tiles per node above which a bucket is expensive,
# the maximum cost ratio (after / before) of an accepted split, and the maximum in-bucket frequency of a rare shingle.
TILES_PER_NODE = 4
MAX_REMAINING_COST_RATIO = 0.8
RARE_FRACTION = 0.25

# A node's kind is a bitmask with two flags: in its bucket's largest component, and distinctive. Two nodes that share a
# flag need no comparison: they are either already connected or cannot reach the similarity threshold.
_IN_LARGEST, _DISTINCTIVE, _KINDS = 1, 2, 4
_PLACEMENT_COLUMNS = ("home", "node", "label", "kind", "blocks")


@dataclass(frozen=True)
class BucketTiler:
    """Partitions buckets into tiles for pairwise comparison. ``sets`` holds the ``shingles`` of each ``node``."""

    sets: DataFrame
    threshold: Fraction
    block_shingles: int
    store: Materializer

    def blocks(self, condition: Column | bool = True) -> Column:
        """Return an aggregate expression for the number of blocks needed by the members that satisfy ``condition``."""
        return ceil(
            F.sum(self._weight() * lit(condition).cast("int")) / self.block_shingles
        )

    def tiles(self, members: DataFrame) -> DataFrame:
        """Assign nodes to tiles that cover every pair in a bucket that could match and is not yet connected.

        ``leads`` flags the nodes in the lower-numbered block of each tile.
        """
        kind = col("kind")
        other_kind = col("other_kind")
        n_partners = col("partners")
        # Block ids are unique across kinds: the id modulo _KINDS is the kind.
        block = pmod(xxhash64("node"), col("blocks")[kind]) * _KINDS + kind
        return (
            self._in_cheaper_homes(self._with_kinds(members))
            .select(
                "*",
                block.alias("block"),
                posexplode("blocks").alias("other_kind", "partners"),
            )
            .filter((kind.bitwiseAND(other_kind) == 0) & (n_partners > 0))
            .withColumn(
                "partner",
                explode(sequence(other_kind, n_partners * _KINDS - 1, lit(_KINDS))),
            )
            .withColumn(
                "tile",
                xxhash64(least("block", "partner"), greatest("block", "partner")),
            )
            .select(
                "home",
                "tile",
                "node",
                "label",
                (col("block") <= col("partner")).alias("leads"),
            )
        )

    def _in_cheaper_homes(self, members: DataFrame) -> DataFrame:
        """Split expensive buckets while that lowers the total cost, and return members with their bucket's ``blocks``."""
        layout, finalized = self._layout(members), []
        while not (
            expensive := layout.filter(col("cost") > TILES_PER_NODE * col("nodes"))
        ).isEmpty():
            to_split = members.join(
                expensive.select("home", "nodes", "smallest"), "home"
            )
            sub_buckets = self._with_kinds(
                self._branches(to_split if finalized else self._with_traits(to_split))
            )
            new_layout = self._layout(sub_buckets, "parent")
            new_costs = new_layout.groupBy(col("parent").alias("home")).agg(
                F.sum("cost").alias("new_cost")
            )
            improved = expensive.join(new_costs, "home").filter(
                col("new_cost") <= MAX_REMAINING_COST_RATIO * col("cost")
            )
            split_ids = self.store(improved.select("home"))
            finalized.append(
                members.join(
                    layout.join(split_ids, "home", "left_anti"), "home"
                ).select(*_PLACEMENT_COLUMNS)
            )
            members = sub_buckets
            layout = new_layout.join(split_ids.toDF("parent"), "parent", "left_semi")
        return union_by_name(
            [*finalized, members.join(layout, "home").select(*_PLACEMENT_COLUMNS)]
        )

    def _with_kinds(self, members: DataFrame) -> DataFrame:
        """Drop members that share too few shingles to match any node, and add the ``kind`` bitmask to the rest.

        At threshold ``t``, matching sets overlap in at least ``2t / (1 + t)`` of their mean size. A node is *distinctive*
        if less than that fraction of its shingles is shared, so two distinctive nodes can never match.
        """
        (numerator, denominator), size, shared = (
            self.threshold.as_integer_ratio(),
            col("n_shingles"),
            col("shared"),
        )
        members = self.store(members.filter(denominator * shared >= numerator * size))
        components = members.groupBy("home", "label").agg(
            F.sum(self._weight()).alias("weight")
        )
        # Separating a small component would only add one more block for all other nodes to be compared with.
        should_separate = (F.max("weight") > self.block_shingles) | (count("*") == 1)
        label = when(should_separate, F.max(struct("weight", "label"))["label"])
        largest = components.groupBy("home").agg(label.alias("largest"))
        in_largest = expr("label <=> largest")
        distinctive = (denominator + numerator) * shared < 2 * numerator * size
        kind = _IN_LARGEST * in_largest.cast("int") + _DISTINCTIVE * distinctive.cast(
            "int"
        )
        return (
            members.join(self.store(largest), "home")
            .withColumn("kind", kind)
            .drop("largest")
        )

    def _layout(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute each bucket's ``nodes`` count, ``smallest`` set size, ``blocks`` per kind and ``cost`` in tile rows."""
        is_kind = [col("kind") == kind for kind in range(_KINDS)]
        kind_pairs = [
            (is_kind[left], is_kind[right])
            for left, right in np.ndindex(_KINDS, _KINDS)
            if not left & right
        ]
        layout = members.groupBy("home", *extra_keys).agg(
            count("*").alias("nodes"),
            F.min("n_shingles").alias("smallest"),
            array(*map(self.blocks, is_kind)).alias("blocks"),
            sum(
                count_if(left) * self.blocks(right) for left, right in kind_pairs
            ).alias("cost"),
        )
        return self.store(layout)

    def _with_traits(self, members: DataFrame) -> DataFrame:
        """Add each member's ordered shingle groups (``traits``), each with the number of shingles ``before`` it.

        The last group is a null sentinel for all non-rare shingles, so any two members have a group in common.
        """

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            shingles, bounds = column_to_numpy(batch["shingles"], np.int64)
            rows = owners(bounds)
            return {
                "home": batch["home"].take(rows),
                "node": batch["node"].take(rows),
                "shingle": shingles,
            }

        sets = members.join(self.sets.select("node", "shingles"), "node").select(
            "home", "node", "shingles"
        )
        node_shingles = map_batches(
            sets, explode_shingles, "home long, node long, shingle long"
        )
        rare_shingles = (
            node_shingles.groupBy("home", "shingle")
            .agg(count("*").alias("holders"), bit_xor(xxhash64("node")).alias("trait"))
            .join(members.select("home", "nodes").distinct(), "home")
            .filter(col("holders") <= greatest(lit(1), RARE_FRACTION * col("nodes")))
        )
        frequency_window = Window.partitionBy("home", "node").orderBy(
            "holders", "trait"
        )
        # Force a sort-merge join: the planner underestimates generated rows and might broadcast them.
        shingle_groups = (
            node_shingles.hint("merge")
            .join(self.store(rare_shingles), ["home", "shingle"])
            .groupBy("home", "node", "holders", "trait")
            .count()
            .withColumn("before", F.sum("count").over(frequency_window) - col("count"))
            .groupBy("home", "node")
            .agg(
                sort_array(collect_list(struct("before", "trait"))).alias("rare"),
                F.sum("count").alias("all"),
            )
        )
        sentinel = struct(
            zeroifnull("all").alias("before"), lit(None).cast("long").alias("trait")
        )
        new_columns = {
            "traits": coalesce(array_append("rare", sentinel), array(sentinel)),
            "shared": col("n_shingles"),
        }
        return members.join(shingle_groups, ["home", "node"], "left").withColumns(
            new_columns
        )

    def _branches(self, members: DataFrame) -> DataFrame:
        """Assign each member to a sub-bucket for every shingle group that could be the next it shares with a match."""
        (numerator, denominator), groups = self.threshold.as_integer_ratio(), col(
            "traits"
        )
        max_overlap = col("shared") - (col("next.before") - groups[0]["before"])
        return (
            members.select("*", posexplode(groups).alias("place", "next"))
            .filter(
                (denominator + numerator) * max_overlap
                >= numerator * (col("n_shingles") + col("smallest"))
            )
            .select(
                col("home").alias("parent"),
                xxhash64("home", "next.trait").alias("home"),
                "node",
                "label",
                "n_shingles",
                max_overlap.alias("shared"),
                F.slice(
                    groups, least(col("place") + 2, F.size(groups)), F.size(groups)
                ).alias("traits"),
            )
        )

    def _weight(self) -> Column:
        return greatest("n_shingles", lit(self.block_shingles // 1000))
