"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from epipanel.llm.corpus import Materializer
from epipanel.llm.workers import Columns, map_groups

# Once contraction leaves at most this many edges, the remaining graph is solved in a single task.
EDGES_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, materialize: Materializer, max_local_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the edge list ``links``, with columns ``(one, other)``.

    The label is an arbitrary representative node of the component. Each iteration draws a new random order and merges
    every node into the first among itself and its neighbours. Stars and cliques collapse immediately and paths shrink
    by a constant factor. An iteration uses only aggregations and joins on the node, so the adjacency list of a
    high-degree node is never collected in one place.
    """
    labels, links = None, links.select("one", "other")
    for seed in count():
        endpoints = array("one", "other")
        min_hash_node = when(
            xxhash64("one", lit(seed)) < xxhash64("other", lit(seed)), endpoints[0]
        ).otherwise(endpoints[1])
        new_labels = materialize(
            links.select(explode(endpoints).alias("node"), min_hash_node.alias("label"))
            .groupBy("node")
            .agg(min_by("label", xxhash64("label", lit(seed))).alias("label"))
        )
        labels = (
            new_labels
            if labels is None
            else materialize(relabel(labels, "label", new_labels))
        )
        contracted = relabel(
            relabel(links, "one", new_labels), "other", new_labels
        ).filter("one != other")
        links = materialize(
            contracted.select(
                array_min(endpoints).alias("one"), array_max(endpoints).alias("other")
            ).distinct()
        )
        if links.count() <= max_local_edges:
            break
    local_labels = map_groups(
        links.withColumn("task", lit(0)).coalesce(1),
        ["task"],
        _label_local_components,
        "node long, label long",
    )
    return materialize(relabel(labels, "label", materialize(local_labels)))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Nodes without a label are left unchanged."""
    lookup_df = labels.select(
        col("node").alias(column), col("label").alias("new_label")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def _label_local_components(links: pa.Table) -> Columns:
    nodes, endpoints = np.unique(
        [links["one"].to_numpy(), links["other"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return {"node": nodes, "label": nodes[parent]}
