"""Verify documents against a manifest and build Merkle inclusion proofs that can be checked with only the root.

A recursive CTE walks from each document's leaf up to the root. At each node it substitutes the document's running
digest for the corresponding child and rehashes the children, so a modified document produces a different root. The
other children, the *siblings*, are appended to the proof at each step.

Leaves with the same parent share all higher-level siblings, and a proof is roughly 40 times the size of a digest. To
avoid redundant work, only the first leaf under each parent collects siblings, and the others derive their proofs from
it after the recursion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from epipanel.llm.corpus import Materializer, working_tables
from epipanel.llm.manifest import Lanes, Manifest, leaf_digest
from epipanel.runtime import materialize

_DIGEST_HEX_LENGTH = 64

# Digests are shuffled as binary, half the size of hex. LIMIT ALL disables Spark's row limit for recursive CTEs.
_PROOF_PATH_SQL = f"""
WITH RECURSIVE climb MAX RECURSION LEVEL {{levels}} AS (
    SELECT claim, lane, parent, slot, folded, subroot, siblings FROM {{starts}}
    UNION ALL
    SELECT claim, lane, above.parent, above.slot,
           unhex(sha2(overlay(children PLACING lower(hex(folded)) FROM {_DIGEST_HEX_LENGTH} * below.slot + 1), 256)),
           if(is_subroot AND siblings IS NOT NULL, digest, subroot),
           array_append(siblings, named_struct(
               'left', unhex(left(children, {_DIGEST_HEX_LENGTH} * below.slot)),
               'right', unhex(substr(children, {_DIGEST_HEX_LENGTH} * (below.slot + 1) + 1))))
    FROM climb below JOIN {{nodes}} above ON node = below.parent AND node_lane = lane
)
SELECT claim, lower(hex(folded)) AS folded_root, subroot, siblings
FROM (SELECT * FROM climb LIMIT ALL) WHERE parent IS NULL"""


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each row's ``doc_id`` and a ``verified`` flag, true if its recomputed ``folded_root`` equals the root.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. A proof lists the sibling digests ``left`` and
    ``right`` of the path, from the leaf upward. ``docs`` may be any subset of the corpus; columns not covered by the
    manifest are ignored.

    Rows are matched to leaves by content, falling back to the id for modified rows. A row stays unmatched if its id is
    new, null or ambiguous (several unmatched rows or leaves share it); it then has no proof and is not verified. Exact
    duplicates are reported once, against their first leaf, with their count in ``copies``. Both the table and the
    manifest may be empty.
    """
    spark = docs.sparkSession
    parent_window = Window.partitionBy("parent")
    lanes = Lanes.of(spark, manifest.n_leaves)
    with working_tables(spark, "manifest-proofs") as store:
        claims = store(
            _match_rows_to_leaves(docs, manifest, store).withColumn(
                "claim", monotonically_increasing_id()
            )
        )
        matched_df = claims.filter("leaf IS NOT NULL")
        is_first = col("claim") == F.min("claim").over(parent_window)
        anchor_df = matched_df.withColumns(
            {
                "lane": lanes.holding("position"),
                "folded": unhex("digest"),
                "subroot": lit(None).cast("string"),
                "siblings": when(
                    is_first, array().cast("array<struct<left: binary, right: binary>>")
                ),
            }
        )
        salted_nodes = lanes.copies(manifest.nodes).withColumnRenamed(
            "lane", "node_lane"
        )
        paths_df = spark.sql(
            _PROOF_PATH_SQL,
            starts=anchor_df,
            nodes=salted_nodes,
            levels=manifest.height + 2,
        )
        results_df = materialize(
            claims.drop("digest", "position").join(
                paths_df.hint("merge"), "claim", "left"
            )
        )

    shared_path = first(
        when(isnotnull("siblings"), struct("leaf", "subroot", "siblings")), True
    ).over(parent_window)
    proofs_df = results_df.filter("leaf IS NOT NULL").withColumn("shared", shared_path)
    proofs_df = proofs_df.withColumns(
        {"subroot": coalesce("shared.subroot", "leaf"), "proof": _leaf_proof()}
    )
    root = lit(manifest.root).cast("string")
    return proofs_df.unionByName(
        results_df.filter("leaf IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        coalesce(col("folded_root") == root, lit(False)).alias("verified"),
        "copies",
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of each manifest row that is missing from ``docs`` or has been modified."""
    doc_digests = docs.select(leaf_digest(manifest.columns).alias("digest")).distinct()
    return manifest.leaves.join(doc_digests, "digest", "left_anti").selectExpr(
        "doc_id", "digest AS leaf"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, for consumers with the documents but not the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["left"], digest, step["right"]), 256),
    )


def _match_rows_to_leaves(
    docs: DataFrame, manifest: Manifest, store: Materializer
) -> DataFrame:
    """Return each distinct row's ``digest``, ``copies`` and matching ``leaf``. Each leaf is matched at most once."""
    entry = struct("position", col("digest").alias("leaf"), "parent", "slot").alias(
        "entry"
    )
    doc_digests = docs.select(
        col("doc_id").cast("long"), leaf_digest(manifest.columns).alias("digest")
    )
    by_content = store(
        doc_digests.unionByName(
            manifest.leaves.select("doc_id", "digest", entry), allowMissingColumns=True
        )
        .groupBy("doc_id", "digest")
        .agg(count_if(isnull("entry")).alias("copies"), F.min("entry").alias("entry"))
    )
    by_id = (
        by_content.filter("doc_id IS NOT NULL AND (copies = 0 OR entry IS NULL)")
        .groupBy("doc_id")
        .agg(
            when((count("*") == 2) & (count("entry") == 1), F.min("entry")).alias(
                "entry"
            )
        )
    )
    changed_df = (
        by_content.filter("entry IS NULL").drop("entry").join(by_id, "doc_id", "left")
    )
    unchanged_df = by_content.filter("copies > 0 AND entry IS NOT NULL")
    return unchanged_df.unionByName(changed_df).select(
        "doc_id", "digest", "copies", "entry.*"
    )


def _leaf_proof() -> Column:
    """Build a leaf's hex-encoded proof from the ``shared`` path, re-splitting the lowest level at its own slot."""

    def build_step(step: Column, level: Column) -> Column:
        left, right = (lower(F.hex(step[side])) for side in ("left", "right"))
        children = concat(left, "shared.leaf", right)
        offset = _DIGEST_HEX_LENGTH * col("slot")
        leaf_step = struct(
            F.left(children, offset).alias("left"),
            substr(children, offset + _DIGEST_HEX_LENGTH + 1).alias("right"),
        )
        return when(level == 0, leaf_step).otherwise(
            struct(left.alias("left"), right.alias("right"))
        )

    return transform("shared.siblings", build_step)
