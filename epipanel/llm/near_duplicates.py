"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no comparison cost.
2. Each signature is split into chunks, and each chunk yields one key per possible mismatch position. By the pigeonhole
   principle, all pairs within ``Similarity.radius`` share a key.
3. Nodes that share a key are assigned to the same *bucket* (the ``home`` column). Overlapping keys usually map to the
   same bucket, so each shingle set is shuffled only once or twice, and candidate pairs are never materialized.
4. Each bucket is split into *tiles* of bounded size, in which edges are verified on the full shingle sets.
5. In a multi-tile bucket, nodes outside the largest component are compared with all their possible matches, so no edge
   that affects the components is missed. Groups of mutually similar documents skip this step and take linear time, as
   do documents that share a passage or template but otherwise have unique words. If many comparisons remain,
   ``BucketTiler`` splits the bucket by its rare shingles. Candidates are prefiltered with bitmaps, and only the
   remaining ones are compared on the full sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from epipanel.llm.bitmap_filter import build_bitmaps, find_link_candidates
from epipanel.llm.components import find_connected_components, relabel
from epipanel.llm.corpus import (
    Materializer,
    select_hashed_texts,
    join_decisions,
    split_by_candidate_ids,
    working_tables,
)
from epipanel.llm.crowds import BucketTiler
from epipanel.llm.minhash import (
    CHUNK_SYMBOLS,
    Similarity,
    chunk_keys,
    build_shingle_sets,
    signatures,
    find_spanning_edges,
)
from epipanel.llm.words import lengths_to_offsets, mix64, owners
from epipanel.llm.workers import (
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batches,
    map_groups,
)
from epipanel.runtime import materialize

# Approximate block size. A tile holds one or two blocks, and a small set counts as 1/1000 of a block.
SHINGLES_PER_BLOCK = 1 << 19
KEYS_PER_TASK = 1 << 20
_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest_low long, digest_high long, signature array<long>"
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_TILE_SCHEMA = "home long, tile long, node long, label long, leads boolean"
_LEADER_SORT_KEYS = [("leads", "descending"), ("node", "ascending")]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its component.

    ``kept`` flags the document with that id. Texts are tokenized on ASCII whitespace with A-Z lowercased, and shingles
    are compared by 64-bit hash. A text shorter than a shingle is treated as a single shingle; null texts and texts
    without words match nothing. If ``n_rows`` rows share an id, the one with the smallest ``text_hash`` represents
    them. Rows with a null id are excluded. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    corpus = select_hashed_texts(docs).filter(col("doc_id").isNotNull())
    with working_tables(docs.sparkSession, "near-duplicates") as store:
        signatures_df = map_batches(
            corpus,
            lambda batch: _compute_signatures(batch, similarity),
            _SIGNATURE_SCHEMA,
        )
        first_row = F.min(struct(*signatures_df.columns[1:])).alias("first")
        signatures_df = store(
            signatures_df.groupBy("doc_id")
            .agg(first_row, count("*").alias("n_rows"))
            .select("doc_id", "first.*", "n_rows")
        )
        first_doc = F.min(
            struct(col("doc_id").alias("node"), "text_hash", "signature")
        ).alias("first")
        nodes = store(
            signatures_df.filter("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(first_doc)
            .select(*_DIGEST_COLUMNS, "first.*")
        )

        members = _assign_buckets(nodes, similarity, store)
        shingle_sets = store(
            _build_node_shingle_sets(corpus, nodes, members, similarity)
        )
        labels = _BucketLinker(shingle_sets, similarity, block_shingles, store).labels(
            members
        )

        node_labels = relabel(
            nodes.select(*_DIGEST_COLUMNS, col("node").alias("label")), "label", labels
        )
        min_node_ids = labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
        components = relabel(node_labels, "label", store(min_node_ids))
        component_id = coalesce("label", "doc_id")
        return materialize(
            signatures_df.join(components, _DIGEST_COLUMNS, "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
                "n_rows",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``. Rows with a null id can't be compared and are kept."""
    groups = find_near_duplicate_groups(docs, similarity)
    candidates_df, unaffected_df = split_by_candidate_ids(
        docs, groups.filter("NOT kept OR n_rows > 1")
    )
    retained_keys = groups.filter("kept").select("doc_id", "text_hash")
    retained_df = join_decisions(
        candidates_df.filter(col("doc_id").isNotNull()), retained_keys, "inner"
    )
    deduplicated_df = retained_df.dropDuplicates(["doc_id", "text_hash"]).select(
        "row.*"
    )
    return unaffected_df.union(deduplicated_df).union(
        candidates_df.filter(col("doc_id").isNull())
    )


def _compute_signatures(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
    # Two 64-bit sums over each set form its 128-bit digest.
    low, high = (
        np.diff(np.append(np.uint64(0), np.cumsum(hashes))[offsets])
        for hashes in (shingles, mix64(shingles))
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_shingles": np.diff(offsets),
        "digest_low": low.view(np.int64),
        "digest_high": high.view(np.int64),
        "signature": list(signatures(shingles, offsets, similarity.chunks)),
    }


def _assign_buckets(
    nodes: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Return (``home``, ``node``) bucket assignments such that all nodes that share a key also share a bucket."""
    # Repartition first because each signature explodes into many keys.
    n_partitions = (
        nodes.count() * similarity.chunks * CHUNK_SYMBOLS // KEYS_PER_TASK + 1
    )
    signatures_df = nodes.select("node", "signature").repartition(n_partitions, "node")
    keys = signatures_df.select("node", posexplode("signature")).select(
        "node", explode(chunk_keys(col("col"), col("pos"))).alias("key")
    )
    node_ranges = keys.groupBy("key").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = store(node_ranges.filter("hub != last").select("key", "hub"))
    # The planner estimates the keys at their pre-explode size, so force a sort-merge join to prevent a broadcast.
    hub_edges = store(
        keys.hint("merge").join(hubs, "key").select("hub", "node").distinct()
    )
    # A key's hub is its smallest node. Mapping each hub to its own smallest hub merges most overlapping keys.
    hub_buckets = store(hub_edges.groupBy("node").agg(F.min("hub")).toDF("hub", "home"))
    return store(hub_edges.join(hub_buckets, "hub").select("home", "node").distinct())


def _build_node_shingle_sets(
    corpus: DataFrame, nodes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the shingle set, bitmap and signature of each node that belongs to a bucket."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "node": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "shingles": to_binary_column(shingles, offsets),
            "bitmap": to_binary_column(*build_bitmaps(shingles, offsets)),
            "symbols": [
                row.tobytes()
                for row in signatures(shingles, offsets, similarity.chunks)
            ],
        }

    member_keys = nodes.join(members, "node", "left_semi").select(
        col("node").alias("doc_id"), "text_hash"
    )
    candidates_df, _ = split_by_candidate_ids(
        corpus, members.select(col("node").alias("doc_id"))
    )
    texts_df = candidates_df.join(member_keys, ["doc_id", "text_hash"]).distinct()
    return map_batches(
        texts_df,
        shingle_batch,
        "node long, n_shingles long, shingles binary, bitmap binary, symbols binary",
    )


@dataclass(frozen=True)
class _BucketLinker:
    """Finds the connected components of the similarity edges found within each bucket."""

    sets: DataFrame
    similarity: Similarity
    block_shingles: int
    store: Materializer

    def labels(self, members: DataFrame) -> DataFrame:
        tiler = BucketTiler(
            self.sets, self.similarity.exact_threshold, self.block_shingles, self.store
        )
        members = self.store(
            members.join(self.sets.select("node", "n_shingles"), "node")
        )
        bucket_sizes = self.store(
            members.groupBy("home").agg(tiler.blocks().alias("blocks"))
        )
        # Hash large buckets into blocks with two seeds, so edges from one split connect the components of the other.
        seeds = explode(sequence(lit(0), (col("blocks") > 1).cast("int")))
        tiles = (
            members.join(bucket_sizes, "home")
            .withColumn("dealing", seeds)
            .withColumn(
                "tile", xxhash64("dealing", pmod(xxhash64("node", "dealing"), "blocks"))
            )
            .select(
                "home",
                "tile",
                "node",
                col("node").alias("label"),
                lit(True).alias("leads"),
            )
        )
        labels = find_connected_components(self._links(tiles), self.store)
        large_buckets = bucket_sizes.filter("blocks > 1")
        if large_buckets.isEmpty():
            return labels

        large_members = members.join(large_buckets.select("home"), "home").withColumn(
            "label", col("node")
        )
        large_members = self.store(relabel(large_members, "label", labels))
        n_shared = col("n_shingles") - zeroifnull("own")
        large_members = large_members.join(
            self._own_shingles(large_members), "node", "left"
        ).withColumn("shared", n_shared)
        extra_edges = self._links(self._sieved(tiler.tiles(large_members.drop("own"))))
        if extra_edges.isEmpty():
            return labels
        return find_connected_components(
            extra_edges.union(labels.select("node", "label")), self.store
        )

    def _sieved(self, tiles: DataFrame) -> DataFrame:
        """Remove from each tile the nodes whose bitmaps rule out any new edge in that tile."""
        threshold = self.similarity.exact_threshold
        columns = tiles.columns

        def filter_tile(tile: pa.Table) -> Columns:
            tile = tile.sort_by(_LEADER_SORT_KEYS)
            sizes, labels, is_leader = (
                tile[name].to_numpy() for name in ("n_shingles", "label", "leads")
            )
            mask = find_link_candidates(
                column_to_numpy(tile["bitmap"], np.uint64),
                sizes,
                labels,
                is_leader.sum(),
                threshold,
            )
            return {name: tile[name].filter(mask) for name in columns}

        # The planner underestimates exploded rows, so force a sort-merge join to prevent a broadcast.
        tiles_with_bitmaps = tiles.hint("merge").join(
            self.sets.select("node", "n_shingles", "bitmap"), "node"
        )
        return self.store(
            map_groups(tiles_with_bitmaps, ["home", "tile"], filter_tile, _TILE_SCHEMA)
        )

    def _own_shingles(self, members: DataFrame) -> DataFrame:
        """Count the shingles unique to each member as ``own``, omitting members that have none."""
        member_sets = self.sets.join(members.select("node"), "node", "left_semi")
        n_partitions = math.ceil(
            members.select(F.sum("n_shingles")).first()[0] / self.block_shingles
        )

        def partition_shingles(batch: pa.RecordBatch) -> Columns:
            shingles, offsets = column_to_numpy(batch["shingles"], np.uint64)
            # Two occurrences per batch are enough to show that a shingle is shared.
            indices = np.lexsort((shingles, shingles % np.uint64(n_partitions)))
            indices = np.delete(
                indices,
                2 + np.flatnonzero(shingles[indices[2:]] == shingles[indices[:-2]]),
            )
            partition_ids, sizes = np.unique(
                shingles[indices] % np.uint64(n_partitions), return_counts=True
            )
            return {
                "part": partition_ids.view(np.int64),
                "shingles": to_binary_column(
                    shingles[indices], lengths_to_offsets(sizes)
                ),
                "holders": to_binary_column(
                    batch["node"].to_numpy()[owners(offsets)[indices]],
                    lengths_to_offsets(sizes),
                ),
            }

        def count_unique_shingles(partition: pa.Table) -> Columns:
            distinct = np.unique_all(
                column_to_numpy(partition["shingles"], np.uint64)[0]
            )
            per_node = np.unique_counts(
                column_to_numpy(partition["holders"], np.int64)[0][
                    distinct.indices[distinct.counts == 1]
                ]
            )
            return {"node": per_node.values, "own": per_node.counts}

        partitioned_df = map_batches(
            member_sets.select("node", "shingles"),
            partition_shingles,
            "part long, shingles binary, holders binary",
        )
        partial_counts = map_groups(
            partitioned_df, ["part"], count_unique_shingles, "node long, own long"
        )
        return partial_counts.groupBy("node").agg(F.sum("own").alias("own"))

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find edges within each tile by comparing its leader nodes with all nodes that have a different label."""
        similarity = self.similarity

        def find_tile_edges(tile: pa.Table) -> Columns:
            tile = tile.sort_by(_LEADER_SORT_KEYS)
            symbols = column_to_numpy(tile["symbols"], np.uint8)[0].reshape(
                len(tile), -1
            )
            shingle_sets = column_to_numpy(tile["shingles"], np.uint64)
            n_leaders = int(tile["leads"].to_numpy().sum())
            edges = find_spanning_edges(
                symbols, shingle_sets, tile["label"].to_numpy(), n_leaders, similarity
            )
            src, dst = tile["node"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2).T
            ]
            return {"one": src, "other": dst}

        tiles_with_sets = tiles.join(
            self.sets.select("node", "shingles", "symbols"), "node"
        )
        return self.store(
            map_groups(
                tiles_with_sets,
                ["home", "tile"],
                find_tile_edges,
                "one long, other long",
            )
        )
