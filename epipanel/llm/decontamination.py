"""Detect benchmark items in training documents using SimHash windows and exact weighted-shingle verification.

Words are lowercased runs of letters and digits, so matching is insensitive to formatting. In scripts without spaces,
each character is a word. Documents are scanned once, regardless of the benchmark size.

Items are indexed in blocks. A single block is broadcast. With multiple blocks, each document is routed to the blocks
it could match, using prefix filtering: each item has a few *prefix shingles*, at least one of which must appear in any
match. A bounded-size Bloom filter excludes other documents before the shuffle. ``ItemMatcher`` finds the same matches
with either strategy.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from epipanel.llm.corpus import (
    select_hashed_texts,
    join_decisions,
    split_by_candidate_ids,
    sanitize_text,
    working_tables,
)
from epipanel.llm.item_matcher import (
    MATCH_SCHEMA,
    ItemMatcher,
    MatchRules,
    item_shingles,
)
from epipanel.llm.salting import salted_join
from epipanel.llm.words import (
    lengths_to_offsets,
    tokenize_multilingual,
    owners,
    shingles,
)
from epipanel.llm.workers import Columns, map_batches, map_group_pairs
from epipanel.runtime import materialize

# Target bytes of item text per block, and of document text matched against a block at once.
BLOCK_BYTES, MEETING_BYTES = 1 << 17, 4 << 20
# The Bloom filter has one 64-bit cell per prefix shingle, up to 32 MB. Beyond that, more false positives reach the join.
MAX_FILTER_CELLS = 1 << 22
HITS_PER_SALT = 100_000


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` row (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, and the ``start_word``, ``end_word`` and ``similarity`` of
    the best match, with ties going to the earliest. Duplicate rows on either side produce duplicate matches, and null
    ids are preserved. Texts are never truncated, and a text that is null or has no words matches nothing. Other columns
    are ignored, and either table may be empty.
    """
    items = materialize(_with_shared_shingles(benchmark, rules))
    n_blocks = math.ceil(
        (items.select(F.sum(octet_length("text") + 8)).first()[0] or 1) / BLOCK_BYTES
    )
    if n_blocks > 1:
        blocks = items.withColumn("block", pmod(xxhash64("item"), lit(n_blocks)))
        return _match_by_block(select_hashed_texts(docs), blocks, rules)
    matcher_bc = docs.sparkSession.sparkContext.broadcast(
        ItemMatcher(items.toArrow(), rules)
    )
    return map_batches(
        select_hashed_texts(docs),
        lambda batch: matcher_bc.value.matches(batch),
        MATCH_SCHEMA,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark item. Each row is checked on its own text, regardless of id."""
    matches = find_benchmark_matches(docs, benchmark, rules)
    long_matches = matches.filter(
        col("end_word") - col("start_word") >= rules.min_drop_words
    )
    contaminated = materialize(long_matches.select("doc_id", "text_hash"))
    candidates, clean_docs = split_by_candidate_ids(docs, contaminated)
    return clean_docs.union(
        join_decisions(candidates, contaminated, "left_anti").select("row.*")
    )


def _with_shared_shingles(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Add a surrogate key ``item`` and a ``shared`` list of the item's shingles that occur in multiple distinct texts."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "text_hash": batch["text_hash"],
            "shingles": item_shingles(tokenize_multilingual(batch["text"]), rules),
        }

    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    items = items.withColumns(
        {"text_hash": xxhash64("text"), "item": monotonically_increasing_id()}
    )
    shingled = map_batches(
        items.select("text_hash", "text").distinct(),
        extract_shingles,
        "text_hash long, shingles array<long>",
    )
    shingled = materialize(shingled).select(
        "text_hash", explode("shingles").alias("shingle")
    )
    item_counts = (
        shingled.groupBy("shingle")
        .agg(count("*").alias("n_items"))
        .filter("n_items > 1")
    )
    shared_agg = collect_list(struct("shingle", "n_items")).alias("shared")
    # Force sort-merge joins: the planner underestimates generated rows and might broadcast them.
    shared = (
        shingled.join(item_counts.hint("merge"), "shingle")
        .groupBy("text_hash")
        .agg(shared_agg)
    )
    return items.join(shared.hint("merge"), "text_hash", "left").drop("text_hash")


def _match_by_block(docs: DataFrame, items: DataFrame, rules: MatchRules) -> DataFrame:
    """Match documents against their candidate blocks, replicating hot blocks across ``meeting`` keys to limit skew."""

    def extract_prefixes(batch: pa.RecordBatch) -> Columns:
        sizes, prefixes = zip(*ItemMatcher(batch, rules).signposts(), strict=True)
        return {
            "block": batch["block"],
            "size": list(sizes),
            "shingles": list(prefixes),
        }

    def match_block(block_docs: pa.Table, block: pa.Table) -> Columns:
        return ItemMatcher(block, rules).matches(block_docs)

    with working_tables(docs.sparkSession, "decontamination") as store:
        item_prefixes = map_batches(
            items, extract_prefixes, "block long, size int, shingles array<long>"
        )
        prefix_shingles = store(
            item_prefixes.select(
                "block", "size", explode("shingles").alias("shingle")
            ).distinct()
        )
        candidates = store(
            _find_candidate_docs(docs, prefix_shingles).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        hits = candidates.select(
            col("row").alias("doc_id"), "bytes", explode("hits").alias("shingle")
        )
        block_hits = salted_join(
            hits,
            prefix_shingles,
            "shingle",
            hits.groupBy("shingle").count(),
            HITS_PER_SALT,
        )
        routes = store(
            block_hits.selectExpr("doc_id AS row", "bytes", "block").distinct()
        )
        replica_counts = store(
            routes.groupBy("block").agg(
                ceil(F.sum("bytes") / MEETING_BYTES).alias("copies")
            )
        )

        group_key = shiftleft("block", 32) + col("copy")
        salted_routes = routes.join(replica_counts, "block").withColumn(
            "copy", pmod(xxhash64("row"), "copies")
        )
        routed_docs = salted_routes.join(candidates, "row").select(
            "doc_id", "text_hash", "text", group_key.alias("meeting")
        )
        replicas = items.join(replica_counts, "block").withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        blocks = replicas.select(
            "item_id", "text", "shared", group_key.alias("meeting")
        )
        return materialize(
            map_group_pairs(routed_docs, blocks, "meeting", match_block, MATCH_SCHEMA)
        )


def _find_candidate_docs(docs: DataFrame, prefix_shingles: DataFrame) -> DataFrame:
    """Return documents that may contain a prefix shingle, with the shingles that passed the Bloom filter as ``hits``."""
    n_prefix_shingles, sizes = prefix_shingles.select(
        count("*"), collect_set("size")
    ).first()
    cells = np.zeros(min(n_prefix_shingles + 1, MAX_FILTER_CELLS), np.int64)
    # Each shingle sets four bits in a single cell, selected by four slices of its hash.
    shifts = (40, 46, 52, 58)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in shifts
    )
    cell_masks = (
        prefix_shingles.groupBy(pmod("shingle", lit(len(cells))))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    bloom_bc = docs.sparkSession.sparkContext.broadcast(cells)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_multilingual(batch["text"])
        hit_arrays = [np.empty((2, 0), np.int64)]
        for size in sizes:
            hashes, bounds = shingles(words, size)
            hashes = hashes.view(np.int64)
            probed_cells = bloom_bc.value[hashes % len(bloom_bc.value)]
            is_hit = np.all(
                [probed_cells >> (hashes >> shift & 63) & 1 for shift in shifts], axis=0
            )
            hit_arrays.append(np.stack((owners(bounds)[is_hit], hashes[is_hit])))
        rows, hits = np.unique(np.hstack(hit_arrays), axis=1)
        rows, counts = np.unique(rows, return_counts=True)
        columns = dict(zip(batch.schema.names, batch.take(rows).columns, strict=True))
        return columns | {
            "hits": pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(counts), pa.int32()), hits
            )
        }

    candidates = map_batches(
        docs, filter_batch, "doc_id long, text_hash long, text string, hits array<long>"
    )
    return candidates.withColumn("bytes", octet_length("text"))
