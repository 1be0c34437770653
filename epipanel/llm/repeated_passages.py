"""Detect exact and near-duplicate passages across documents by collinear chaining of shared seeds.

A seed is a word n-gram short enough that every passage has some left unedited, and every n-gram is used as a seed. Each
occurrence is joined only to the first document containing that seed. A passage in a million documents therefore yields
a million pairs, all with the copy to retain; salting spreads them across tasks. Each pair's anchors are chained and
aligned over the word span they cover, so full texts are never shuffled. Pairs with a long match are aligned first. Most
other pairs are incidental phrase matches inside the resulting passages and need no alignment.

As the corpus grows, more pairs share a single phrase by chance. These pairs are prefiltered using sketches with one
byte per word near the phrase. Equal words have equal bytes, so the prefilter has no false negatives.

A single pass would miss a passage if each of its seeds first occurs in a document containing only a fragment of it.
Where consecutive seeds match different earlier locations, a second pass therefore uses longer seeds: every n-gram of
twice the seed length and of the minimum passage length. This guarantees that, outside the reported passages, no two
documents share an n-gram of the minimum passage length. The two seeds around a short gap are also combined into one,
which matches templated text that differs only within the gap.
"""

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    octet_length,
    sort_array,
    struct,
    when,
    zip_with,
)

from epipanel.llm.chaining import (
    Alignment,
    PassageRules,
    align_passages,
    find_bridgeable_gaps,
    has_min_seed_density,
    find_multi_match_windows,
    within_passages,
)
from epipanel.llm.corpus import (
    Materializer,
    select_hashed_texts,
    join_decisions,
    split_by_candidate_ids,
    select_texts,
    unpack_with_text,
    working_tables,
)
from epipanel.llm.frequent_seeds import DOC_SEEDS_SCHEMA, FirstHolders, pack_doc_seeds
from epipanel.llm.packing import FAN_OUT, PACKED_SCHEMA, RecordPartitioner
from epipanel.llm.salting import MAX_HOT_KEYS, salted_join
from epipanel.llm.seed_extension import (
    WordRuns,
    can_extend_to_passage,
    has_min_word_overlap,
)
from epipanel.llm.words import (
    GOLDEN_GAMMA,
    WORD_PATTERN,
    mix64,
    owners,
    ranges,
    shingles,
    tokenize_whitespace,
    window_hashes,
)
from epipanel.llm.workers import (
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batches,
    map_groups,
)
from epipanel.runtime import eager_shuffle_cleanup, materialize

# Target rows per salt in skewed joins: occurrences of one seed, and pairs with the same source.
SEEDS_PER_SALT, PAIRS_PER_SALT = 5_000, 200
# Input text size per seed bucket. Seeds too frequent for one bucket are resolved by lookup instead.
TEXT_BYTES_PER_BUCKET = 4 << 20
MAX_OCCURRENCES_IN_BUCKET = 250_000
# Fraction of documents sampled to detect frequent seeds. Affects how they are processed, never the result.
SAMPLED_SHARE = 0.001
# Alignment compares word hashes truncated to 32 bits, which halves the shuffle size.
_WORD, _SKETCH = np.dtype("<u4"), np.dtype("u1")
# 40 hash bits are enough to distinguish seeds within a bucket.
_SPARE_BITS = np.uint64(24)
_SEED = np.dtype([("seed", "<u8"), ("doc_id", "<i8"), ("at", "<i4")])
_ANCHOR = np.dtype(
    [("doc_id", "<i8"), ("source_doc_id", "<i8"), ("at", "<i4"), ("shift", "<i4")]
)
_SEEDS = "doc_id long, seed long, at int, first_at int"
_PAIRS = "doc_id long, source_doc_id long, region int, at array<int>, source_at array<int>, lengths array<int>"
_IDS = ("doc_id", "source_doc_id")
_MATCHES = ("at", "source_at", "lengths")
_RUNS = ("double", "whole", "before", "after")
_PASSAGES = (
    "doc_id long, text_hash long, start_word long, end_word long,"
    " source_doc_id long, source_start_word long, source_end_word long, edits long, identity double"
)


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document, which has a smaller id.

    The passage covers the zero-based word range ``[start_word, end_word)`` of the row identified by ``doc_id`` and
    ``text_hash``. It matches ``[source_start_word, source_end_word)`` of ``source_doc_id`` with ``edits`` word edits,
    and ``identity`` is the matching fraction. Passages with different sources may overlap.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Repeats within a document or between rows with the
    same id are not reported, and duplicate rows are reported once. Rows without an id or text yield no passages. Texts
    are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = docs.filter(col("doc_id").isNotNull())
    with eager_shuffle_cleanup(spark), working_tables(
        spark, "repeated-passages", compression="zstd"
    ) as store:
        pairs = store(_find_short_seed_pairs(select_texts(docs), rules, store))
        candidates = pairs.filter("region > 0").drop("region")
        runs = store(_find_multi_match_runs(pairs, rules))
        paired_ids = candidates.select(
            explode(array("doc_id", "source_doc_id")).alias("doc_id")
        )
        candidate_docs, _ = split_by_candidate_ids(
            select_hashed_texts(docs), paired_ids.union(runs.select("doc_id"))
        )
        words = store(
            map_batches(
                candidate_docs,
                _hash_words,
                "doc_id long, text_hash long, words binary, sketch binary",
            )
        )
        is_strong_match = (array_max("lengths") > rules.seed_words) | (
            F.size("at") >= rules.min_words
        )
        first_pass = store(
            _align_pairs(candidates.filter(is_strong_match), words, rules, store)
        )
        long_seed_pairs = _pairs(
            store(_build_long_seeds(runs, first_pass, words.drop("sketch"), rules)),
            store,
        )
        remaining_pairs = store(
            long_seed_pairs.unionByName(
                _find_unresolved_pairs(
                    candidates.filter(~is_strong_match), first_pass, words, rules
                )
            )
        )
        second_pass = _align_pairs(remaining_pairs, words, rules, store)
        # Different seeds of a passage can match different sources. Keep only the earliest source.
        key_cols = first_pass.columns[:4]
        source_cols = first_pass.columns[4:]
        deduplicated = (
            first_pass.union(_drop_already_covered(second_pass, first_pass))
            .groupBy(key_cols)
            .agg(F.min(struct(*source_cols)).alias("origin"))
        )
        return materialize(deduplicated.select(*key_cols, "origin.*"))


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return all rows of ``docs`` with the passages from ``find_repeated_passages`` removed, keeping first occurrences.

    Each word is removed with its trailing whitespace, and a fully duplicated document is left with empty text.
    ``n_chars`` is recomputed for modified rows.
    """
    passages = find_repeated_passages(docs, rules)
    removal_spans = passages.groupBy("doc_id", "text_hash").agg(
        collect_list(array("start_word", "end_word")).alias("cuts")
    )
    affected, unaffected = split_by_candidate_ids(docs, passages)
    word_regex = re.compile(WORD_PATTERN)

    @arrow_udf("string")
    def remove_spans(batch: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, doc_spans in zip(batch.to_pylist(), spans.to_pylist(), strict=True):
            word_offsets = [
                *(match.start() for match in word_regex.finditer(text)),
                len(text),
            ]
            segments = []
            position = 0
            for start, end in sorted(doc_spans):
                segments.append(text[position : word_offsets[start]])
                position = max(position, word_offsets[end])
            cleaned_texts.append("".join(segments) + text[position:])
        return pa.array(cleaned_texts, pa.string())

    modified = unpack_with_text(
        join_decisions(affected, removal_spans, "inner"),
        remove_spans("row.text", "cuts"),
    )
    return unaffected.union(modified).union(
        join_decisions(affected, removal_spans, "left_anti").select("row.*")
    )


def _find_short_seed_pairs(
    docs: DataFrame, rules: PassageRules, store: Materializer
) -> DataFrame:
    """Find document pairs that share a short seed. With one seed per word, all but the most frequent are shuffled packed."""
    num_buckets = (
        1
        + (docs.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // TEXT_BYTES_PER_BUCKET
    )
    frequent_seeds = _collect_frequent_seeds(docs, rules)
    seed_partitioner, doc_partitioner = (
        RecordPartitioner(dtype, num_buckets, FAN_OUT, ("doc_id",))
        for dtype in (_SEED, _ANCHOR)
    )

    def pack_rare_seeds(batch: pa.RecordBatch) -> Columns:
        rows, hashes, positions = _build_short_seeds(batch, rules)
        is_rare = ~np.isin(hashes, frequent_seeds)
        seeds = {
            "seed": hashes[is_rare] >> _SPARE_BITS,
            "doc_id": batch["doc_id"].take(rows[is_rare]),
            "at": positions[is_rare],
        }
        return seed_partitioner.packed(seeds, hashes[is_rare])

    def extract_frequent_seeds(batch: pa.RecordBatch) -> Columns:
        rows, hashes, positions = _build_short_seeds(batch, rules)
        is_frequent = np.isin(hashes, frequent_seeds)
        return pack_doc_seeds(
            batch["doc_id"],
            rows[is_frequent],
            hashes[is_frequent],
            positions[is_frequent],
        )

    def pack_anchors(anchors: Columns) -> Columns:
        # Sorted and stored as shifts, a copied passage's anchors are adjacent and differ only in position, so they compress well.
        order = np.argsort(anchors["doc_id"])
        with_shift = {**anchors, "shift": anchors["source_at"] - anchors["at"]}
        sorted_anchors = {name: with_shift[name][order] for name in _ANCHOR.names}
        return doc_partitioner.packed(
            sorted_anchors, mix64(sorted_anchors["doc_id"].view(np.uint64))
        )

    seeds = seed_partitioner.delivered(
        map_batches(docs, pack_rare_seeds, PACKED_SCHEMA, batch_bytes=2 << 20)
    )
    anchors = map_groups(
        seeds,
        ["bucket"],
        lambda group: pack_anchors(
            _find_bucket_anchors(*seed_partitioner.unpacked(group))
        ),
        PACKED_SCHEMA,
    )
    if len(frequent_seeds):
        doc_seeds = store(map_batches(docs, extract_frequent_seeds, DOC_SEEDS_SCHEMA))
        first_occurrences = FirstHolders.among(doc_seeds)
        anchors = anchors.union(
            map_batches(
                doc_seeds,
                lambda batch: pack_anchors(first_occurrences.anchors(batch)),
                PACKED_SCHEMA,
            )
        )
    anchors = doc_partitioner.delivered(anchors)
    return map_groups(
        anchors,
        ["bucket"],
        lambda group: _group_anchors_into_pairs(doc_partitioner.unpacked(group), rules),
        _PAIRS,
    )


def _collect_frequent_seeds(docs: DataFrame, rules: PassageRules) -> np.ndarray:
    sample = docs.sample(SAMPLED_SHARE, seed=0)
    seeds = map_batches(
        sample,
        lambda batch: _build_seed_rows(
            batch["doc_id"], *_build_short_seeds(batch, rules)
        ),
        _SEEDS,
    )
    counts = (
        seeds.groupBy("seed")
        .count()
        .filter(col("count") > SAMPLED_SHARE * MAX_OCCURRENCES_IN_BUCKET)
    )
    top_seeds = counts.orderBy(desc("count"), "seed").limit(MAX_HOT_KEYS).collect()
    return np.array([row.seed for row in top_seeds], np.int64).view(np.uint64)


def _find_bucket_anchors(
    seeds: np.ndarray, ids: np.ndarray, places: np.ndarray
) -> Columns:
    """Compute the same anchors as ``_find_anchors`` for the seeds of a single bucket."""
    order = np.argsort(seeds)
    run_starts, counts = _find_equal_runs(seeds[order])
    repeated = order[ranges(run_starts[counts > 1], counts[counts > 1])]
    ids, places = ids[repeated], places[repeated]
    run_starts, counts = _find_equal_runs(seeds[repeated])
    source_ids, max_ids = (
        ufunc.reduceat(ids, run_starts).repeat(counts)
        for ufunc in (np.minimum, np.maximum)
    )
    masked_positions = np.where(ids == source_ids, places, np.iinfo(places.dtype).max)
    source_positions = np.minimum.reduceat(masked_positions, run_starts).repeat(counts)
    is_anchor = (source_ids != max_ids) & (masked_positions != source_positions)
    return {
        "doc_id": ids[is_anchor],
        "source_doc_id": source_ids[is_anchor],
        "at": places[is_anchor],
        "source_at": source_positions[is_anchor],
    }


def _group_anchors_into_pairs(
    anchors: list[np.ndarray], rules: PassageRules
) -> Columns:
    """Group anchors into one pair per document, source and ``region``. Region 0 contains no passage."""
    ids, source_ids, positions, shifts = anchors
    rows = np.unique(ids, return_inverse=True)[1]
    matched_positions, inverse = np.unique(
        rows * _document_stride(positions, rules) + positions, return_inverse=True
    )
    is_region_start = np.diff(matched_positions, prepend=-np.inf) > _anchor_margin(
        rules
    )
    regions = (
        np.cumsum(is_region_start, dtype=np.int32)
        * has_min_seed_density(matched_positions, rules)
    )[inverse]
    keys = ids, source_ids, regions, shifts, positions
    order = np.lexsort(keys[::-1])
    distinct = order[_find_equal_runs(*(key[order] for key in keys))[0]]
    ids, source_ids, regions, shifts, positions = (key[distinct] for key in keys)
    match_starts, lengths = _find_equal_runs(
        ids, source_ids, regions, shifts, positions - np.arange(len(positions))
    )
    pairs = {
        "doc_id": ids[match_starts],
        "source_doc_id": source_ids[match_starts],
        "region": regions[match_starts],
    }
    matches = {
        "at": positions[match_starts],
        "source_at": (positions + shifts)[match_starts],
        "lengths": lengths.astype(np.int32),
    }
    pair_starts, _ = _find_equal_runs(*pairs.values())
    offsets = pa.array(np.append(pair_starts, len(match_starts)), pa.int32())
    return {
        **{name: values[pair_starts] for name, values in pairs.items()},
        **{
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in matches.items()
        },
    }


def _document_stride(places: np.ndarray, rules: PassageRules) -> int:
    """Return a stride large enough to process documents with seeds at ``places`` as one sequence without interference."""
    return math.ceil(
        2 * (int(places.max(initial=0)) + _anchor_margin(rules)) / rules.seed_share
    )


def _find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def _find_anchors(
    query_seeds: DataFrame, seeds: DataFrame, store: Materializer
) -> DataFrame:
    """Join each repeat (``at``) of a query seed shared across documents to its first occurrence (``source_at``)."""
    seed_stats = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_doc_id"),
        min_by("first_at", "doc_id").alias("source_at"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("count"),
    )
    shared_seeds = store(
        seed_stats.filter("source_doc_id != last_doc_id").drop("last_doc_id")
    )
    anchors = salted_join(
        query_seeds, shared_seeds.drop("count"), "seed", shared_seeds, SEEDS_PER_SALT
    )
    return anchors.filter("doc_id != source_doc_id OR at != source_at").select(
        *_IDS, "at", "source_at"
    )


def _pairs(seeds: DataFrame, store: Materializer) -> DataFrame:
    """Group matches by document and source. A match is ``lengths`` consecutive seeds from ``at`` and ``source_at``."""
    return (
        _find_anchors(seeds.filter("NOT explained"), seeds, store)
        .groupBy("doc_id", "source_doc_id")
        .agg(sort_array(collect_set(struct("at", "source_at"))).alias("anchors"))
        .select("doc_id", "source_doc_id", "anchors.at", "anchors.source_at")
        .withColumn("lengths", array_repeat(lit(1), F.size("at")))
    )


def _align_pairs(
    pairs: DataFrame, words: DataFrame, rules: PassageRules, store: Materializer
) -> DataFrame:
    def filter_by_sketch(batch: pa.RecordBatch) -> Columns:
        return batch.take(
            _find_candidate_matches(batch, rules, _SKETCH, _lookahead_words(rules))[0]
        )

    pairs = pairs.filter("doc_id != source_doc_id")
    is_single_short_match = (F.size("at") == 1) & (
        array_max("lengths") + rules.seed_words <= rules.min_words
    )
    scalar_pairs = pairs.filter(is_single_short_match).withColumns(
        {name: array_min(name) for name in _MATCHES}
    )
    sketches = _attach_word_spans(
        scalar_pairs,
        words.selectExpr("doc_id", "sketch AS words"),
        _SKETCH,
        _lookahead_words(rules),
        array,
    )
    pairs = pairs.filter(~is_single_short_match).union(
        store(map_batches(sketches, filter_by_sketch, pairs.schema).distinct())
    )
    pairs_with_words = _attach_word_spans(
        pairs, words.drop("sketch"), _WORD, _anchor_margin(rules)
    )
    return map_batches(
        pairs_with_words, lambda batch: _align_batch(batch, rules), _PASSAGES
    )


def _attach_word_spans(
    pairs: DataFrame,
    words: DataFrame,
    unit: np.dtype,
    margin: int,
    as_array: Callable[[str], Column] = col,
) -> DataFrame:
    """Join each pair to both documents' ``words`` (of dtype ``unit``), sliced to its anchors plus a ``margin``.

    ``as_array`` returns a match column as an array. Single matches are shuffled as scalars, at a quarter of the size.
    """

    def slice_words(side: str) -> dict[str, Column]:
        starts = as_array(f"{side}at")
        span_start = greatest(array_min(starts) - margin, lit(0))
        length = (
            array_max(
                zip_with(
                    starts, as_array("lengths"), lambda start, seeds: start + seeds
                )
            )
            + margin
            - span_start
        )
        word_span = col(f"{side}words").substr(
            span_start * unit.itemsize + 1, length * unit.itemsize
        )
        return {f"{side}first": span_start, f"{side}words": word_span}

    doc_words, source_words = (
        split_by_candidate_ids(words, pairs.selectExpr(f"{side}doc_id AS doc_id"))[0]
        for side in ("", "source_")
    )
    source_words = source_words.select(
        col("doc_id").alias("source_doc_id"), col("words").alias("source_words")
    )
    with_doc_words = pairs.join(doc_words, "doc_id").withColumns(slice_words(""))
    joined = salted_join(
        with_doc_words,
        source_words,
        "source_doc_id",
        pairs.groupBy("source_doc_id").count(),
        PAIRS_PER_SALT,
    )
    return joined.withColumns(
        slice_words("source_") | {name: as_array(name) for name in _MATCHES}
    )


def _find_unresolved_pairs(
    pairs: DataFrame, passages: DataFrame, words: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return pairs with a match outside ``passages``. All pairs are kept for an id with multiple distinct texts."""
    multi_text_ids = (
        words.groupBy("doc_id")
        .agg(expr("min(text_hash) < max(text_hash) AS several"))
        .filter("several")
    )
    spans = collect_list(struct("start_word", "end_word")).alias("spans")
    known_spans = (
        passages.join(multi_text_ids, "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(spans)
    )

    def is_covered(start: Column, seeds: Column) -> Column:
        end = start + seeds + rules.seed_words - 1
        return exists(
            "spans", lambda span: (span.start_word <= start) & (end <= span.end_word)
        )

    all_covered = array_min(zip_with("at", "lengths", is_covered)).eqNullSafe(True)
    return pairs.join(known_spans, "doc_id", "left").filter(~all_covered).drop("spans")


def _drop_already_covered(
    new_passages: DataFrame, known_passages: DataFrame
) -> DataFrame:
    """Drop new passages covered by ``known_passages`` with the same source, since periodic text aligns at every shift."""
    join_keys = ["doc_id", "text_hash", "source_doc_id"]
    known_spans = known_passages.groupBy(join_keys).agg(
        sort_array(collect_list(struct("start_word", "end_word"))).alias("spans")
    )
    covered_end = aggregate(
        "spans",
        "start_word",
        lambda acc, span: greatest(acc, when(span.start_word <= acc, span.end_word)),
    )
    is_new = coalesce(covered_end, "start_word") < col("end_word")
    return (
        new_passages.join(known_spans, join_keys, "left")
        .filter(is_new)
        .select(known_passages.columns)
    )


def _long_seed_sizes(rules: PassageRules) -> tuple[int, int]:
    return 2 * rules.seed_words, rules.min_words


def _find_multi_match_runs(pairs: DataFrame, rules: PassageRules) -> DataFrame:
    """Find positions where a document may repeat a source that none of its short seeds was joined to.

    Returns the window starts for each long seed size, and the seed positions ``before`` and ``after`` bridgeable gaps.
    """
    widths = [size - rules.seed_words + 1 for size in _long_seed_sizes(rules)]

    def find_runs(batch: pa.RecordBatch) -> Columns:
        starts, lengths = (
            batch[name].flatten().to_numpy() for name in ("at", "lengths")
        )
        stride = _document_stride(starts + lengths, rules)
        starts = starts + stride * batch["at"].value_parent_indices().to_numpy()
        matched_positions = np.sort(ranges(starts, lengths))
        matched_positions = matched_positions[_find_equal_runs(matched_positions)[0]]
        run_positions = *(
            find_multi_match_windows(matched_positions, starts, lengths, width)
            for width in widths
        ), *find_bridgeable_gaps(matched_positions, rules)
        offsets = (
            pa.array(
                positions.searchsorted(np.arange(len(batch) + 1) * stride), pa.int32()
            )
            for positions in run_positions
        )
        list_arrays = map(
            pa.ListArray.from_arrays,
            offsets,
            (positions % stride for positions in run_positions),
        )
        return {"doc_id": batch["doc_id"], **dict(zip(_RUNS, list_arrays, strict=True))}

    doc_matches = pairs.groupBy("doc_id").agg(
        *(flatten(collect_list(name)).alias(name) for name in ("at", "lengths"))
    )
    schema = "doc_id long, " + ", ".join(f"{name} array<long>" for name in _RUNS)
    return map_batches(doc_matches.filter(F.size("at") > 1), find_runs, schema).filter(
        F.size(concat(*_RUNS)) > 0
    )


def _build_long_seeds(
    runs: DataFrame, known_passages: DataFrame, words: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build long seeds for ``runs``. Seeds inside an edited passage are flagged ``explained`` but can still be sources."""

    def iter_row_seeds(
        row: dict,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield hashes, starts and ends per seed type. Rows with the same id share runs, so some may be out of bounds."""
        hashes = np.frombuffer(row["words"], _WORD).astype(np.uint64)
        for starts, size in zip(
            (row["double"], row["whole"]), _long_seed_sizes(rules), strict=True
        ):
            if len(starts := starts[starts + size <= len(hashes)]):
                yield window_hashes(hashes, size)[starts], starts, starts + size
        short_seeds = window_hashes(hashes, rules.seed_words)
        before, after = (
            row[side][row["after"] < len(short_seeds)] for side in ("before", "after")
        )
        yield short_seeds[before] * GOLDEN_GAMMA + short_seeds[
            after
        ], before, after + rules.seed_words

    def build_batch_seeds(batch: pa.RecordBatch) -> Columns:
        parts = []
        run_columns = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in _RUNS
        }
        for row_index, row in enumerate(
            batch.drop_columns(list(run_columns)).to_pylist()
        ):
            seeds_by_type = iter_row_seeds(
                row | {name: values[row_index] for name, values in run_columns.items()}
            )
            seeds, starts, ends = map(np.concatenate, zip(*seeds_by_type, strict=True))
            passages = [
                rest
                for text_hash, *rest in row["passages"] or []
                if text_hash == row["text_hash"]
            ]
            is_new = ~within_passages(
                starts, ends, [span for edits, *span in passages if not edits]
            )
            explained = within_passages(
                starts[is_new],
                ends[is_new],
                [span for edits, *span in passages if edits],
            )
            parts.append(
                (
                    explained,
                    np.full(len(explained), row_index),
                    seeds[is_new],
                    starts[is_new],
                )
            )
        explained, *seeds = map(np.concatenate, zip(*parts, strict=True))
        return {**_build_seed_rows(batch["doc_id"], *seeds), "explained": explained}

    passage = array("text_hash", "edits", "start_word", "end_word")
    passages_by_doc = known_passages.groupBy("doc_id").agg(
        collect_list(passage).alias("passages")
    )
    rows = runs.join(passages_by_doc, "doc_id", "left").join(
        split_by_candidate_ids(words, runs)[0], "doc_id"
    )
    return map_batches(rows, build_batch_seeds, f"{_SEEDS}, explained boolean")


def _build_short_seeds(
    batch: pa.RecordBatch, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and word position of every short seed."""
    hashes, bounds = shingles(tokenize_whitespace(batch["text"]), rules.seed_words)
    return owners(bounds), hashes, ranges(0, np.diff(bounds))


def _build_seed_rows(
    doc_ids: pa.Array, rows: np.ndarray, hashes: np.ndarray, places: np.ndarray
) -> Columns:
    """Return each seed with its position and the position of its first occurrence in the same row."""
    seeds = hashes.view(np.int64)
    places = places.astype(np.int32)
    _, first_indices, inverse = np.unique(
        seeds + rows, return_index=True, return_inverse=True
    )
    return {
        "doc_id": doc_ids.take(rows),
        "seed": seeds,
        "at": places,
        "first_at": places[first_indices[inverse]],
    }


def _hash_words(batch: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(batch["text"])
    hashes, sketch = (
        to_binary_column(words.hashes.astype(unit), words.bounds)
        for unit in (_WORD, _SKETCH)
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "words": hashes,
        "sketch": sketch,
    }


def _anchor_margin(rules: PassageRules) -> int:
    """Return the number of words needed on each side of an anchor to extend it to a full passage."""
    return 2 * (rules.min_words + rules.max_gap_edits)


def _lookahead_words(rules: PassageRules) -> int:
    """Return the number of words needed on each side of a chance match to reject it. Affects cost, never the result."""
    return 3 * rules.max_gap_edits


def _find_candidate_matches(
    pairs: pa.RecordBatch,
    rules: PassageRules,
    unit: np.dtype = _WORD,
    lookahead: float = math.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index, start offsets in both word spans, and length of each match that could be in a passage."""
    rows = pairs["at"].value_parent_indices().to_numpy()
    lengths = pairs["lengths"].flatten().to_numpy()
    sides = ("", "source_")
    starts = [
        pairs[f"{side}at"].flatten().to_numpy() - pairs[f"{side}first"].to_numpy()[rows]
        for side in sides
    ]
    run_starts, counts = _find_equal_runs(
        rows, *(side_starts - np.cumsum(lengths) + lengths for side_starts in starts)
    )
    runs = []
    for side, side_starts in zip(sides, starts, strict=True):
        words, bounds = column_to_numpy(pairs[f"{side}words"], unit)
        span_start = bounds[rows[run_starts]]
        span_end = bounds[rows[run_starts] + 1]
        run_end = (side_starts + lengths)[run_starts + counts - 1]
        runs.append(
            WordRuns(
                words,
                span_start,
                span_start + side_starts[run_starts],
                span_start + run_end,
                span_end,
            )
        )
    is_candidate = can_extend_to_passage(*runs, rules, lookahead).repeat(counts)
    return (
        rows[is_candidate],
        np.column_stack(starts)[is_candidate],
        lengths[is_candidate],
    )


def _align_batch(batch: pa.RecordBatch, rules: PassageRules) -> Columns:
    alignments: list[tuple[dict, Alignment]] = []
    sides = (column_to_numpy(batch[name], _WORD) for name in ("words", "source_words"))
    batch = batch.filter(has_min_word_overlap(*sides, rules))
    rows, starts, lengths = _find_candidate_matches(batch, rules)
    anchors = starts.repeat(lengths, axis=0) + ranges(0, lengths)[:, None]
    candidate_rows, anchor_offsets = np.unique(rows.repeat(lengths), return_index=True)
    pairs = (
        batch.drop_columns(["at", "source_at", "lengths"])
        .take(candidate_rows)
        .to_pylist()
    )
    for pair, pair_anchors in zip(
        pairs, np.split(anchors, anchor_offsets)[1:], strict=True
    ):
        doc_words, source_words = np.frombuffer(pair["words"], _WORD), np.frombuffer(
            pair["source_words"], _WORD
        )
        alignments += [
            (pair, passage)
            for passage in align_passages(doc_words, source_words, pair_anchors, rules)
        ]
    return {
        **{
            name: [pair[name] for pair, _ in alignments]
            for name in ("doc_id", "text_hash", "source_doc_id")
        },
        "start_word": [pair["first"] + passage.start for pair, passage in alignments],
        "end_word": [pair["first"] + passage.end for pair, passage in alignments],
        "source_start_word": [
            pair["source_first"] + passage.source_start for pair, passage in alignments
        ],
        "source_end_word": [
            pair["source_first"] + passage.source_end for pair, passage in alignments
        ],
        "edits": [passage.edits for _, passage in alignments],
        "identity": [passage.identity for _, passage in alignments],
    }
