"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into words, with A to Z lowercased, plus one end-of-text token that also serves as the history of the
first word. Tokens and n-grams are identified by 64-bit hashes. Every n-gram in the training texts is counted, without
pruning. Probabilities are smoothed by interpolation (Jelinek and Mercer, 1980) down to add-one unigram estimates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from epipanel.llm.bloom_filter import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_shard,
    assign_shards,
)
from epipanel.llm.corpus import select_texts
from epipanel.llm.packing import FAN_OUT, PACKED_SCHEMA, RecordPartitioner
from epipanel.llm.words import (
    lengths_to_offsets,
    owners,
    ranges,
    tokenize_whitespace,
    window_hashes,
)
from epipanel.llm.workers import (
    BATCH_BYTES,
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batches,
    map_group_pairs,
    map_groups,
)
from epipanel.runtime import eager_shuffle_cleanup, materialize

END_MARK = np.uint64(1)
# Bytes of text per shard and n-gram order. This gives about a million keys in the task that builds a shard.
SHARD_TEXT_BYTES = 8 << 20
SHARDS_PER_TASK = 4
BROADCAST_BYTES = 256 << 20
# Exact counts are broadcast for words with a relative frequency of at least 1 / BROADCAST_WORDS, which also caps their
# number at BROADCAST_WORDS. Rarer words cannot be hot keys, so their counts are looked up with a join.
BROADCAST_WORDS = 1 << 23
# Maximum number of frequent n-grams whose levels are still broadcast when the full filter is too large to broadcast.
BROADCAST_NGRAMS = 1 << 24
# Bytes of text whose n-grams are counted or looked up together, so each distinct n-gram is shuffled once per block.
BLOCK_BYTES = 4 * BATCH_BYTES

_COUNT = np.dtype([("key", "<u8"), ("count", "<u4"), ("is_word", "?")])
# A lookup is identified by its index in the block's sorted keys, so the response does not need to include the key.
_QUESTION = np.dtype([("block", "<i8"), ("place", "<u4"), ("key", "<u8")])
_ANSWER = np.dtype([("block", "<i8"), ("place", "<u4"), ("level", "u1")])
_SHARDS = "shard long, bits binary, words array<long>, counts array<long>, frequent binary, levels binary"
_SCORED = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare_words array<long>"


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` has one row per ``shard``: its filter ``bits``, distinct ``words`` and exact ``counts``.

    Each row also lists the shard's ``frequent`` n-grams and the ``levels`` that its filter returns for them.
    """

    shards: DataFrame
    n_shards: int
    filter_bytes: int
    order: int
    train_tokens: int
    distinct_tokens: int


def train_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> NgramModel:
    """Count all n-grams up to ``order`` in every row of ``docs``, including duplicate rows, and build the filter.

    Counts are pre-aggregated in each task before the shuffle, so frequent n-grams do not cause skew. Ten bits per entry
    give a false positive rate of about 1 in 60. Empty input produces a model with an empty vocabulary.
    """
    corpus = select_texts(docs).select("text")
    text_bytes = _total_text_bytes(corpus)
    n_shards = math.ceil(order * text_bytes / SHARD_TEXT_BYTES)
    # A token takes at least two bytes, which bounds the number of n-grams that can reach min_frequent_count.
    partitioner = RecordPartitioner(_COUNT, n_shards, FAN_OUT)
    min_frequent_count = max(order * text_bytes / 2 / BROADCAST_NGRAMS, 2)

    def build_shard_row(partials: pa.Table) -> Columns:
        entry_keys, entry_counts, entry_is_word = partitioner.unpacked(partials)
        keys, inverse = np.unique(entry_keys, return_inverse=True)
        counts = np.bincount(inverse, entry_counts).astype(np.int64)
        is_word = np.bincount(inverse, entry_is_word) > 0
        bits = build_shard(keys, counts, bits_per_entry)
        frequent = keys[counts >= min_frequent_count]
        return {
            "shard": partials["shard"][:1],
            "bits": [bits.tobytes()],
            "words": [keys[is_word].view(np.int64)],
            "counts": [counts[is_word]],
            "frequent": [frequent.tobytes()],
            "levels": [LogFrequencyFilter.of_shard(bits).levels(frequent).tobytes()],
        }

    partial_counts = map_batches(
        corpus,
        lambda block: _pack_ngram_counts(block["text"], order, partitioner),
        PACKED_SCHEMA,
        BLOCK_BYTES,
    )
    shard_records = partitioner.delivered(partial_counts).select(
        col("bucket").cast("int").alias("shard"), "records"
    )
    partitioned = shard_records.repartitionById(
        math.ceil(n_shards / SHARDS_PER_TASK), "shard"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        shards = materialize(
            map_groups(partitioned, ["shard"], build_shard_row, _SHARDS)
        )
    shard_tokens = aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x)
    filter_bytes, n_tokens, n_distinct = shards.select(
        F.sum(length("bits")), F.sum(shard_tokens), F.sum(F.size("words"))
    ).first()
    return NgramModel(
        shards, n_shards, filter_bytes or 0, order, n_tokens or 0, n_distinct or 0
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    history_weight: float = 0.2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score every row of ``docs``, including rows with duplicate or null ids.

    ``score`` is the model's log10 probability of the text. For a history seen in training, its estimate is weighted by
    ``history_weight`` and the next lower-order estimate by the remainder. ``base_score`` is an unquantised baseline: the
    log10 probability from exact add-one unigram counts. ``n_known`` of the ``n_tokens`` tokens occur among the
    ``train_tokens``. ``perplexity`` is per token. A null or empty text consists of just the end-of-text token, and long
    texts are never truncated. Other columns are ignored, and empty input returns no rows.

    A filter of up to ``broadcast_bytes`` is broadcast, so the texts are not shuffled. For a larger filter, only the levels
    of frequent n-grams are broadcast and the remaining lookups are routed to its shards. The results are identical.
    """
    sc = docs.sparkSession.sparkContext
    corpus = select_texts(docs)
    vocabulary = model.shards.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    scorer = sc.broadcast(
        _Scorer(
            model.order,
            history_weight,
            smoothed_total,
            *_collect_frequent_words(vocabulary, smoothed_total)
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        if model.filter_bytes <= broadcast_bytes:
            bloom = sc.broadcast(_collect_full_filter(model))
            scored = map_batches(
                corpus,
                lambda batch: scorer.value.score(batch, bloom.value.levels),
                _SCORED,
            )
        else:
            scored = _score_with_sharded_filter(
                corpus, model, lambda block, probe: scorer.value.score(block, probe)
            )
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    # Sum as decimals for a deterministic result, since a sum of doubles depends on row order.
    log_count = log10(col("count") + 1).cast("decimal(16, 14)")
    rare_word_stats = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(vocabulary.hint("merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log_count).cast("double").alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _Ngrams:
    """The concatenated tokens of several texts, each prefixed with an end-of-text token at position 0.

    ``keys[n][i]`` is the hash of token ``i`` and the ``n`` tokens before it, and is undefined at positions below ``n``.
    """

    keys: list[np.ndarray]
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "_Ngrams":
        words = tokenize_whitespace(texts)
        counts = np.diff(words.bounds)
        bounds = lengths_to_offsets(counts + 2)
        padded = np.full(order - 1 + bounds[-1], END_MARK)
        padded[ranges(order + bounds[:-1], counts)] = words.hashes
        keys = [
            window_hashes(padded[order - size :], size) for size in range(1, order + 1)
        ]
        return cls(keys, ranges(0, counts + 2), bounds)

    def distinct_keys(self) -> np.ndarray:
        """Return the sorted distinct keys across all n-gram orders."""
        return np.unique_counts(np.concatenate(self.keys)).values


@dataclass(frozen=True)
class _Scorer:
    order: int
    history_weight: float
    total: int
    frequent_words: np.ndarray
    frequent_counts: np.ndarray

    def score(
        self, rows: pa.RecordBatch, probe: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        ngrams = _Ngrams.of(rows["text"], self.order)
        words, word_inverse = np.unique(ngrams.keys[0], return_inverse=True)
        levels = probe(words)[word_inverse]
        probability = np.minimum((LEVEL_COUNTS[levels] + 1) / self.total, 1)
        for history_size, keys in enumerate(ngrams.keys[1:], 1):
            history_levels = np.where(
                ngrams.positions >= history_size, np.roll(levels, 1), 0
            )
            distinct_keys, key_inverse = np.unique(keys, return_inverse=True)
            # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects many false positives.
            levels = np.minimum(
                probe(distinct_keys)[key_inverse], np.minimum(levels, history_levels)
            )
            estimate = (
                LEVEL_COUNTS[levels] / LEVEL_COUNTS[np.maximum(history_levels, 1)]
            )
            probability += (
                self.history_weight * (history_levels > 0) * (estimate - probability)
            )

        is_scored = ngrams.positions > 0
        text_starts = ngrams.bounds[:-1]
        counts = (
            _lookup_sorted(self.frequent_words, self.frequent_counts, words)[
                word_inverse
            ]
            * is_scored
        )
        rare_indices = np.flatnonzero(is_scored & (counts == 0))
        rare_bounds = np.searchsorted(rare_indices, ngrams.bounds)
        return {
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(ngrams.bounds) - 1,
            "n_known": np.diff(ngrams.bounds) - 1 - np.diff(rare_bounds),
            "log_counts": np.add.reduceat(np.log10(counts + 1), text_starts),
            "score": np.bincount(
                owners(ngrams.bounds), np.log10(probability) * is_scored
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_bounds.astype(np.int32),
                ngrams.keys[0][rare_indices].view(np.int64),
            ),
        }


def _pack_ngram_counts(
    block: pa.Array, order: int, partitioner: RecordPartitioner
) -> Columns:
    """Count the n-grams in a block of texts and pack the counts by target shard."""
    ngrams = _Ngrams.of(block, order)
    per_order = [
        np.unique_counts(keys[ngrams.positions >= max(history, 1)])
        for history, keys in enumerate(ngrams.keys)
    ]
    keys, counts = map(np.concatenate, zip(*per_order, strict=True))
    records = {
        "key": keys,
        "count": counts,
        "is_word": np.arange(len(keys)) < len(per_order[0].values),
    }
    return partitioner.packed(
        records, assign_shards(keys, partitioner.buckets).view(np.uint64)
    )


def _score_with_sharded_filter(
    corpus: DataFrame,
    model: NgramModel,
    score: Callable[[pa.RecordBatch, Callable], Columns],
) -> DataFrame:
    """Look up the distinct rare keys of each block of texts in their shards, and score the block with the responses.

    Blocks are formed within the existing partitions, so duplicates of a row are spread over many blocks. Each block is
    compressed and shuffled once.
    """
    order, n_shards = model.order, model.n_shards
    frequent_levels = corpus.sparkSession.sparkContext.broadcast(
        _collect_frequent_levels(model)
    )
    serialized = map_batches(
        corpus,
        lambda block: {"rows": [_serialize_batch(block)]},
        "rows binary",
        BLOCK_BYTES,
    )
    blocks = materialize(
        serialized.withColumn("block", xxhash64(monotonically_increasing_id()))
    )
    n_blocks = max(blocks.count(), 1)
    # Replicate the shards when the corpus is much larger than the training set, to limit the lookups per task.
    n_replicas = math.ceil(
        order * n_blocks * BLOCK_BYTES / (n_shards * SHARD_TEXT_BYTES * 2)
    )
    request_partitioner = RecordPartitioner(_QUESTION, n_shards * n_replicas, FAN_OUT)
    response_partitioner = RecordPartitioner(_ANSWER, n_blocks, FAN_OUT)

    def build_requests(row: pa.RecordBatch) -> Columns:
        block = row["block"][0].as_py()
        keys = _Ngrams.of(
            _deserialize_batch(row["rows"][0])["text"], order
        ).distinct_keys()
        indices = np.flatnonzero(_lookup_sorted(*frequent_levels.value, keys) == 0)
        records = {
            "block": np.full(len(indices), block),
            "place": indices,
            "key": keys[indices],
        }
        return request_partitioner.packed(
            records,
            (
                assign_shards(records["key"], n_shards) * n_replicas
                + block % n_replicas
            ).view(np.uint64),
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> Columns:
        if not len(requests) or not len(shard):
            return {"bucket": [], "records": []}
        block_ids, indices, keys = request_partitioner.unpacked(requests)
        levels = LogFrequencyFilter.of_shard(
            column_to_numpy(shard["bits"], np.uint64)[0]
        ).levels(keys)
        return response_partitioner.packed(
            {"block": block_ids, "place": indices, "level": levels},
            (block_ids % n_blocks).view(np.uint64),
        )

    def score_blocks(text_blocks: pa.Table, responses: pa.Table) -> Columns:
        block_ids, indices, probed_levels = (
            response_partitioner.unpacked(responses)
            if len(responses)
            else np.empty((3, 0), np.int64)
        )
        scored = []
        for block, rows in zip(
            text_blocks["block"].to_pylist(),
            map(_deserialize_batch, text_blocks["rows"]),
            strict=True,
        ):
            keys = _Ngrams.of(rows["text"], order).distinct_keys()
            levels = _lookup_sorted(*frequent_levels.value, keys)
            levels[indices[block_ids == block]] = probed_levels[block_ids == block]
            scored.append(pa.table(score(rows, partial(_lookup_sorted, keys, levels))))
        return pa.concat_tables(scored)

    requests = request_partitioner.delivered(
        map_batches(blocks, build_requests, PACKED_SCHEMA, batch_bytes=1)
    )
    replica_buckets = sequence(
        col("shard") * n_replicas, (col("shard") + 1) * n_replicas - 1
    )
    shards = model.shards.select(explode(replica_buckets).alias("bucket"), "bits")
    responses = response_partitioner.delivered(
        materialize(
            map_group_pairs(requests, shards, "bucket", probe_shard, PACKED_SCHEMA)
        )
    )
    bucketed_blocks = blocks.withColumn("bucket", pmod("block", lit(n_blocks)))
    return map_group_pairs(bucketed_blocks, responses, "bucket", score_blocks, _SCORED)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _collect_frequent_levels(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and the levels of the n-grams to broadcast."""
    frequent = (
        model.shards.filter(length("levels") > 0)
        .select("shard", "frequent", "levels")
        .toArrow()
    )
    sorted_by_shard = frequent.sort_by("shard")
    return (
        column_to_numpy(sorted_by_shard["frequent"], np.uint64)[0],
        column_to_numpy(sorted_by_shard["levels"], np.uint8)[0],
    )


def _collect_full_filter(model: NgramModel) -> LogFrequencyFilter:
    sizes = np.ones(model.n_shards, np.int64)
    for shard, n_bytes in model.shards.select("shard", length("bits")).collect():
        sizes[shard] = n_bytes // 8
    bounds = lengths_to_offsets(sizes)
    bit_array = np.zeros(sizes.sum(), np.uint64)
    for shard, bits in model.shards.select("shard", "bits").toLocalIterator(
        prefetchPartitions=True
    ):
        bit_array[bounds[shard] : bounds[shard + 1]] = np.frombuffer(bits, np.uint64)
    return LogFrequencyFilter(bit_array, bounds)


def _collect_frequent_words(
    vocabulary: DataFrame, total_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes and the counts of the words to broadcast."""
    frequent = vocabulary.filter(
        col("count") >= total_tokens / BROADCAST_WORDS
    ).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    sort_order = np.argsort(words)
    return words[sort_order], frequent["count"].to_numpy()[sort_order]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up the value of each ``wanted`` key in the sorted ``keys``, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[indices] * (keys[indices] == wanted)


def _total_text_bytes(corpus: DataFrame) -> int:
    """Return the total text size in bytes, allowing for each text's end-of-text token. The result is at least 1."""
    return corpus.select(F.sum(octet_length("text") + 8)).first()[0] or 1
