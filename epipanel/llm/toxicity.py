"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no confirmed non-toxic documents.

The features are the densities of hashed words and word prefixes. Spark selects those that are enriched among the toxic
examples; a NumPy model is then fitted to a bounded sample using only these features, and broadcast for scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log

from epipanel.llm.corpus import deterministic_sample, select_hashed_texts, select_texts
from epipanel.llm.pu_learning import (
    SparseExamples,
    fit_non_negative_pu,
    log_odds,
    sigmoid,
)
from epipanel.llm.words import Words, lengths_to_offsets, tokenize_alphanumeric, owners
from epipanel.llm.workers import (
    Columns,
    to_binary_column,
    column_to_numpy,
    map_batch_stream,
    map_batches,
)
from epipanel.runtime import materialize

NUM_HASH_BUCKETS = 1 << 22
PREFIX_BYTES = (5, 7)
# Long texts are scored by their most toxic sliding window of this many words, so clean padding cannot dilute the score.
SEGMENT_WORDS = 600
# Distinct words that share a prefix each count as evidence for it, capped at this many per text.
MAX_WITNESSES = 4


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum numbers of confirmed toxic and unlabelled training rows, and the feature selection threshold.

    A feature is selected if its log-likelihood ratio for being more frequent in toxic texts exceeds ``min_evidence``.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 40_000
    min_evidence: float = 7.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model over hash buckets. ``intercept`` is the log-odds of a text with no weighted feature."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = tokenize_alphanumeric(texts)
        bucket_weights = np.zeros(NUM_HASH_BUCKETS, np.int32)
        # Integer thousandths keep the cumulative sums exact, so a score does not depend on other texts in the batch.
        bucket_weights[self.buckets] = np.round(self.weights * 1000)
        word_weights = np.zeros(len(words.hashes), np.int64)
        for word_idx, buckets in _features(words):
            word_weights[word_idx] += bucket_weights[buckets]

        cum_weights = lengths_to_offsets(word_weights)
        word_counts = np.diff(words.bounds)
        window_ends = np.minimum(
            np.arange(len(word_weights)) + SEGMENT_WORDS,
            np.repeat(words.bounds[1:], word_counts),
        )
        max_window_sums = np.zeros(len(word_counts))
        max_window_sums[word_counts > 0] = np.maximum.reduceat(
            cum_weights[window_ends] - cum_weights[:-1],
            words.bounds[:-1][word_counts > 0],
        )
        return sigmoid(
            max_window_sums
            / 1000
            * _density_scale(np.minimum(word_counts, SEGMENT_WORDS))
            + self.intercept
        )


def train_toxicity_model(
    docs: DataFrame,
    toxic_docs: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a model on ``docs``, treating rows whose ``doc_id`` is in ``toxic_docs`` as confirmed positives.

    ``prior`` is the fraction of ``docs`` that is toxic. All of ``docs`` serve as unlabelled data. Duplicate rows count
    once, and rows with a null id are dropped. If there are no toxic examples or no discriminative features, the model
    scores every text at the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    sample = _sample_training_rows(docs, toxic_docs, limits)
    buckets, evidence = _find_enriched_buckets(sample, limits)
    if not len(buckets):
        return ToxicityModel(buckets, np.zeros(0), log_odds(prior))

    features = (
        _extract_features(sample, buckets)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    )
    positives = _to_sparse_examples(features.filter(features["toxic"]))
    unlabelled = _to_sparse_examples(features.filter(features["unlabelled"]))
    # Regularization: a weight of 1 costs as much as the loss of two toxic examples, divided by the feature's evidence.
    weights = fit_non_negative_pu(
        positives, unlabelled, prior, 2 * prior / positives.size / evidence
    )
    is_active = weights[:-1] > 0
    return ToxicityModel(
        buckets[is_active], weights[:-1][is_active], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of being toxic) for every row. Only the text affects the score.

    Null or empty texts get the model's lowest score, and long texts are not truncated. Duplicate rows are each scored,
    null ids stay null, other columns are ignored, and empty input gives empty output. No shuffle is needed.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    return map_batches(select_texts(docs), score_batch, "doc_id long, score double")


def _sample_training_rows(
    docs: DataFrame, toxic_docs: DataFrame, limits: TrainingLimits
) -> DataFrame:
    """Sample training rows and flag them as ``toxic``, ``unlabelled`` or both. Only their keys are broadcast."""
    corpus = select_hashed_texts(docs).filter(col("doc_id").isNotNull())
    key_cols = ["doc_id", "text_hash"]
    all_keys = materialize(corpus.select(key_cols).distinct())
    toxic_keys = materialize(
        all_keys.join(toxic_docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_keys = materialize(
        deterministic_sample(toxic_keys, limits.max_toxic, seed=1)
        .withColumn("toxic", lit(True))
        .join(
            deterministic_sample(all_keys, limits.max_unlabelled, seed=2).withColumn(
                "unlabelled", lit(True)
            ),
            key_cols,
            "full",
        )
        .fillna(False)
    )
    return materialize(corpus.join(broadcast(sampled_keys), key_cols).distinct())


def _find_enriched_buckets(
    sample: DataFrame, limits: TrainingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in toxic texts more than twice as often as expected, and the evidence for each."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts_by_label = {
            label: np.zeros(NUM_HASH_BUCKETS, np.int32)
            for label in ("toxic", "unlabelled")
        }
        for batch in batches:
            row_idx, buckets, word_counts = _bucket_counts(
                tokenize_alphanumeric(batch["text"]).distinct()
            )
            for label, counts in counts_by_label.items():
                has_label = batch[label].to_numpy(zero_copy_only=False)[row_idx]
                np.add.at(
                    counts,
                    buckets[has_label],
                    np.minimum(word_counts[has_label], MAX_WITNESSES).astype(np.int32),
                )
        nonzero_buckets = np.flatnonzero(
            counts_by_label["toxic"] | counts_by_label["unlabelled"]
        )
        yield {
            "bucket": nonzero_buckets,
            **{
                label: counts[nonzero_buckets]
                for label, counts in counts_by_label.items()
            },
        }

    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")]
    bucket_counts = materialize(
        map_batch_stream(
            sample, count_buckets, "bucket long, toxic int, unlabelled int"
        )
        .groupBy("bucket")
        .agg(*sum_exprs)
    )
    toxic_total, unlabelled_total = bucket_counts.agg(*sum_exprs).first()
    observed = col("toxic")
    expected = (col("unlabelled") + 1) * (toxic_total or 1) / (unlabelled_total or 1)
    enriched = (
        bucket_counts.filter((observed >= 2) & (observed > 2 * expected))
        .select(
            "bucket",
            (observed * log(observed / expected) - observed + expected).alias(
                "evidence"
            ),
        )
        .filter(col("evidence") > limits.min_evidence)
        .toArrow()
        .sort_by("bucket")
    )
    return enriched["bucket"].to_numpy(), enriched["evidence"].to_numpy()


def _extract_features(sample: DataFrame, selected_buckets: np.ndarray) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_to_column = np.full(NUM_HASH_BUCKETS, -1, np.int32)
        bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
        for batch in batches:
            words = tokenize_alphanumeric(batch["text"])
            row_idx, buckets, counts = _bucket_counts(words)
            is_selected = bucket_to_column[buckets] >= 0
            values = (
                counts[is_selected]
                * _density_scale(np.diff(words.bounds))[row_idx[is_selected]]
            )
            row_offsets = np.searchsorted(
                row_idx[is_selected], np.arange(batch.num_rows + 1)
            )
            yield {
                **{
                    name: batch[name]
                    for name in ("doc_id", "text_hash", "toxic", "unlabelled")
                },
                "columns": to_binary_column(
                    bucket_to_column[buckets[is_selected]], row_offsets
                ),
                "values": to_binary_column(values.astype(np.float32), row_offsets),
            }

    schema = "doc_id long, text_hash long, toxic boolean, unlabelled boolean, columns binary, values binary"
    return map_batch_stream(sample, featurize, schema)


def _to_sparse_examples(features: pa.Table) -> SparseExamples:
    column_idx, row_offsets = column_to_numpy(features["columns"], np.int32)
    return SparseExamples(
        len(features),
        owners(row_offsets),
        column_idx,
        column_to_numpy(features["values"], np.float32)[0],
    )


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their hash buckets for each feature type: whole words, then each prefix length."""
    bucket_mask = np.uint64(NUM_HASH_BUCKETS - 1)
    yield np.arange(len(words.hashes)), (words.hashes & bucket_mask).view(np.int64)
    for prefix_len in PREFIX_BYTES:
        word_idx = np.flatnonzero(words.lengths >= prefix_len)
        yield word_idx, (words.prefixes(prefix_len)[word_idx] & bucket_mask).view(
            np.int64
        )


def _bucket_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and count of each distinct (row, bucket) pair, ordered by row and then bucket."""
    word_to_row = owners(words.bounds)
    pairs = np.unique_counts(
        np.concatenate(
            [
                word_to_row[word_idx] * NUM_HASH_BUCKETS + buckets
                for word_idx, buckets in _features(words)
            ]
        )
    )
    return (
        pairs.values // NUM_HASH_BUCKETS,
        pairs.values % NUM_HASH_BUCKETS,
        pairs.counts,
    )


def _density_scale(n_words: np.ndarray) -> np.ndarray:
    """Return the factor that scales counts to counts per 200 words, smoothed so one word cannot dominate a short text."""
    return 200 / (n_words + 120)
