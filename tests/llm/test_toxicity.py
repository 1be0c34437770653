"""Tests for positive-unlabelled (PU) learning and toxicity scoring, evaluated on held-out examples."""

import functools
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from epipanel.llm import queries, toxicity
from epipanel.llm.pu_learning import (
    SparseExamples,
    fit_non_negative_pu,
    negative_risk,
    sigmoid,
)
from epipanel.llm.toxicity import TrainingLimits, score_toxicity, train_toxicity_model
from epipanel.llm.words import tokenize_alphanumeric
from tests.helpers import assert_results_equal
from tests.llm.texts import prose

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["grubwort", "snivelfen", "blatherskank", "dungwit"]
VOCABULARY = prose("vocabulary", 500)


def text(seed: int, toxic: bool) -> list[str]:
    rng = random.Random(seed)
    return rng.choices(VOCABULARY, k=rng.randint(60, 160)) + rng.choices(
        INSULTS, k=4 * toxic
    )


def to_sparse_examples(matrix: np.ndarray) -> SparseExamples:
    rows, columns = np.nonzero(matrix)
    return SparseExamples(len(matrix), rows, columns, matrix[rows, columns])


@functools.cache
def buckets_of(word: str) -> list[int]:
    tokens = tokenize_alphanumeric(pa.array([word]))
    hashes = [
        tokens.hashes[0],
        *(
            tokens.prefixes(size)[0]
            for size in toxicity.PREFIX_BYTES
            if len(word) >= size
        ),
    ]
    return [int(value) % toxicity.NUM_HASH_BUCKETS for value in hashes]


@pytest.fixture(scope="module")
def corpus(documents):
    """Return a corpus that is 20% toxic, and half of its toxic documents as labelled positives."""
    docs = documents(text(i, i % 5 == 0) for i in range(600))
    return docs, docs.filter("doc_id % 10 = 0")


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus, prior=0.2)


def test_class_prior_calibrates_scores_to_probabilities():
    """The feature is set for all positives and equally many negatives, so it implies a probability of 0.5."""
    positives = np.ones((100, 1))
    unlabelled = np.repeat([[1.0], [0.0]], [400, 600], axis=0)
    weights = fit_non_negative_pu(
        to_sparse_examples(positives), to_sparse_examples(unlabelled), 0.2, np.zeros(1)
    )
    assert (
        sigmoid(weights.sum()) == pytest.approx(0.5, abs=0.01)
        and sigmoid(weights[-1]) < 0.01
    )


def test_risk_stays_non_negative_when_overfitting_positives():
    positives = to_sparse_examples(np.eye(30))
    unlabelled = to_sparse_examples(np.zeros((300, 30)))
    weights = fit_non_negative_pu(positives, unlabelled, 0.3, np.zeros(30))
    assert (
        negative_risk(positives.margins(weights), unlabelled.margins(weights), 0.3)
        > -0.01
    )


def test_sparse_margins_and_gradients_match_dense_reference():
    rng = np.random.default_rng(3)
    matrix = rng.random((40, 6)) * (rng.random((40, 6)) < 0.3)
    weights = rng.normal(size=7)

    def loss(params):
        return np.mean(
            [math.log1p(math.exp(row @ params[:-1] + params[-1])) for row in matrix]
        )

    margins = to_sparse_examples(matrix).margins(weights)
    assert margins == pytest.approx(matrix @ weights[:-1] + weights[-1])
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(7) * 1e-6
    ]
    assert to_sparse_examples(matrix).mean_gradient(
        sigmoid(margins), 6
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_scores_match_brute_force_sliding_window(documents, model):
    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))

    def reference_score(words):
        word_weights = [
            sum(weights.get(bucket, 0) for bucket in buckets_of(word)) for word in words
        ]
        max_window_sum = max(
            (sum(word_weights[i : i + 600]) for i in range(len(words))), default=0
        )
        return 1 / (
            1
            + math.exp(
                -model.intercept - max_window_sum * 200 / (min(len(words), 600) + 120)
            )
        )

    texts = [
        [word for part in range(i) for word in text(i * 50 + part, part % 7 == 2)]
        for i in range(16)
    ]
    scores = score_toxicity(documents(texts), model).sort("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference_score, texts)), rel=0.01
    )


def test_classifies_unseen_texts_even_with_long_padding(documents, model):
    padded = [word for seed in range(300) for word in text(2000 + seed, False)] + text(
        1, True
    ) * 4
    docs = documents(
        [*(text(1000 + i, i % 2 == 0) for i in range(100)), padded, padded[:20_000]]
    )
    scores = score_toxicity(docs, model).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 2 == 0) for row in scores)


def test_sampled_training_is_independent_of_partitioning_and_duplicates(corpus):
    (docs, toxic), limits = corpus, TrainingLimits(max_toxic=40, max_unlabelled=300)
    first, second = (
        train_toxicity_model(df, toxic, 0.2, limits)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert (
        first.buckets.tolist() == second.buckets.tolist()
        and first.weights.tolist() == second.weights.tolist()
    )
    assert (
        set()
        < set(first.buckets)
        <= {bucket for insult in INSULTS for bucket in buckets_of(insult)}
    )


def test_handles_edge_case_rows_and_degenerate_training_data(
    odd_documents, documents, model
):
    scores = score_toxicity(odd_documents, model).collect()
    assert len(scores) == odd_documents.count() and all(
        0 < row.score < 0.3 for row in scores
    )
    assert score_toxicity(documents([]), model).collect() == []
    for docs, toxic in (
        (odd_documents, documents([])),
        (odd_documents, odd_documents),
        (documents([]), odd_documents),
    ):
        prior_only_model = train_toxicity_model(docs, toxic, prior=0.1)
        assert score_toxicity(
            documents(["any text"]), prior_only_model
        ).first().score == pytest.approx(0.1)
    with pytest.raises(ValueError, match="prior"):
        train_toxicity_model(odd_documents, odd_documents, prior=0)


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, small, tmp_path
):
    scores = queries.toxicity_scores(spark, small)
    labels = pd.read_parquet(f"{small}/labels.parquet")
    held_out = scores.filter("held_out").toPandas().merge(labels, on="doc_id")
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert_results_equal(
        queries.toxicity_scores(spark, str(tmp_path)), scores, tolerance=0
    )
