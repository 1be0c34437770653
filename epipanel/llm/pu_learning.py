"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

Unlabelled examples are a mixture in which a fraction ``prior`` is positive. The risk on negatives is therefore the loss
of classifying all unlabelled examples as negative, minus ``prior`` times the loss of classifying the positives as
negative. A model that overfits the positives can push this estimate below zero, so it is clipped at zero and the
optimiser takes a gradient ascent step on it instead (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A sparse feature matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + weights[-1]
        )

    def mean_gradient(
        self, margin_gradients: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return the gradient of the mean loss, given the derivative of each row's loss with respect to its margin."""
        return (
            np.append(
                np.bincount(
                    self.columns, self.values * margin_gradients[self.rows], n_features
                ),
                margin_gradients.sum(),
            )
            / self.size
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def negative_risk(
    positive_margins: np.ndarray, unlabelled_margins: np.ndarray, prior: float
) -> float:
    """Return the unbiased estimate of the logistic loss on negatives, weighted by the negative class prior."""
    return (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean()
    )


def fit_non_negative_pu(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    l1_penalties: np.ndarray,
    n_steps: int = 300,
    learning_rate: float = 0.3,
) -> np.ndarray:
    """Fit the classifier with Adam and return the feature weights followed by the intercept.

    Training uses the logistic loss, so scores are probabilities. Weights are constrained to be non-negative and are
    regularised by ``l1_penalties``, so only well-supported features get a non-zero weight. An example without features
    is then no more likely to be positive than any other, so the intercept is capped at the log-odds of the prior.
    """
    n_features = len(l1_penalties)
    weights = np.append(np.zeros(n_features), log_odds(prior))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, n_steps + 1):
        positive_margins = positives.margins(weights)
        unlabelled_margins = unlabelled.margins(weights)
        gradient = unlabelled.mean_gradient(sigmoid(unlabelled_margins), n_features)
        gradient -= prior * positives.mean_gradient(
            sigmoid(positive_margins), n_features
        )
        if negative_risk(positive_margins, unlabelled_margins, prior) < 0:
            gradient = -gradient
        else:
            gradient -= prior * positives.mean_gradient(
                sigmoid(-positive_margins), n_features
            )
        gradient[:-1] += l1_penalties

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= learning_rate * (1 - step / n_steps) * direction
        weights[:-1], weights[-1] = np.maximum(weights[:-1], 0), min(
            weights[-1], log_odds(prior)
        )
    return weights
