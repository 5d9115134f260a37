"""Weak supervision: learn from labeler votes without ground truth, using counts of distinct vote patterns."""

import numpy as np

# Pseudo-count: the weight of a labeler's prior accuracy, in votes.
_PRIOR_VOTE_COUNT = 20.0
_ACCURACY_RANGE = (0.55, 0.99)
_PENALTY_PER_SPAN = 0.1
_TOLERANCE = 1e-7


def estimate_accuracies(
    votes: np.ndarray,
    weights: np.ndarray,
    prior_accuracies: np.ndarray,
    known: np.ndarray,
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization (Dawid and Skene, 1979).

    `votes` has one row per pattern, with values 1, -1 or 0 (abstain). `known` is 1 or -1 where a rule fixes the class,
    and 0 otherwise. Assumes independent labeler errors and a uniform class prior.
    """
    accuracies = prior_accuracies
    vote_counts = weights @ (votes != 0) + _PRIOR_VOTE_COUNT
    while True:
        positive_prob = np.where(
            known == 0, _sigmoid(votes @ _log_odds(accuracies)), known > 0
        )
        correct_counts = (weights * positive_prob) @ (votes > 0) + (
            weights * (1 - positive_prob)
        ) @ (votes < 0)
        updated = np.clip(
            (correct_counts + prior_accuracies * _PRIOR_VOTE_COUNT) / vote_counts,
            *_ACCURACY_RANGE,
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def train_classifier(
    votes: np.ndarray, features: np.ndarray, weights: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the labelers' combined soft labels. Return vote, then feature, coefficients.

    Each pattern is augmented by masking one vote at a time, so the features learn to compensate when a labeler
    abstains. Coefficients are regularized towards the labelers' log odds, and equal them when there are no patterns.
    """
    num_labelers = votes.shape[1]
    masks = np.vstack([np.ones(num_labelers), 1 - np.eye(num_labelers)])
    inputs = np.vstack([np.hstack([votes * mask, features]) for mask in masks])
    targets = np.tile(_sigmoid(votes @ _log_odds(accuracies)), len(masks))
    weights = np.tile(weights / len(masks), len(masks))
    prior = np.concatenate([_log_odds(accuracies), np.zeros(features.shape[1])])
    penalty = _PENALTY_PER_SPAN * (weights.sum() + _PRIOR_VOTE_COUNT)
    # A fixed bound on the Hessian guarantees that every step improves the objective (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        inputs.T * weights @ inputs / 4 + penalty * np.eye(len(prior))
    )
    coefs = prior
    while True:
        gradient = inputs.T @ (
            weights * (targets - _sigmoid(inputs @ coefs))
        ) - penalty * (coefs - prior)
        coefs = coefs + (step := inv_hessian_bound @ gradient)
        if np.abs(step).max() < _TOLERANCE:
            return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
