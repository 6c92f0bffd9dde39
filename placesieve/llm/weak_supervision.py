"""Weak supervision from labeling functions that vote 1, vote -1 or abstain with 0, without ground-truth labels.

Both the label model and the classifier are fitted on distinct patterns and their counts, so the size of their input
is independent of corpus size.
"""

from collections.abc import Sequence

import numpy as np

# Probability assigned to a candidate when all labeling functions abstain.
_PRIOR_PROBABILITY = 0.1


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each vote pattern is positive, assuming independent labeling function errors."""
    return np.where(
        votes.any(1), _sigmoid(votes @ _logit(reliabilities)), _PRIOR_PROBABILITY
    )


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    priors: Sequence[float],
    caution: float = 0.15,
) -> np.ndarray:
    """Estimate each labeling function's accuracy using expectation-maximisation (Dawid and Skene, 1979).

    Each reliability in ``priors`` has a pseudo-count of a few votes plus the fraction ``caution`` of the function's
    actual votes. Labeling functions are never fully independent, and this keeps the estimates for two correlated
    ones from approaching 1 on a large corpus.
    """
    reliabilities = priors = np.asarray(priors, float)
    vote_counts = counts @ np.abs(votes)
    pseudo_counts = 10 + caution * vote_counts
    for _ in range(1000):
        soft_labels = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        previous = reliabilities
        reliabilities = (expected_correct + pseudo_counts * priors) / (
            vote_counts + pseudo_counts
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on the soft labels, returning labeling function weights, feature weights and intercept.

    Regularisation shrinks towards each labeling function's log-odds, so unseen patterns fall back to their votes.
    """
    design = np.column_stack([votes, features, np.ones(len(votes))])
    targets = compute_soft_labels(votes, reliabilities)
    weights = prior_mean = np.append(
        _logit(reliabilities), np.zeros(features.shape[1] + 1)
    )
    l2_penalty = 1 + 0.01 * counts.sum()
    # The sigmoid's derivative is at most 1/4, so Newton steps with this fixed Hessian bound never overshoot.
    inverse_hessian = np.linalg.inv(
        design.T * counts @ design / 4 + l2_penalty * np.eye(len(weights))
    )
    for _ in range(200):
        gradient = design.T @ (
            counts * (_sigmoid(design @ weights) - targets)
        ) + l2_penalty * (weights - prior_mean)
        weights = weights - inverse_hessian @ gradient
    return weights
