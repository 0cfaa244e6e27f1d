"""Train a classifier from labeler votes alone (data programming; Ratner et al., NIPS 2016).

Both fitting functions take one row per distinct pattern of votes and features, with its count.
Spark counts the patterns over the full dataset; the number of possible patterns is independent of
the data.
"""

import numpy as np

# Prior on labeler accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive, assuming independent labeler errors.

    Votes are 1 (positive), -1 (negative) or 0 (abstain).
    """
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    A single vote is equally likely under any accuracy, so only rows with multiple votes are used.
    """
    is_informative = np.count_nonzero(votes, axis=1) > 1
    votes = votes[is_informative]
    counts = counts[is_informative]
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimate, *_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def fit_soft_labels(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.02,
    offset: float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic labels using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights + offset)
        gradient = features.T @ (counts * (predicted - labels)) + ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        step_norm = np.abs(step).max(initial=0)
        weights -= step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            break
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
