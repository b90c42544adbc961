"""Weak-supervision label model trained on noisy votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both training steps take aggregated input: the distinct vote patterns and their candidate counts.
"""

import numpy as np

from reelscore.llm.positive_unlabelled import sigmoid

# The prior on each labeler's accuracy is equivalent to 8 correct votes out of 10.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MIN_ACCURACY, MAX_ACCURACY = 0.55, 0.99
L2_PENALTY = 1.0
TOLERANCE = 1e-6


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    min_accuracies: np.ndarray | float = MIN_ACCURACY,
) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes by expectation-maximisation.

    `votes` holds 1, -1 or 0 (abstain). A single vote carries no agreement information, so only
    candidates with multiple votes are used. Estimates are bounded below by `min_accuracies`.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], np.maximum(min_accuracies, PRIOR_ACCURACY))
    while True:
        posteriors = sigmoid(votes @ compute_vote_weights(accuracies))[:, None]
        n_correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        updated = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(updated, min_accuracies, MAX_ACCURACY)
        if np.abs(accuracies - previous).max() < TOLERANCE:
            return accuracies


def compute_vote_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return the contribution of each labeler's vote to a candidate's log-odds."""
    return np.log(accuracies / (1 - accuracies))


def train_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to the posterior labels; return vote weights, then feature weights.

    The data is augmented by masking each vote in turn, so the classifier learns to recognise spans
    that a labeler misses. L2 regularisation keeps the weights near those of the vote-only model
    where there is little data.
    """
    prior_weights = np.append(
        compute_vote_weights(accuracies), np.zeros(features.shape[1])
    )
    inputs = np.hstack([votes, features]).astype(float)
    targets = sigmoid(inputs @ prior_weights)
    rows, masked_cols = np.nonzero(votes)
    masked_inputs = inputs[rows]
    masked_inputs[np.arange(len(rows)), masked_cols] = 0
    n_votes = np.count_nonzero(votes, axis=1)
    inputs = np.vstack([inputs, masked_inputs])
    targets = np.append(targets, targets[rows])
    # Log-scale the counts so that one frequent noise pattern cannot dominate the fit.
    sample_weights = np.log1p(counts) * (n_votes > 0)
    sample_weights = np.append(
        sample_weights, sample_weights[rows] * (n_votes[rows] > 1) / n_votes[rows]
    )

    # This is an upper bound on the Hessian, so every step decreases the loss.
    hessian_bound = inputs.T @ (
        inputs * sample_weights[:, None]
    ) / 4 + L2_PENALTY * np.eye(len(prior_weights))
    weights = prior_weights.copy()
    while True:
        gradient = inputs.T @ (sample_weights * (sigmoid(inputs @ weights) - targets))
        step = np.linalg.solve(
            hessian_bound, gradient + L2_PENALTY * (weights - prior_weights)
        )
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            return weights
