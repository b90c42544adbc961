"""A linear classifier trained on the non-negative positive-unlabelled risk (Kiryo et al., 2017).

The unlabelled data is a mixture with a known positive class `prior`. The risk on negatives is
therefore the loss of classifying all unlabelled examples as negative, minus `prior` times the loss
of classifying the positives as negative. Overfitting the positives drives this estimate below
zero, in which case the optimiser takes a gradient ascent step on it instead of descending.
"""

from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.2
STEPS_PER_CHECK = 50
MAX_STEPS = 5000
TOLERANCE = 1e-5
# Prevents the weights from diverging when the classes are linearly separable.
L2_PENALTY = 1e-5
# Adam's decay rates for the first and second moments of the gradient.
ADAM_BETAS = (0.9, 0.999)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each row. The last weight is the intercept."""
        terms = self.values * weights[self.columns]
        return np.bincount(self.rows, terms, self.n_rows) + weights[-1]

    def mean_gradient(self, margin_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Return the gradient of the mean loss, given its per-row derivatives w.r.t. the margins."""
        sums = np.bincount(
            self.columns, self.values * margin_grads[self.rows], n_weights - 1
        )
        return np.append(sums, margin_grads.sum()) / self.n_rows


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_nnpu(
    positives: SparseMatrix,
    unlabelled: SparseMatrix,
    n_features: int,
    prior: float,
    penalty: float,
) -> tuple[np.ndarray, bool]:
    """Minimise the regularised risk; return the best weights (intercept last) and a convergence flag.

    Uses the sigmoid loss. Features are assumed to indicate the positive class, so their weights are
    constrained to be non-negative, and `penalty` shrinks them towards their mean rather than zero.
    """
    weights = np.append(np.full(n_features, LEARNING_RATE), 0.0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    best_weights = weights
    best_risk = np.inf
    prev_best_risk = np.inf
    for step in range(1, MAX_STEPS + 1):
        risk, grad = nnpu_risk(positives, unlabelled, weights, prior)
        penalty_grad = _penalty_gradient(weights, penalty)
        risk = risk + penalty_grad @ weights / 2
        grad = grad + penalty_grad
        if risk < best_risk:
            best_weights, best_risk = weights, risk
        if step % STEPS_PER_CHECK == 0:
            if prev_best_risk - best_risk < TOLERANCE:
                return best_weights, True
            prev_best_risk = best_risk

        first_moment += (1 - ADAM_BETAS[0]) * (grad - first_moment)
        second_moment += (1 - ADAM_BETAS[1]) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - ADAM_BETAS[1] ** step)) + 1e-12
        weights = (
            weights - LEARNING_RATE * first_moment / (1 - ADAM_BETAS[0] ** step) / scale
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return best_weights, False


def nnpu_risk(
    positives: SparseMatrix, unlabelled: SparseMatrix, weights: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk estimate at `weights` and the gradient to use for the next update."""
    recall, recall_grad = _mean_score_and_gradient(positives, weights)
    unlabelled_risk, unlabelled_grad = _mean_score_and_gradient(unlabelled, weights)
    negative_risk = unlabelled_risk - prior * recall
    negative_grad = unlabelled_grad - prior * recall_grad
    grad = negative_grad - prior * recall_grad if negative_risk >= 0 else -negative_grad
    return prior * (1 - recall) + max(negative_risk, 0), grad


def _penalty_gradient(weights: np.ndarray, penalty: float) -> np.ndarray:
    """Return the gradient of the penalties on weight variance, mean weight and the intercept."""
    mean_weight = weights[:-1].mean()
    variance_grad = penalty * (weights[:-1] - mean_weight)
    return np.append(
        variance_grad + L2_PENALTY * mean_weight / len(variance_grad),
        L2_PENALTY * weights[-1],
    )


def _mean_score_and_gradient(
    examples: SparseMatrix, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores = sigmoid(examples.margins(weights))
    return scores.mean(), examples.mean_gradient(scores * (1 - scores), len(weights))
