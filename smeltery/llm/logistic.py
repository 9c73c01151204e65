"""Ridge logistic regression by Newton's method, using sums that can be aggregated across tasks."""

import numpy as np

_TOLERANCE = 1e-3
_MAX_STEPS = 30


def logistic_sums_size(num_weights: int) -> int:
    """Return the length of the `logistic_sums` vector for `num_weights` weights."""
    return 1 + num_weights + num_weights * (num_weights + 1) // 2


def logistic_sums(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Return the loss, gradient and upper triangle of the Hessian, weighting rows by `counts`."""
    logits = (features @ weights.astype(features.dtype)).astype(float)
    probs = 0.5 + 0.5 * np.tanh(logits / 2)
    loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
    gradient = features.T @ (counts * (probs - targets)).astype(features.dtype)
    scaled = (
        features * np.sqrt(counts * probs * (1 - probs)).astype(features.dtype)[:, None]
    )
    return np.concatenate(
        [[loss], gradient, (scaled.T @ scaled)[np.triu_indices(len(weights))]]
    )


class NewtonSolver:
    """Iterative solver. Pass `advance` the `logistic_sums` of all rows at `weights` until `done`.

    The last weight is the intercept, which is only lightly penalised.
    """

    def __init__(self, weights: np.ndarray, penalty: float):
        self.weights, self.done = weights, False
        self._penalties = np.append(np.full(len(weights) - 1, penalty), penalty / 100)
        self._best = weights
        self._loss = np.inf
        self._step = 0 * weights
        self._steps = 0

    def advance(self, sums: np.ndarray) -> None:
        """Take the next Newton step, or halve the previous step if it increased the loss."""
        num_weights = len(self.weights)
        loss = sums[0] + self._penalties @ self.weights**2 / 2
        if loss > self._loss * (1 + 1e-6):
            self._step = self._step / 2
        else:
            upper = np.zeros((num_weights, num_weights))
            upper[np.triu_indices(num_weights)] = sums[1 + num_weights :]
            hessian = upper + np.triu(upper, 1).T + np.diag(self._penalties)
            gradient = sums[1 : 1 + num_weights] + self._penalties * self.weights
            self._best, self._loss, self._steps = self.weights, loss, self._steps + 1
            self._step = np.linalg.solve(hessian, gradient) * (
                self._steps <= _MAX_STEPS
            )
        self.weights = self._best - self._step
        self.done = np.abs(self._step).max() <= _TOLERANCE
