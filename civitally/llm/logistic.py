"""Logistic regression on sparse indicator features combined with a few dense features."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS, _CONJUGATE_STEPS = 25, 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Design(NamedTuple):
    """Design matrix: ``width`` sparse columns with ones at ``(rows, columns)``, then ``dense``."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    dense: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        sparse_sums = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return sparse_sums + self.dense @ weights[self.width :]

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        sparse_sums = np.bincount(self.columns, row_weights[self.rows], self.width)
        return np.append(sparse_sums, row_weights @ self.dense)

    def with_dense(self, column: np.ndarray) -> "Design":
        """Return a new matrix with ``column`` appended to the dense features."""
        return self._replace(dense=np.column_stack([self.dense, column]))

    def with_only(self, column_mask: np.ndarray) -> "Design":
        """Return a new matrix with the sparse columns not selected by ``column_mask`` zeroed."""
        entry_mask = column_mask[self.columns]
        return self._replace(
            rows=self.rows[entry_mask], columns=self.columns[entry_mask]
        )


def fit_logistic(
    design: Design, labels: np.ndarray, row_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights that minimise L2-regularised log loss, using the truncated Newton method."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.dot(weights)
        row_losses = np.logaddexp(0, logits) - labels * logits
        return row_weights @ row_losses + ridge / 2 * (weights @ weights)

    weights = np.zeros(design.width + design.dense.shape[1])
    current_loss = compute_loss(weights)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design.dot(weights))
        gradient = design.column_sums(row_weights * (probs - labels)) + ridge * weights
        step = _newton_step(design, row_weights * probs * (1 - probs), ridge, gradient)
        if step @ gradient < 1e-3 * max(current_loss, 1):
            break
        while (new_loss := compute_loss(weights - step)) > current_loss:
            step /= 2
        weights, current_loss = weights - step, new_loss
    return weights


def _newton_step(
    design: Design, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` by preconditioned conjugate gradients."""
    preconditioner = 1 / (design.column_sums(curvature) + ridge)
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = preconditioner * residual
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(_CONJUGATE_STEPS):
        if norm_sq <= 1e-3 * initial_norm_sq:
            break
        hessian_product = (
            design.column_sums(curvature * design.dot(direction)) + ridge * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return step
