"""Sparse logistic regression and Platt scaling of its margins, both fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on large magnitudes."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: an increasing linear map from raw model scores to log-odds (Platt, 1999)."""

    slope: float
    intercept: float

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of label 1."""
        return self.slope * scores + self.intercept

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration on held-out scores.

        Labels are smoothed by class size, so separable scores still give a finite slope. Uninformative or negatively
        correlated scores fall back to a constant prediction: the smoothed prior of label 1.
        """
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        prior = cls(0.0, float(np.log((positives + 1) / (negatives + 1))))
        if (
            not positives
            or not negatives
            or scores[labels == 1].mean() <= scores[labels == 0].mean()
        ):
            return prior
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design, params = np.column_stack([scores, np.ones(len(scores))]), np.array(
            [0.0, prior.intercept]
        )

        def log_loss(candidate: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
            )

        for _ in range(30):
            probabilities = sigmoid(design @ params)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + 1e-9 * np.eye(2)
            newton_step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
            params = min(
                (params + step_size * newton_step for step_size in (1, 0.5, 0.1, 0)),
                key=log_loss,
            )
        return cls(float(params[0]), float(params[1]))


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format. Row `i` spans entries `bounds[i]:bounds[i + 1]` and must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        entry_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[row_indices] - bounds[:-1], sizes
        )
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], bounds
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the feature weights, plus the bias stored in `weights[-1]`."""
        products = weights[self.columns]
        products *= self.values
        return np.add.reduceat(products, self.bounds[:-1]) + weights[-1]


def fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    steps: int = 300,
    batch_size: int = 128,
) -> np.ndarray:
    """Fit logistic regression using stochastic gradient descent with momentum on class-balanced mini-batches.

    Sampling is seeded, so the same rows in the same order give the same weights. Single-class input gives zeros.
    """
    weights = np.zeros(n_features + 1)
    velocity = np.zeros(n_features + 1)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    rng = np.random.default_rng(0)
    for step in range(steps if all(map(len, class_indices)) else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        batch = features.take(batch_indices)
        errors = (labels[batch_indices] - sigmoid(batch.margins(weights))) / batch_size
        velocity *= 0.9
        velocity[:-1] += np.bincount(
            batch.columns,
            np.repeat(errors, np.diff(batch.bounds)) * batch.values,
            n_features,
        )
        velocity[-1] += errors.sum()
        weights += 4 * (1 - step / steps) * velocity
    return weights
