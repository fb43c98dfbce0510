"""In-memory logistic regression, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

THRESHOLDS_PER_FEATURE = 10

_NEWTON_STEPS = 25
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, reg_param: float = 1.0
    ) -> LogisticModel:
        """Fit the model with Newton's method. L2 regularization keeps weights finite when the classes are separable."""
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], reg_param), reg_param / 100)
        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(design @ weights)
            scaled = design * np.sqrt(predicted * (1 - predicted))[:, None]
            gradient = design.T @ (predicted - labels) + penalty * weights
            step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
            weights -= step
            if np.abs(step).max() < _TOLERANCE:
                break
        return cls(weights[:-1], float(weights[-1]))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row, independent of the other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept


@dataclass(frozen=True)
class ThresholdEncoder:
    """Encodes each feature as binary threshold indicators, so that a linear model can fit nonlinear effects."""

    columns: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray) -> ThresholdEncoder:
        """Choose thresholds at quantiles to cover dense regions, and at even intervals to cover sparse ones."""
        levels = (np.arange(THRESHOLDS_PER_FEATURE) + 0.5) / THRESHOLDS_PER_FEATURE
        splits = []
        for values in features.T:
            low, high = np.quantile(values, [0.005, 0.995])
            splits.append(
                np.unique(
                    [*np.quantile(values, levels[::2]), *(low + (high - low) * levels)]
                )
            )
        return cls(
            np.repeat(
                np.arange(len(splits)), [len(thresholds) for thresholds in splits]
            ),
            np.concatenate(splits),
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features[:, self.columns] > self.thresholds
