"""Probability calibration of raw scores using Platt scaling (Platt 1999)."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-3
_MAX_STEPS = 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Calibration:
    """A logistic calibration model over one or a few features."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> "Calibration":
        """Fit on one feature row per binary label; empty input gives a model that predicts 0.5.

        Labels are Laplace-smoothed so that separable data does not produce a step function.
        Optional ``counts`` are frequency weights: the number of examples each row represents.
        """
        if len(labels) == 0:
            return cls(np.zeros(features.shape[1]), 0.0)
        counts = np.ones(len(labels)) if counts is None else counts
        n_pos = counts[labels != 0].sum()
        n_neg = counts[labels == 0].sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        center = features.mean(axis=0)
        scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
        design = np.column_stack([(features - center) / scale, np.ones(len(labels))])
        *weights, intercept = _minimise_log_loss(design, targets, counts)
        return cls(weights / scale, float(intercept - center @ (weights / scale)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def _minimise_log_loss(
    design: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        losses = np.logaddexp(0, margins) - targets * margins
        return (counts * losses).sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        p = sigmoid(design @ weights)
        gradient = design.T @ (counts * (p - targets)) + _L2_PENALTY * weights
        hessian = (design.T * (counts * p * (1 - p))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-10 * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
