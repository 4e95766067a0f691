"""Newton solver for the ``learners.LogisticLearner`` model, for very many or very large fits.

Each step needs only the loss, gradient and Hessian summed over the rows, so the same solver works
within one task or on sums aggregated by Spark. This module depends only on NumPy and Arrow and is
pickled by value with the tasks.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_STEPS = 200
TOLERANCE = 1e-12


class Search(NamedTuple):
    """Solver state: trial ``coefficients`` (intercept last), a ``step`` from the best iterate.

    ``best`` is the lowest objective value so far.
    """

    coefficients: np.ndarray
    step: np.ndarray
    best: float
    done: bool

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian: np.ndarray,
        tolerance: float = TOLERANCE,
    ) -> "Search":
        """Return the next state, given the weighted log loss and its derivatives at ``coefficients``."""
        penalty = np.append(np.ones(len(gradient) - 1), 0.0)
        objective = loss + penalty @ self.coefficients**2 / 2
        if objective > self.best:
            return Search(
                self.coefficients + self.step / 2, self.step / 2, self.best, False
            )
        gradient = gradient + penalty * self.coefficients
        step = np.linalg.solve(hessian + np.diag(penalty), gradient)
        converged = bool(gradient @ step <= tolerance * objective)
        return Search(self.coefficients - step, step, objective, converged)


def score_case(case: pa.Table, features: Sequence[str]) -> pa.Table:
    """Fit on the case's ``train`` split and replace the features of all its rows with a ``score``."""
    case = case.sort_by("seq")
    values = np.column_stack([case[name].to_numpy() for name in features])
    is_train = case["split"].to_numpy() == "train"
    train_values = values[is_train]
    scale = np.where(np.ptp(train_values, axis=0) > 0, train_values.std(axis=0), 1.0)
    design = np.column_stack(
        [(values - train_values.mean(axis=0)) / scale, np.ones(len(values))]
    )
    coefficients = fit(design[is_train], case["y"].to_numpy()[is_train])
    scores = _sigmoid((design * coefficients).sum(axis=1))
    return case.drop_columns(list(features)).append_column("score", pa.array(scores))


def build_design_matrix(
    rows: pa.Table | pa.RecordBatch, scaling: Mapping[str, tuple[float, float]]
) -> np.ndarray:
    """Build a matrix of standardised features followed by an intercept column of ones."""
    scaled = [
        (rows[name].to_numpy() - center) / scale
        for name, (center, scale) in scaling.items()
    ]
    return np.array([*scaled, np.ones(len(rows))]).T


def fit(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimise the class-balanced, L2-penalised log loss. ``design`` has the intercept column last."""
    weights = len(y) / (2 * np.bincount(y)[y])
    state = Search(*np.zeros((2, design.shape[1])), np.inf, False)
    for _ in range(MAX_STEPS):
        state = state.advance(
            *compute_loss_terms(design, y, weights, state.coefficients)
        )
        if state.done:
            break
    return state.coefficients


def compute_loss_terms(
    design: np.ndarray, y: np.ndarray, weights: np.ndarray, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted log loss, its gradient and its Hessian for the given rows."""
    margins = design @ coefficients
    p = _sigmoid(margins)
    loss = weights @ (np.logaddexp(0, margins) - y * margins)
    return (
        loss,
        design.T @ (weights * (p - y)),
        (design.T * (weights * p * (1 - p))) @ design,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
