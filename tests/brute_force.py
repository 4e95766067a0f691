"""Brute-force reference implementations for validating the Spark model calculations."""

import numpy as np
import pandas as pd


def roc_auc(y: pd.Series, score: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    margins = np.subtract.outer(score[y == 1].to_numpy(), score[y == 0].to_numpy())
    return float(np.mean((margins > 0) + (margins == 0) / 2))


def precision_recall(y: pd.Series, alert: pd.Series) -> tuple[float, float]:
    true_positives = int(y[alert].sum())
    return true_positives / int(alert.sum()), true_positives / int(y.sum())


def confusion_counts(y: pd.Series, alert: pd.Series) -> list[int]:
    """Return the confusion matrix as ``[tn, fp, fn, tp]``."""
    return np.bincount(2 * y + alert.astype(int), minlength=4).tolist()


def tune_threshold(y: pd.Series, score: pd.Series, target_recall: float) -> float:
    """Search all distinct scores for the highest-precision threshold meeting ``target_recall``."""
    points = [
        (*precision_recall(y, score >= threshold), threshold)
        for threshold in score.unique()
    ]
    return max(point for point in points if point[1] >= target_recall)[2]


def logistic_objective(
    features: np.ndarray, y: np.ndarray, beta: np.ndarray
) -> tuple[float, float]:
    """Return the class-balanced, L2-penalised log loss and gradient norm at ``beta``.

    The last element of ``beta`` is the intercept.
    """
    weights = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    p = 1 / (1 + np.exp(-(features @ beta[:-1] + beta[-1])))
    loss = -weights @ np.log(np.where(y == 1, p, 1 - p)) + beta[:-1] @ beta[:-1] / 2
    residuals = weights * (p - y)
    return loss, np.linalg.norm(
        [*(features.T @ residuals + beta[:-1]), residuals.sum()]
    )
