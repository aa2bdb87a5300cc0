"""Single-machine reference implementations for checking the library's results on small datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd

from holdfast.schema import CORE_FEATURES


def finite_values(column: pd.Series) -> np.ndarray:
    values = column.to_numpy(float, na_value=np.nan)
    return values[np.isfinite(values)]


def robust_scale(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Scale the core features using the median and interquartile range of ``train_df``. Missing values become 0."""
    columns = []
    for name in CORE_FEATURES:
        train_values = finite_values(train_df[name])
        q1, median, q3 = (
            np.quantile(train_values, [0.25, 0.5, 0.75])
            if len(train_values)
            else [np.nan] * 3
        )
        columns.append(
            (df[name].to_numpy(float, na_value=np.nan) - median) / ((q3 - q1) or 1.0)
        )
    return np.nan_to_num(np.column_stack(columns), nan=0.0, posinf=0.0, neginf=0.0)


def fold_numbers(customers: pd.DataFrame, n_folds: int) -> np.ndarray:
    """Assign stratified folds. ``customers`` must be sorted by ID."""
    assignments = np.zeros(len(customers), int)
    for label in (0, 1):
        for fold, row_indices in enumerate(
            np.array_split(np.flatnonzero(customers.churn == label), n_folds)
        ):
            assignments[row_indices] = fold
    return assignments


def holdout_size(labels: pd.Series) -> int:
    return sum(int(0.2 * n + 0.5) for n in labels.value_counts())


def logistic_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh((features @ weights[:-1] + weights[-1]) / 2) / 2


def fit_logistic_weights(features: np.ndarray, labels: pd.Series) -> np.ndarray:
    """Minimize the summed log loss plus ``0.5 * ||w||^2`` by Newton's method. The unpenalized intercept comes last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = logistic_probability(features, weights)
        gradient = design.T @ (p - labels.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return weights


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(q, p) ** 2 for q, p in zip(queries.T, points.T))
    )


def nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` points nearest to each query, breaking ties by lowest index."""
    return np.argsort(distances(queries, points), axis=1, kind="stable")[:, :k]


def roc_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_signs = np.sign(
        np.subtract.outer(scores[labels == 1], scores[labels == 0])
    )
    return (pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None
