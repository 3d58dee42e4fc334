"""Train a naive Bayes support vector machine (NBSVM) and calibrate its probabilities on a bounded sample in NumPy.

Each example is an array of distinct feature indices. Its binary features are L2-normalised (divided by the square
root of their count) so that margins are comparable across text lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, min_count: int
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if its count is below ``min_count``."""
    counts = np.zeros((2, n_features), np.int32)
    for features, label in zip(examples, labels, strict=True):
        counts[label, features] += 1
    ratios = np.zeros(n_features)
    is_frequent = counts.sum(axis=0) >= min_count
    smoothed = counts[:, is_frequent] + 1.0
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Feature ``j`` has the value ``scales[j]`` where present. Based on Hsieh et al., "A Dual Coordinate Descent Method
    for Large-scale Linear SVM" (2008): each step solves exactly for one example's dual variable.
    """
    nonzero_features = [features[scales[features] != 0] for features in examples]
    inv_norms = [max(len(features), 1) ** -0.5 for features in examples]
    squared_norms = [
        float(np.square(scales[features] * inv_norms[i]).sum()) + 1
        for i, features in enumerate(nonzero_features)
    ]
    signs = (2.0 * labels - 1).tolist()
    alphas = [0.0] * len(examples)
    weights = np.zeros(len(scales))
    bias = 0.0
    rng = np.random.default_rng(0)
    all_indices = active = list(range(len(examples)))
    for _ in range(max_epochs):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            values = scales[nonzero_features[i]] * inv_norms[i]
            gradient = (
                signs[i] * (float(weights[nonzero_features[i]] @ values) + bias) - 1
            )
            if (
                step := min(max(alphas[i] - gradient / squared_norms[i], 0), cost)
                - alphas[i]
            ):
                alphas[i] += step
                weights[nonzero_features[i]] += step * signs[i] * values
                bias = bias + step * signs[i]
                max_violation = max(max_violation, abs(step) * squared_norms[i])
            # Shrinking heuristic: skip examples well beyond the margin until the active set has converged.
            if alphas[i] or gradient < 0.5:
                next_active.append(i)
        if max_violation < tolerance and len(active) == len(all_indices):
            break
        active = all_indices if max_violation < tolerance else next_active
    return weights, float(bias)


def platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid that maps ``margins`` to the probability of label 1, and return its slope and intercept.

    Based on Platt (1999). Smoothed targets keep the slope finite when the classes are separable.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, design_matrix @ params) - targets * (design_matrix @ params)
        ).sum()

    prior_params = params = np.array([0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(30):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ params / 2)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        params = min(
            (params + newton_step * step_size for step_size in (1, 0.25, 0.05, 0)),
            key=log_loss,
        )
    slope, intercept = params if params[0] > 0 else prior_params
    return float(slope), float(intercept)
