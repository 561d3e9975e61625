"""Logistic regression with a lasso penalty, on a sample that fits in memory."""

import numpy as np

ITERATIONS = 3000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise mean log loss + ``penalty`` * L1 norm.

    Solved by accelerated proximal gradient descent with restarts. The intercept is not penalised.
    """
    rows, inverse = np.unique(
        np.column_stack([labels, features]), axis=0, return_inverse=True
    )
    row_weights = np.bincount(inverse.ravel(), weights) / weights.sum()
    labels = rows[:, 0]
    means = row_weights @ rows[:, 1:]
    design = np.column_stack([np.ones(len(rows)), rows[:, 1:] - means])
    step = 4 / np.linalg.eigvalsh(design.T @ (design * row_weights[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(means), step * penalty))
    coef = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(ITERATIONS):
        updated = (
            lookahead
            - step * (row_weights * (sigmoid(design @ lookahead) - labels)) @ design
        )
        new_coef = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        momentum_steps = (
            0 if (lookahead - new_coef) @ (new_coef - coef) > 0 else momentum_steps + 1
        )
        coef, lookahead = new_coef, new_coef + momentum_steps / (momentum_steps + 3) * (
            new_coef - coef
        )
    return float(coef[0] - means @ coef[1:]), coef[1:]
