"""Logistic regression with an L1 penalty, by coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""

import numpy as np

from kerbline.llm.trees import prior_log_odds, sigmoid

NEWTON_STEPS = 25
SWEEPS_PER_STEP = 40
TOLERANCE = 1e-7


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean logistic loss plus `penalty` times the weights' L1 norm.

    `design` has one row per example. All weights are 0 unless both classes are present.
    """
    if len(np.unique(labels)) < 2:
        return prior_log_odds(labels), np.zeros(design.shape[1])
    # Centring decouples the features from the intercept, so coordinate descent converges in far fewer sweeps.
    feature_means = design.mean(axis=0)
    inputs = np.column_stack([np.ones(len(labels)), design])
    inputs[:, 1:] -= feature_means
    penalties = np.append(0.0, np.full(design.shape[1], penalty))
    weights = np.append(prior_log_odds(labels), np.zeros(design.shape[1]))

    def objective(candidate: np.ndarray) -> float:
        log_odds = inputs @ candidate
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        gradient = (probs - labels) @ inputs / len(labels)
        active = (weights != 0) | (np.abs(gradient) >= penalties)
        scaled = inputs[:, active]
        scaled *= np.sqrt(np.maximum(probs * (1 - probs), 1e-6) / len(labels))[:, None]
        new_weights = weights.copy()
        new_weights[active] = _run_coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        loss = objective(weights)
        while (new_loss := objective(new_weights)) > loss + TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if loss - new_loss < TOLERANCE:
            break
    return float(weights[0] - feature_means @ weights[1:]), weights[1:]


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised quadratic approximation one weight at a time, by soft thresholding."""
    for _ in range(SWEEPS_PER_STEP):
        max_change = 0.0
        for j, row in enumerate(hessian):
            rho = row[j] * weights[j] - gradient[j]
            new_weight = (rho - min(max(rho, -penalties[j]), penalties[j])) / row[j]
            if delta := new_weight - weights[j]:
                gradient += delta * row
                weights[j] = new_weight
                max_change = max(max_change, row[j] * delta**2)
        if max_change < TOLERANCE / 100:
            break
    return weights
