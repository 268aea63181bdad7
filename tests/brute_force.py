"""Naive single-machine reference implementations of the library's distributed computations."""

import numpy as np
import pandas as pd

from stayscope.schema import BLANK_LABELS, CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS


def outcomes(customers: pd.DataFrame) -> np.ndarray:
    return (customers.churn_label == "Yes").to_numpy(int)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def mann_whitney_u(x: np.ndarray, y: np.ndarray) -> float:
    """Count the pairs in which the value from ``x`` is larger, with ties counting as half."""
    return sum((value > y).sum() + (value == y).sum() / 2 for value in x)


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        mann_whitney_u(scores[labels == 1], scores[labels == 0])
        / labels.sum()
        / (1 - labels).sum()
    )


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[labels == 1, None]
    return (
        (predicted_positive & (labels == 1)).sum(axis=1)
        / predicted_positive.sum(axis=1)
    ).mean()


def benjamini_hochberg(p_values: list[float]) -> list[float]:
    ranked = sorted(p_values)
    return [
        min(q * len(ranked) / rank for rank, q in enumerate(ranked, start=1) if q >= p)
        for p in p_values
    ]


def encode(train_df: pd.DataFrame, customers: pd.DataFrame) -> pd.DataFrame:
    """Build the (feature, level) design matrix of ``customers``, fitted on ``train_df``."""
    terms = {("intercept", ""): 1.0}
    for feature in NUMERIC_PREDICTORS:
        median = train_df[feature].median()
        imputed = train_df[feature].fillna(median)
        std = imputed.std(ddof=0) or 1
        terms[feature, ""] = (customers[feature].fillna(median) - imputed.mean()) / std
    for feature in CATEGORICAL_PREDICTORS:
        fill_value = BLANK_LABELS.get(feature) or min(train_df[feature].mode())
        levels = sorted(set(train_df[feature].fillna(fill_value)))
        for level in levels[1:] if len(levels) == 2 else levels:
            terms[feature, level] = customers[feature].fillna(fill_value) == level
    return pd.DataFrame(terms).astype(float)


def penalised_loss(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    log_odds = design @ weights
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + (
        weights[1:] ** 2
    ).sum() / 2


def fit_logistic_newton(
    design: np.ndarray, labels: np.ndarray, penalty: float = 1
) -> np.ndarray:
    """Fit dense logistic regression by Newton's method; column 0 is the unpenalised intercept."""
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + ridge
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + ridge @ weights)
    return weights


def compute_reference_scores(
    train_df: pd.DataFrame, customers: pd.DataFrame
) -> np.ndarray:
    weights = fit_logistic_newton(
        encode(train_df, train_df).to_numpy(), outcomes(train_df)
    )
    return sigmoid(encode(train_df, customers).to_numpy() @ weights)


def select_greedily(
    costs: list[float], eligible: list[bool], budget: float, capacity: int
) -> list[str]:
    """Return the selection status of each candidate, evaluated sequentially in rank order."""
    selected_costs, statuses = [], []
    for cost, is_eligible in zip(costs, eligible):
        rejection_checks = {
            "non_positive": not is_eligible,
            "capacity": len(selected_costs) == capacity,
            "budget": sum(selected_costs) + cost - budget > 1e-9,
        }
        statuses.append(
            next(
                (reason for reason, applies in rejection_checks.items() if applies),
                "selected",
            )
        )
        selected_costs += [cost] * (statuses[-1] == "selected")
    return statuses
