"""Brute-force reference implementations of the library's algorithms, for small inputs."""

from collections.abc import Callable, Iterable
from itertools import combinations
from math import factorial

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    groups = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return {group for group in groups if len(group) > 1}


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def logistic_fit(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Fit logistic regression by Newton's method. Return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([2 * penalty] * (design.shape[1] - 1) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = design.T * (p * (1 - p)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def isotonic_fit(n_rows: list[int], n_positive: list[int]) -> list[float]:
    """Fit isotonic regression by the max-min formula. Counts must be in ascending score order."""
    n = len(n_rows)

    def positive_rate(first: int, last: int) -> float:
        return sum(n_positive[first : last + 1]) / sum(n_rows[first : last + 1])

    return [
        max(min(positive_rate(j, k) for k in range(i, n)) for j in range(i + 1))
        for i in range(n)
    ]


def pr_auc(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    labels_by_threshold = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = [subset.mean() for subset in labels_by_threshold]
    recall = [subset.sum() / labels.sum() for subset in labels_by_threshold]
    return float(np.trapezoid([precision[0], *precision], [0, *recall]))


def shapley_values(
    players: set[int], value_fn: Callable[[frozenset], float]
) -> dict[int, float]:
    """Return each player's marginal contribution, averaged over all player orderings."""
    n = len(players)
    return {
        player: sum(
            (value_fn(frozenset(coalition) | {player}) - value_fn(frozenset(coalition)))
            * (factorial(size) * factorial(n - size - 1) / factorial(n))
            for size in range(n)
            for coalition in combinations(players - {player}, size)
        )
        for player in players
    }
