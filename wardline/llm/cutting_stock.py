"""Plan sequence packing from a histogram of piece lengths, using column generation.

A pattern is a multiset of lengths that fit one sequence. The linear program of Gilmore and Gomory
(1961) minimises the number of sequences needed to hold every piece, allowing fractional pattern
counts. There are too many patterns to enumerate, so the simplex method solves a restricted master
problem while a knapsack subproblem uses the current dual prices to find improving patterns. The
running time depends on the capacity, not on the corpus size.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

# Pricing stops once the relative optimality gap is within this tolerance.
TOLERANCE = 1e-5
MAX_PRICINGS = 200

_PIVOTS_PER_PRICING = 40
_SMOOTHING_FACTORS = (0.95, 0.7, 0.0)
_EPSILON = 1e-7

Pattern = tuple[int, ...]


class Relaxation(NamedTuple):
    """LP relaxation result: fractional pattern counts and a lower bound on the sequence count."""

    uses: dict[Pattern, float]
    lower_bound: float


def plan_patterns(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece is packed exactly once.

    The LP's pattern counts are rounded down, then up where enough pieces remain. The few leftover
    pieces, whose number doesn't grow with the demand, are packed using best-fit decreasing.
    """
    remaining, plan = Counter(demand), Counter()
    uses = solve_relaxation(demand, capacity).uses
    rounded_down = [(pattern, int(use)) for pattern, use in uses.items()]
    round_up_candidates = [
        (pattern, 1) for pattern in sorted(uses, key=lambda p: -(uses[p] % 1))
    ]
    for pattern, target_count in rounded_down + [
        item for item in round_up_candidates if uses[item[0]] % 1 > 0.5
    ]:
        piece_counts = Counter(pattern)
        if count := min(
            target_count,
            *(remaining[length] // n for length, n in piece_counts.items()),
        ):
            plan[pattern] += count
            remaining.subtract(
                {length: n * count for length, n in piece_counts.items()}
            )
    return plan + Counter(
        _best_fit(sorted(remaining.elements(), reverse=True), capacity)
    )


def solve_relaxation(
    demand: dict[int, int], capacity: int, tolerance: float = TOLERANCE
) -> Relaxation:
    """Generate columns until the optimality gap closes, for at most ``MAX_PRICINGS`` iterations.

    The solution is feasible at every iteration, so stopping early can only add padding.
    """
    if not demand:
        return Relaxation({}, 0.0)
    lengths = np.array(sorted(demand, reverse=True))
    if lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    counts = np.array([demand[length] for length in lengths], float)
    master = _MasterProblem(lengths, counts, capacity)
    best_prices = lengths / capacity
    for _ in range(MAX_PRICINGS):
        # Dual prices oscillate between iterations, so smooth them towards the best known prices.
        for smoothing in _SMOOTHING_FACTORS:
            prices = smoothing * best_prices + (1 - smoothing) * master.prices
            columns = _solve_pricing(lengths, prices, capacity)
            # Farley's bound: prices scaled so that no pattern's value exceeds 1 are dual feasible.
            feasible_prices = prices / max((columns @ prices).max(), 1)
            best_prices = max(best_prices, feasible_prices, key=counts.dot)
            if improved := master.improve(columns):
                break
        if not improved or master.uses.sum() <= (1 + tolerance) * (
            counts @ best_prices
        ):
            break
    uses = {
        tuple(np.repeat(lengths, pattern.astype(int)).tolist()): float(use)
        for pattern, use in zip(master.patterns, master.uses)
        if use > _EPSILON
    }
    return Relaxation(uses, float(counts @ best_prices))


class _MasterProblem:
    """Revised simplex solver with one basic pattern per length and an explicit basis inverse."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray, capacity: int):
        # Perturb the demands slightly to avoid stalling on degenerate pivots.
        perturbed_counts = counts + np.random.default_rng(0).uniform(
            1e-5, 1e-4, len(counts)
        )
        self.patterns, self.uses = _initial_basis(lengths, perturbed_counts, capacity)
        self.inverse = np.linalg.inv(self.patterns.T)
        self.prices = self.inverse.sum(axis=0)

    def improve(self, columns: np.ndarray) -> bool:
        """Pivot the best improving columns into the basis and return whether any entered."""
        for n_pivots in range(_PIVOTS_PER_PRICING):
            gains = columns @ self.prices - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                return n_pivots > 0
            self._pivot(columns[entering], gains[entering])
        return True

    def _pivot(self, column: np.ndarray, gain: float) -> None:
        nonzero = np.flatnonzero(column)
        direction = self.inverse[:, nonzero] @ column[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(self.uses[candidates] / direction[candidates]).argmin()]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self.inverse[leaving] / direction[leaving]
        for i in np.flatnonzero(np.abs(direction) > 1e-12):
            self.inverse[i] -= direction[i] * pivot_row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.prices -= gain * pivot_row
        self.patterns[leaving], self.uses[leaving], self.inverse[leaving] = (
            column,
            step,
            pivot_row,
        )


def _initial_basis(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a feasible basis. Each pattern takes the longest pieces that fit and is used until one
    of its lengths is exhausted, giving one pattern per length and a triangular matrix.
    """
    remaining = counts.copy()
    uses = np.zeros(len(lengths))
    patterns = np.zeros((len(lengths), len(lengths)))
    for i, pattern in enumerate(patterns):
        free_space = capacity
        while len(
            candidates := np.flatnonzero((lengths <= free_space) & (remaining > 0))
        ):
            pattern[candidates[0]], free_space = divmod(
                free_space, lengths[candidates[0]]
            )
        nonzero = np.flatnonzero(pattern)
        limiting_idx = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        uses[i] = remaining[limiting_idx] / pattern[limiting_idx]
        remaining[nonzero] = np.maximum(
            remaining[nonzero] - uses[i] * pattern[nonzero], _EPSILON
        )
        remaining[limiting_idx] = 0
    return patterns, uses


def _solve_pricing(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each length."""
    price_by_length = np.zeros(capacity + 1)
    index_by_length = np.full(capacity + 1, -1)
    price_by_length[lengths] = np.maximum(prices, 0)
    index_by_length[lengths[prices > 0]] = np.flatnonzero(prices > 0)
    # Lengths with no demand or no positive price are treated as padding.
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, int)
    for size in range(1, capacity + 1):
        candidate_values = best_value[:size] + price_by_length[size:0:-1]
        prev_size = candidate_values.argmax()
        best_value[size], last_length[size] = (
            candidate_values[prev_size],
            size - prev_size,
        )
    columns = np.eye(len(lengths))
    free_space = capacity - lengths
    while free_space.any():
        length_idx = index_by_length[last_length[free_space]]
        columns[length_idx >= 0, length_idx[length_idx >= 0]] += 1
        free_space -= last_length[free_space]
    return columns


def _best_fit(lengths: list[int], capacity: int) -> list[Pattern]:
    free_space = np.full(len(lengths), capacity)
    sequences = [[] for _ in lengths]
    for length in lengths:
        best_idx = np.where(free_space >= length, free_space, capacity + 1).argmin()
        free_space[best_idx] -= length
        sequences[best_idx].append(length)
    return [tuple(sequence) for sequence in sequences if sequence]
