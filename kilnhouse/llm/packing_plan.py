"""Bin packing by linear grouping over a histogram of piece lengths.

Follows Fernandez de la Vega and Lueker (Combinatorica, 1981): large pieces are sorted into groups of
equal cardinality and rounded up to their group's maximum length. With few distinct sizes, choosing
the best mix of sequence configurations is a small linear programme. The rounded pieces are then
replaced with actual ones, and small pieces fill the remaining capacity by best fit.

Identical sequences are processed together, so time and memory depend on the capacity and the number
of groups, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

SIZE_GROUPS = 256
# A piece is small if its length is at most this fraction of the sequence capacity.
SMALL_SHARE = 1 / 16
# The solver stops once the objective is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 5e-4
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Pattern:
    """A packing pattern shared by `sequences` sequences. `pieces` maps each length to its count per sequence."""

    pieces: Counter
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    size_groups: int = SIZE_GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Pattern]:
    """Return packing patterns with exactly one slot for each piece in the length `histogram`.

    Rounding can leave a piece poorly packed, such as one just under half the capacity. Sequences with
    below-average utilisation are therefore repacked in a second pass, where fewer pieces give finer groups.
    """
    patterns = _plan_by_groups(histogram, capacity, size_groups, small_share)
    num_sequences = _count_sequences(patterns)
    num_tokens = sum(length * count for length, count in histogram.items())
    dense_patterns, to_repack = [], Counter()
    for pattern in patterns:
        if pattern.tokens * num_sequences >= num_tokens:
            dense_patterns.append(pattern)
        else:
            to_repack.update(
                {
                    length: count * pattern.sequences
                    for length, count in pattern.pieces.items()
                }
            )
    return min(
        patterns,
        dense_patterns + _plan_by_groups(to_repack, capacity, size_groups, small_share),
        key=_count_sequences,
    )


def _count_sequences(patterns: list[Pattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def _plan_by_groups(
    histogram: Mapping[int, int], capacity: int, size_groups: int, small_share: float
) -> list[Pattern]:
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if length > small_share * capacity
    }
    groups = _split_into_equal_groups(large_pieces, size_groups)
    sizes = np.array([group[0][0] for group in groups], int)
    demand = np.array([sum(count for _, count in group) for group in groups], float)
    patterns = [
        pattern
        for configuration, num_sequences in _solve_cutting_stock(
            sizes, demand, capacity
        )
        for pattern in _expand_configuration(configuration, num_sequences, groups)
    ]
    # Large pieces left over from rounding the LP solution down are packed before the small ones.
    unassigned = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for group in groups:
        unassigned.update(dict(group))
    return _pack_best_fit_decreasing(patterns, unassigned, capacity)


def _pop_pieces(runs: deque, num_pieces: int) -> deque:
    """Remove and return up to `num_pieces` pieces from the front of a queue of (length, count) runs."""
    popped = deque()
    while num_pieces and runs:
        length, count = runs.popleft()
        if count > num_pieces:
            runs.appendleft((length, count - num_pieces))
        popped.append((length, min(count, num_pieces)))
        num_pieces -= min(count, num_pieces)
    return popped


def _split_into_equal_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[deque]:
    """Split pieces, longest first, into groups of equal cardinality, merging groups with the same rounded size."""
    runs = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups_by_size: dict[int, Counter] = {}
    while runs:
        groups_by_size.setdefault(runs[0][0], Counter()).update(
            dict(_pop_pieces(runs, cardinality))
        )
    return [deque(group.items()) for group in groups_by_size.values()]


class _Basis:
    """A simplex basis (one configuration per size) and its inverse, initialised to one piece per sequence."""

    def __init__(self, demand: np.ndarray):
        self.configurations = np.eye(len(demand), dtype=int)
        self.inverse = np.eye(len(demand))
        self.uses = demand.copy()
        self.prices = np.ones(len(demand))

    def worth(self, configurations: np.ndarray) -> np.ndarray:
        return np.einsum("...i,i", configurations, self.prices)

    def enter(self, configuration: np.ndarray) -> None:
        """Pivot a configuration into the basis, choosing the leaving one by the minimum ratio test."""
        nonzero = np.flatnonzero(configuration)
        direction = np.einsum("ij,j", self.inverse[:, nonzero], configuration[nonzero])
        decreasing = np.flatnonzero(direction > _TOLERANCE)
        changed = np.flatnonzero(abs(direction) > _TOLERANCE**2)
        leaving = decreasing[(self.uses[decreasing] / direction[decreasing]).argmin()]
        pivot_row = self.inverse[leaving] / direction[leaving]
        step_size = self.uses[leaving] / direction[leaving]
        self.prices -= (self.worth(configuration) - 1) * pivot_row
        self.inverse[changed] -= np.outer(direction[changed], pivot_row)
        self.uses -= step_size * direction
        self.configurations[leaving], self.inverse[leaving], self.uses[leaving] = (
            configuration,
            pivot_row,
            step_size,
        )


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Minimise the sequences needed to meet demand, returning (configuration, count) pairs with counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The basis gives each size
    a dual price, and any configuration with a total price above one improves the solution.
    """
    if not len(sizes):
        return []
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    perturbed_demand = demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    basis = _Basis(perturbed_demand)
    lower_bound = (sizes * perturbed_demand).sum() / capacity
    for configuration in _greedy_configurations(sizes, perturbed_demand, capacity):
        basis.enter(configuration)
    while basis.worth(perturbed_demand) > lower_bound * (1 + OPTIMALITY_GAP):
        candidates = _solve_pricing_knapsack(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.worth(perturbed_demand) / basis.worth(candidates).max()
        )
        while (
            candidate_values := basis.worth(candidates)
        ).max() > 1 + OPTIMALITY_GAP / 2:
            basis.enter(candidates[candidate_values.argmax()])
    return list(
        zip(basis.configurations, basis.uses.clip(0).astype(int).tolist(), strict=True)
    )


def _greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield warm-start configurations, each filled longest first and used until one size's demand is met."""
    demand, active_indices = demand.copy(), list(range(len(sizes)))
    while active_indices:
        configuration, free_space = np.zeros(len(sizes)), capacity
        for idx in active_indices:
            configuration[idx], free_space = divmod(free_space, sizes[idx])
        exhausted_idx = min(
            np.flatnonzero(configuration),
            key=lambda idx: demand[idx] / configuration[idx],
        )
        demand -= demand[exhausted_idx] / configuration[exhausted_idx] * configuration
        active_indices.remove(exhausted_idx)
        yield configuration


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-priced configuration containing each size, solving a knapsack by dynamic programming."""
    best_values = np.zeros(capacity + 1)
    configurations = np.zeros((capacity + 1, len(sizes)))
    for free_space in range(sizes.min(), capacity - sizes.min() + 1):
        values = np.where(
            sizes <= free_space, prices + best_values[free_space - sizes], 0
        )
        if values[best := values.argmax()] > 0:
            best_values[free_space], configurations[free_space] = (
                values[best],
                configurations[free_space - sizes[best]],
            )
            configurations[free_space, best] += 1
    return configurations[capacity - sizes] + np.eye(len(sizes))


def _expand_configuration(
    configuration: np.ndarray, num_sequences: int, groups: list[deque]
) -> Iterator[Pattern]:
    """Fill each configuration slot with pieces from its group, starting a new pattern when a length is exhausted."""
    slots = [
        _pop_pieces(groups[idx], num_sequences)
        for idx in np.repeat(np.arange(len(groups)), configuration)
    ]
    while slots := [runs for runs in slots if runs]:
        repeat_count = min(runs[0][1] for runs in slots)
        yield Pattern(
            Counter(_pop_pieces(runs, repeat_count)[0][0] for runs in slots),
            repeat_count,
        )


def _pack_best_fit_decreasing(
    patterns: list[Pattern], unassigned: Counter, capacity: int
) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence that can hold it, or to a new sequence."""

    def get_free_space(pattern: Pattern) -> int:
        return capacity - pattern.tokens

    patterns = sorted(
        [*patterns, Pattern(Counter(), unassigned.total())], key=get_free_space
    )
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=get_free_space))
            pieces_per_sequence = min(get_free_space(best_fit) // length, remaining)
            num_filled = min(remaining // pieces_per_sequence, best_fit.sequences)
            insort(
                patterns,
                Pattern(
                    best_fit.pieces + Counter({length: pieces_per_sequence}), num_filled
                ),
                key=get_free_space,
            )
            if num_filled < best_fit.sequences:
                insort(
                    patterns,
                    Pattern(best_fit.pieces, best_fit.sequences - num_filled),
                    key=get_free_space,
                )
            remaining -= pieces_per_sequence * num_filled
    return [pattern for pattern in patterns if pattern.pieces]
