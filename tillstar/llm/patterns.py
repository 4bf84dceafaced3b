"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

Follows Krell, Kosec, Perez and Fitzgibbon ("Efficient sequence packing without
cross-contamination", 2021). The cost is bounded by the capacity, regardless of the document count.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict

import numpy as np

# The piece lengths in one sequence, as (length, count) pairs.
Pattern = tuple[tuple[int, int], ...]

# Lengths are grouped into this many buckets, giving about 120,000 patterns of up to four pieces.
LENGTH_CLASSES, PATTERN_DEPTH = 256, 4
_TOLERANCE = 1e-7
# Rounding leaves slots empty. These are the limits to try on a fitted sequence's unused fraction.
_SLACK_FRACTIONS = (0, 1 / 1024, 1 / 256, 1 / 16)


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count for each pattern so that every piece has exactly one slot.

    ``histogram[n]`` counts the pieces of length n, from 0 up to the capacity of a sequence.
    """
    capacity = len(histogram) - 1
    num_buckets = min(LENGTH_CLASSES, capacity)
    upper_bounds = np.arange(num_buckets + 1) * capacity // num_buckets
    demand = np.diff(np.cumsum(histogram)[upper_bounds], prepend=0).astype(float)
    demand[-1] -= histogram[-1]

    candidates = enumerate_full_patterns(num_buckets, PATTERN_DEPTH)
    repeats = np.rint(fit_pattern_counts(candidates, demand)).astype(np.int64)
    unplaced = _UnplacedPieces(histogram)
    fitted_plan = Counter()
    for pattern_idx in np.flatnonzero(repeats):
        slot_sizes = [
            int(upper_bounds[bucket]) for bucket in candidates[pattern_idx] if bucket
        ]
        fitted_plan.update(unplaced.fill(slot_sizes, int(repeats[pattern_idx])))
    plans = (
        _repack_residuals(fitted_plan, unplaced.left, capacity, slack)
        for slack in _SLACK_FRACTIONS
    )
    return min(plans, key=Counter.total)


def _repack_residuals(
    fitted_plan: Counter[Pattern],
    unplaced: Counter[int],
    capacity: int,
    slack_fraction: float,
) -> Counter[Pattern]:
    """Unpack underfilled sequences, then pack their pieces together with the unplaced ones."""
    retained_plan, residuals = Counter(), +unplaced
    for pattern, repeats in fitted_plan.items():
        if _remaining_capacity(pattern, capacity) <= slack_fraction * capacity:
            retained_plan[pattern] = repeats
        else:
            residuals.update({length: count * repeats for length, count in pattern})
    return pack_best_fit(residuals, capacity, retained_plan)


def _remaining_capacity(pattern: Pattern, capacity: int) -> int:
    return capacity - sum(length * count for length, count in pattern)


def enumerate_full_patterns(total: int, depth: int) -> np.ndarray:
    """List the integer partitions of ``total`` as ``depth`` non-increasing terms, zeros allowed."""
    terms = np.full((1, 1), total)
    remainders = np.array([total])
    for remaining_terms in range(depth, 0, -1):
        candidates = np.arange(total, -1, -1)
        fits = candidates <= np.minimum(terms[:, -1], remainders)[:, None]
        rows, columns = np.nonzero(
            fits & (candidates * remaining_terms >= remainders[:, None])
        )
        terms = np.column_stack([terms[rows], candidates[columns]])
        remainders = remainders[rows] - candidates[columns]
    return terms[:, 1:]


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts to the ``demand`` per length bucket by least squares.

    Uses the Lawson-Hanson active-set method, which selects at most as many patterns as there are
    buckets, so rounding error stays small. Each bucket's squared error is weighted by its length,
    because an empty short slot wastes little capacity.
    """
    weights = np.arange(len(demand)) / len(demand)
    slots = np.ascontiguousarray(patterns.T)
    threshold = _TOLERANCE * (weights @ demand)
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    columns = np.empty((0, len(demand)))
    error = np.inf
    while True:
        residual = demand - repeats @ columns
        gains = sum((weights * residual).take(slot) for slot in slots)
        best = gains.argmax()
        previous_error = error
        error = weights @ residual**2
        if gains[best] <= threshold or error >= previous_error:
            return np.bincount(selected, repeats, len(patterns))
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        columns = np.vstack(
            [columns, np.bincount(patterns[best], minlength=len(demand))]
        )
        while True:
            weighted = columns * weights
            unconstrained = np.linalg.solve(weighted @ columns.T, weighted @ demand)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                break
            # Step towards the unconstrained optimum until a count reaches 0, and drop that pattern.
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = unconstrained


class _UnplacedPieces:
    """Counts, by length, of the pieces not yet assigned to a slot."""

    def __init__(self, histogram: np.ndarray):
        self.left = Counter(
            {size: count for size, count in enumerate(histogram.tolist()) if count}
        )
        self._lengths = sorted(self.left)

    def fill(self, slot_sizes: list[int], repeats: int) -> Counter[Pattern]:
        """Assign each slot the longest piece that fits; unused capacity goes to the last slot."""
        plan = Counter()
        while repeats and (pieces := self._pick(slot_sizes)):
            num_filled = min(
                repeats,
                *(self.left[length] // count for length, count in pieces.items()),
            )
            for length, count in pieces.items():
                self.left[length] -= count * num_filled
                if not self.left[length]:
                    self._lengths.remove(length)
            plan[tuple(pieces.items())] += num_filled
            repeats -= num_filled
        return plan

    def _pick(self, slot_sizes: list[int]) -> Counter[int]:
        pieces = Counter()
        for i, slot_size in enumerate(slot_sizes, 1):
            limit = (
                slot_size
                if i < len(slot_sizes)
                else sum(slot_sizes) - sum(pieces.elements())
            )
            candidates = reversed(self._lengths[: bisect_right(self._lengths, limit)])
            if length := next(
                (size for size in candidates if self.left[size] > pieces[size]), None
            ):
                pieces[length] += 1
        return pieces


def pack_best_fit(
    pieces: Counter[int], capacity: int, initial_plan: Counter[Pattern]
) -> Counter[Pattern]:
    """Extend ``initial_plan`` by best-fit decreasing bin packing, adding sequences as needed."""
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: Pattern, repeats: int) -> None:
        if repeats:
            free_space = _remaining_capacity(pattern, capacity)
            bins_by_free_space[free_space].append((pattern, repeats))
            insort(free_spaces, free_space)

    for pattern, repeats in [*initial_plan.items(), ((), pieces.total())]:
        add_bins(pattern, repeats)
    for length, num_unplaced in sorted(pieces.items(), reverse=True):
        while num_unplaced:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, repeats = bins_by_free_space[free_space].pop()
            pieces_per_bin = min(free_space // length, num_unplaced)
            num_filled = min(repeats, num_unplaced // pieces_per_bin)
            add_bins(pattern, repeats - num_filled)
            add_bins((*pattern, (length, pieces_per_bin)), num_filled)
            num_unplaced -= pieces_per_bin * num_filled

    plan = Counter()
    for bins in bins_by_free_space.values():
        for pattern, repeats in bins:
            plan[pattern] += repeats
    del plan[()]
    return plan
