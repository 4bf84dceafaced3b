"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation is a set of non-overlapping labelled segments; the remaining text is non-entity. Its
score is the sum of its segment scores, each computed from segment-level features. Training runs
forward-backward over the segment boundaries, and tagging uses Viterbi decoding.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets, concat_ranges
from tillstar.llm.lbfgs import minimize

NON_ENTITY = -1
# Features never seen on an entity must occur in at least this many candidates to get a weight.
_MIN_FEATURE_COUNT = 8


@dataclass(frozen=True)
class Lattice:
    """Candidate segments, each with a row of hashed features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def joining(cls, parts: Iterable["Lattice"]) -> "Lattice":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def __getitem__(self, index: np.ndarray | slice) -> "Lattice":
        return type(self)(self.starts[index], self.ends[index], self.features[index])


@dataclass(frozen=True)
class SegmentModel:
    """Sorted feature hashes and per-label weights, with a final zero row for unknown features."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, lattices: Sequence[Lattice], labels: Sequence[np.ndarray], num_labels: int
    ) -> "SegmentModel":
        """Fit by maximum likelihood. ``labels`` holds each candidate's label or ``NON_ENTITY``."""
        if not lattices:
            return cls(np.empty(0, np.int64), np.zeros((1, num_labels)))
        hashes = np.vstack([lattice.features for lattice in lattices])
        targets = np.concatenate(labels)
        entities = np.flatnonzero(targets != NON_ENTITY)
        segmentations = Segmentations(lattices)
        features, counts = np.unique(hashes, return_counts=True)
        features = np.union1d(features[counts >= _MIN_FEATURE_COUNT], hashes[entities])
        rows = _look_up_feature_rows(features, hashes)
        shape = (len(features) + 1, num_labels)
        columns = np.ascontiguousarray(rows.T)

        def objective(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
            weights = flat_weights.reshape(shape)
            gradient = np.zeros(shape)
            scores = np.zeros((len(rows), num_labels))
            for column in columns:
                scores += weights.take(column, axis=0)
            log_partition, residuals = segmentations.marginals(scores)
            residuals[entities, targets[entities]] -= 1
            for label, errors in enumerate(residuals.T):
                # Skip negligible residuals; nearly all candidates soon have near-zero probability.
                active = np.flatnonzero(np.abs(errors) > 1e-7)
                errors = np.repeat(errors[active], len(columns))
                gradient[:-1, label] = np.bincount(
                    rows[active].ravel(), errors, shape[0]
                )[:-1]
            return (
                log_partition - scores[entities, targets[entities]].sum(),
                gradient.ravel(),
            )

        weights = minimize(objective, shape[0] * shape[1], penalty=0.1, tolerance=2e-2)
        return cls(features, weights.reshape(shape))

    def tag(
        self, parts: Iterable[Lattice], penalty: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the best segments as (label, start, end), subtracting ``penalty`` per segment."""
        lattice = Lattice.joining(
            part[self.scores(part).max(axis=1) > penalty] for part in parts
        )
        for candidate, label in best_segmentation(
            lattice, self.scores(lattice) - penalty
        ):
            yield int(label), int(lattice.starts[candidate]), int(
                lattice.ends[candidate]
            )

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return a score matrix with one row per candidate and one column per label."""
        return sum(
            self.weights[column]
            for column in _look_up_feature_rows(self.features, lattice.features).T
        )


def best_segmentation(
    lattice: Lattice, scores: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the (candidate, label) pairs of the highest-scoring segmentation in reverse order."""
    labels = scores.argmax(axis=1)
    max_scores = scores.max(axis=1)
    # Non-entity text scores 0, so the best segmentation only uses segments with positive scores.
    order = np.flatnonzero(max_scores > 0)
    order = order[np.argsort(lattice.ends[order], kind="stable")]
    predecessors = np.searchsorted(lattice.ends[order], lattice.starts[order], "right")
    best = [0.0]
    for candidate, predecessor in zip(order, predecessors):
        best.append(max(best[-1], best[predecessor] + max_scores[candidate]))
    step = len(order)
    while step:
        if best[step] > best[step - 1]:
            yield order[step - 1], labels[order[step - 1]]
            step = predecessors[step - 1]
        else:
            step -= 1


class Segmentations:
    """All segmentations of a batch of lattices, represented as paths over segment boundaries."""

    def __init__(self, lattices: Sequence[Lattice]):
        boundaries = [np.union1d(lattice.starts, lattice.ends) for lattice in lattices]
        sizes = np.array([len(bounds) for bounds in boundaries])
        offsets = lengths_to_offsets(sizes)
        self._starts, self._ends = np.hstack(
            [
                offset + np.searchsorted(bounds, [lattice.starts, lattice.ends])
                for offset, bounds, lattice in zip(offsets, boundaries, lattices)
            ]
        )
        self._finals = offsets[1:] - 1
        self._own_final = np.repeat(
            self._finals, [len(lattice.starts) for lattice in lattices]
        )
        last = offsets[-1] - 1
        self._forward = _DirectionalPass(self._starts, self._ends, sizes)
        self._backward = _DirectionalPass(
            last - self._ends, last - self._starts, sizes[::-1]
        )

    def marginals(self, scores: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the summed log partition functions and the marginals per candidate and label."""
        max_scores = scores.max(axis=1)
        potentials = np.exp(scores - max_scores[:, None])
        log_sums = max_scores + np.log(potentials.sum(axis=1))
        log_alpha = self._forward.totals(log_sums)
        log_beta = self._backward.totals(log_sums)[::-1]
        log_context = (
            log_alpha[self._starts] + log_beta[self._ends] - log_alpha[self._own_final]
        )
        return (
            log_alpha[self._finals].sum(),
            potentials * np.exp(log_context + max_scores)[:, None],
        )


class _DirectionalPass:
    """One direction of the forward-backward recursion, vectorized across all lattices."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray):
        self._starts = starts
        self._ends = ends
        self._borders = sizes.sum()
        positions = concat_ranges(0, sizes)
        self._steps = [
            (np.flatnonzero(positions == step), np.flatnonzero(positions[ends] == step))
            for step in range(1, sizes.max())
        ]

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of the scores of all segmentations up to each boundary."""
        totals = np.zeros(self._borders)
        for boundaries, incoming in self._steps:
            totals[boundaries] = totals[boundaries - 1]
            path_scores = totals[self._starts[incoming]] + scores[incoming]
            np.logaddexp.at(totals, self._ends[incoming], path_scores)
        return totals


def _look_up_feature_rows(known_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(known_hashes, hashes)
    if len(known_hashes):
        rows[known_hashes.take(rows, mode="clip") != hashes] = len(known_hashes)
    return rows
