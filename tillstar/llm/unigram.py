"""Viterbi segmentation under a unigram language model, computed once per prefix in a trie."""

from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import (
    lengths_to_offsets,
    find_item_indices,
    concat_ranges,
    find_runs,
)

_CODE_POINT_BITS, _NO_CHARACTER = 21, 0x110000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Longer strings are split at positions that no piece can span. Segments still over the limit share
# too few prefixes to justify the extra trie levels, so they are scored individually.
_MAX_DEPTH = 64
_STARTS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class Spellings:
    """Strings stored as a flat array of code points with offsets."""

    characters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Iterable[str]) -> "Spellings":
        strings = list(strings)
        characters = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        return cls(
            characters.astype(np.int64), lengths_to_offsets(list(map(len, strings)))
        )

    def neighbours(self, min_length: int = 2) -> tuple[np.ndarray, np.ndarray]:
        """Return interior positions and their bigrams for strings of at least ``min_length``."""
        lengths = np.diff(self.offsets)
        mask = lengths >= min_length
        positions = concat_ranges(self.offsets[:-1][mask] + 1, lengths[mask] - 1)
        return (
            positions,
            self.characters[positions - 1] << _CODE_POINT_BITS
            | self.characters[positions],
        )


@dataclass(frozen=True)
class Trie:
    """A trie with nodes numbered in level order, starting from 0 at the root.

    Attributes:
        edges: each node's parent and last character packed into one integer, in ascending order.
        levels: the first node of each depth, followed by the number of nodes.
        terminals: the node at which each inserted string ends.
    """

    edges: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: Spellings, mask: np.ndarray | bool = True) -> "Trie":
        """Build a trie from the strings selected by ``mask``, one level at a time."""
        lengths = np.diff(strings.offsets) * mask
        current_nodes = np.zeros(len(lengths), np.int64)
        active = np.flatnonzero(lengths)
        levels, num_nodes = [np.array([-1])], 1
        while len(active):
            characters = strings.characters[strings.offsets[active] + len(levels) - 1]
            edge_keys = current_nodes[active] << _CODE_POINT_BITS | characters
            edges, edge_idx = np.unique(edge_keys, return_inverse=True)
            current_nodes[active] = num_nodes + edge_idx
            active = active[lengths[active] > len(levels)]
            levels.append(edges)
            num_nodes += len(edges)
        return cls(
            np.concatenate(levels),
            lengths_to_offsets(list(map(len, levels))),
            current_nodes,
        )

    def children(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return each node's child for the given character, or 0 if there is none."""
        edge_keys = nodes << _CODE_POINT_BITS | characters
        edge_idx = np.searchsorted(self.edges, edge_keys)
        return edge_idx * (self.edges.take(edge_idx, mode="clip") == edge_keys)


class UnigramModel:
    """A vocabulary of pieces with log probabilities.

    An unknown character counts as one token, or as one per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = False):
        pieces = Spellings.of(scores)
        self._pieces = Trie.of(pieces)
        self._inner_pairs = np.unique(pieces.neighbours()[1])
        self._scores = np.full(len(self._pieces.edges), -np.inf)
        self._scores[self._pieces.terminals] = list(scores.values())
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def measure(self, strings: Spellings) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and the log probability of each string's best segmentation."""
        positions, bigrams = strings.neighbours(_MAX_DEPTH)
        boundaries = np.sort(
            np.append(strings.offsets, positions[~np.isin(bigrams, self._inner_pairs)])
        )
        is_long = np.diff(boundaries) > _MAX_DEPTH
        trie = Trie.of(Spellings(strings.characters, boundaries), ~is_long)
        counts, scores = (
            node_values[trie.terminals] for node_values in self.forward(trie)
        )
        for segment in np.flatnonzero(is_long):
            characters = strings.characters[
                boundaries[segment] : boundaries[segment + 1]
            ]
            counts[segment], scores[segment] = self._forward_along(characters)
        string_idx = find_item_indices(strings.offsets[:-1], boundaries[:-1])
        num_strings = len(strings.offsets) - 1
        return np.bincount(string_idx, counts, num_strings).astype(
            np.int64
        ), np.bincount(string_idx, scores, num_strings)

    def forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of the best segmentation of every node's prefix.

        Each node tracks its *matches*: the suffixes of its prefix that begin a vocabulary piece,
        from longest to empty. A match stores its ``state`` in the vocabulary trie and the
        ``origin`` node where it starts. A child extends its parent's matches, and those that form a
        complete piece are candidates for its last token. Ties go to the longer piece.
        """
        counts = np.zeros(len(trie.edges), np.int64)
        scores = np.zeros(len(trie.edges))
        match_offsets = np.array([0, 1])
        state = np.array([0])
        origin = np.array([0])
        for parent_start, start, end in zip(
            trie.levels, trie.levels[1:], trie.levels[2:]
        ):
            parents, characters = np.divmod(
                trie.edges[start:end], 1 << _CODE_POINT_BITS
            )
            match_counts = np.diff(match_offsets)[parents - parent_start]
            parent_matches = concat_ranges(
                match_offsets[parents - parent_start], match_counts
            )
            offsets = lengths_to_offsets(match_counts)
            node_idx = np.repeat(np.arange(end - start), match_counts)
            origin = origin[parent_matches]
            state = self._pieces.children(state[parent_matches], characters[node_idx])

            token_scores, token_counts = self._as_tokens(
                state, offsets[1:] - 1, characters
            )
            path_scores = scores[origin] + token_scores
            scores[start:end] = np.maximum.reduceat(path_scores, offsets[:-1])
            best = np.flatnonzero(path_scores == scores[start + node_idx])
            best = best[find_runs(node_idx[best])[0]]
            counts[start:end] = counts[origin[best]] + token_counts[best]

            active = np.flatnonzero(state)
            offsets = np.searchsorted(active, offsets)
            state = np.insert(state[active], offsets[1:], 0)
            origin = np.insert(origin[active], offsets[1:], np.arange(start, end))
            match_offsets = offsets + np.arange(len(offsets))
        return counts, scores

    def _forward_along(self, characters: np.ndarray) -> tuple[int, float]:
        """Run the forward pass on one string, extending each prefix by every matching piece."""
        length = len(characters)
        padded = np.append(characters, _NO_CHARACTER)
        counts = array("q", [0]) * (length + 1)
        scores = array("d", [0.0] + [-np.inf] * length)
        for batch_start in range(0, length, _STARTS_PER_STEP):
            starts = np.arange(batch_start, min(batch_start + _STARTS_PER_STEP, length))
            state = self._pieces.children(np.zeros_like(starts), padded[starts])
            matches = [
                (
                    starts,
                    starts + 1,
                    *self._as_tokens(state, starts - batch_start, padded[starts]),
                )
            ]
            while len(starts := starts[state > 0]):
                state = self._pieces.children(
                    state[state > 0], padded[starts + len(matches)]
                )
                ends = np.minimum(starts + len(matches) + 1, length)
                matches.append(
                    (starts, ends, self._scores[state], np.ones_like(starts))
                )
            columns = list(map(np.concatenate, zip(*matches)))
            order = np.argsort(columns[0], kind="stable")
            for start, end, token_score, token_count in zip(
                *(column[order].tolist() for column in columns)
            ):
                if scores[start] + token_score > scores[end]:
                    counts[end], scores[end] = (
                        counts[start] + token_count,
                        scores[start] + token_score,
                    )
        return counts[length], scores[length]

    def _as_tokens(
        self, states: np.ndarray, single_char_idx: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's score and token count, allowing unknown single characters."""
        token_scores = self._scores[states]
        token_counts = np.ones(len(states), np.int64)
        is_unknown = np.isneginf(token_scores[single_char_idx])
        token_scores[single_char_idx[is_unknown]] = self._unknown
        if self._byte_fallback:
            token_counts[single_char_idx[is_unknown]] += np.searchsorted(
                _UTF8_WIDTH_THRESHOLDS, characters[is_unknown], "right"
            )
        return token_scores, token_counts
