"""Group identical substrings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths are computed from the BWT alone, in increasing order, using the
interval expansion of Beller, Gog, Ohlebusch and Schnattinger ("Computing the longest common prefix
array based on the Burrows-Wheeler transform", 2013). Expansion stops at the requested length,
regardless of how long the repeats are.
"""

import numpy as np

from tillstar.llm.arrays import concat_ranges, find_runs
from tillstar.llm.texts import Strings

# Symbols are byte values plus 2, reserving sentinels for end of string (1) and end of text (0).
END = 1
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def min_label_per_window(
    strings: Strings, labels: np.ndarray, width: int
) -> np.ndarray:
    """For each window of each string, in order, return the minimum label of strings containing it.

    A window is ``width`` consecutive bytes. Every string must be at least ``width`` bytes long.
    """
    lengths = strings.lengths
    text = np.insert(strings.data.astype(np.uint16) + END + 1, strings.offsets[1:], END)
    suffixes = suffix_array(text)
    group_starts = np.flatnonzero(compute_lcp_array(text[suffixes - 1], width) < width)
    min_labels = np.minimum.reduceat(
        np.repeat(labels, lengths + 1)[suffixes], group_starts
    )
    labels_by_position = np.empty(len(text), labels.dtype)
    labels_by_position[suffixes] = np.repeat(
        min_labels, np.diff(group_starts, append=len(text))
    )
    return labels_by_position[
        concat_ranges(
            strings.offsets[:-1] + np.arange(len(strings)), lengths - width + 1
        )
    ]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    rows = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(rows):
        key_order = np.argsort(keys)
        order[rows] = suffixes = order[rows[key_order]]
        run_starts, run_lengths = find_runs(keys[key_order])
        rank[suffixes] = np.repeat(rows[run_starts] + 1, run_lengths)
        tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_length``.

    Suffixes that share a prefix of length n + 1 form an interval of rows. Unless a shorter prefix's
    interval ended at the same row, the next suffix has an LCP of exactly n. Only intervals that set
    a new LCP value are extended, by every symbol that precedes them.
    ``END`` matches nothing, not even itself, so matches never cross string boundaries.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[symbol_order] = np.arange(size)
    num_strings = np.count_nonzero(bwt == END)
    low, sizes = find_runs(bwt[symbol_order], np.minimum(np.arange(size), num_strings))
    high = low + sizes

    # The previous and next rows with the same symbol identify its first and last row in an interval.
    prev_row = np.roll(symbol_order, 1)
    next_row = np.roll(symbol_order, -1)
    prev_row[low], next_row[high - 1] = -1, size
    prev_row[:num_strings], next_row[:num_strings] = size, -1
    prev_row = prev_row[lf_mapping]
    next_row = next_row[lf_mapping]

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[0] = 0
    for length in range(max_length):
        unresolved = np.flatnonzero(lcp[high] == max_length)
        if not len(unresolved):
            break
        low, high = low[unresolved], high[unresolved]
        lcp[high] = length
        sizes = high - low
        interval_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = (high - np.cumsum(sizes))[interval_ids] + np.arange(len(interval_ids))
        first_rows = rows.compress(prev_row[rows] < low[interval_ids])
        last_rows = rows.compress(next_row[rows] >= high[interval_ids])
        # The new intervals are disjoint, so sorting starts and ends separately pairs them correctly.
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
    return lcp[:-1]
