"""NumPy helpers for runs, ranges and sliding windows."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    size = len(columns[0])
    is_run_start = np.zeros(size, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=size)


def batch_bounds(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return bounds of consecutive batches, each exceeding ``limit`` by at most its last item."""
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return list(zip(starts.tolist(), (starts + lengths).tolist()))


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping spans."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols to 64 bits, in O(log(width)) passes."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    symbols = symbols.astype(np.uint64)
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = combine_hashes(
            hashes[:-current_width], hashes[current_width:], current_width
        )
        current_width *= 2
        if bit == "1":
            hashes = combine_hashes(hashes[:-1], symbols[current_width:])
            current_width += 1
    return mix64(hashes)


def combine_hashes(
    left: np.ndarray, right: np.ndarray, right_length: int = 1
) -> np.ndarray:
    """Combine the polynomial hashes of two sequences into the hash of their concatenation."""
    combined = left * np.uint64(pow(HASH_BASE, right_length, 1 << 64))
    combined += right
    return combined


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash ranges of uint64 values. Equal sequences have the same hash regardless of position."""
    powers, inverses = (
        np.cumprod(
            np.full(len(values) + 1, pow(HASH_BASE, exponent, 1 << 64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.cumulative_sum(values * powers[:-1], include_initial=True)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
