"""Language-agnostic surface features for lines of text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from tillstar.llm.arrays import concat_ranges, find_runs
from tillstar.llm.texts import Strings, Words

# Lowercase letters and non-ASCII bytes fall into an implicit default class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".?",
    ",;:'\"()-",
    "!",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
FEATURE_COUNT = len(_BYTE_CLASSES) + 8


@dataclass(frozen=True)
class Lines:
    """Per-line features and lengths for a batch of texts, and the line count of each text."""

    features: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Strings) -> "Lines":
        """Split texts on line feeds and extract features. An empty text counts as one line."""
        split = pc.split_pattern(texts.to_arrow(), "\n")
        lines = Strings.of(split.flatten())
        line_counts = pc.list_value_length(split).to_numpy()
        columns = [
            *_byte_class_features(lines),
            *_word_features(lines),
            np.log1p(lines.lengths),
            np.asarray(pc.ends_with(lines.to_arrow(), "."), bool),
            *_line_repetition_features(lines, line_counts),
        ]
        return cls(
            np.stack(columns, axis=1, dtype=np.float32), lines.lengths, line_counts
        )


def build_context_features(
    features: np.ndarray, lengths: np.ndarray, line_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the feature groups for the current, previous and next line.

    Ratios are more informative on longer lines, so length-weighted features are also included.
    """
    weighted = features * (np.log1p(lengths, dtype=np.float32) / 5)[:, None]
    has_prev = (concat_ranges(0, line_counts) > 0)[:, None]
    prev_features = np.roll(weighted, 1, axis=0) * has_prev
    next_features = np.roll(weighted * has_prev, -1, axis=0)
    return [features, weighted, prev_features, next_features]


def _byte_class_features(lines: Strings) -> np.ndarray:
    """Return the square root of each byte class's frequency, to separate rare from absent."""
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    bins = np.repeat(np.arange(len(lines)) * num_classes, lines.lengths)
    bins += byte_to_class[lines.data]
    counts = np.bincount(bins, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts.T[1:] / np.maximum(lines.lengths, 1))


def _word_features(lines: Strings) -> list[np.ndarray]:
    """Return the log-scaled mean word length and three word repetition features."""
    words = Words.of(lines)
    counts = np.diff(words.offsets)
    vocabulary, codes = words.spaced.distinct()
    line_ids = np.repeat(np.arange(len(lines)), counts)
    keys = line_ids * len(vocabulary) + codes
    run_counts = np.bincount(line_ids[find_runs(keys)[0]], minlength=len(lines))
    distinct_counts = np.bincount(
        line_ids[find_runs(np.sort(keys))[0]], minlength=len(lines)
    )
    safe_counts = np.maximum(counts, 1)
    return [
        np.log1p(lines.lengths / safe_counts),
        (counts - run_counts) / safe_counts,
        (counts - distinct_counts) / safe_counts,
        np.log(safe_counts / np.maximum(distinct_counts, 1)),
    ]


def _line_repetition_features(
    lines: Strings, line_counts: np.ndarray
) -> list[np.ndarray]:
    """Return each line's duplicate flag and log count in its text. Empty lines count as unique."""
    distinct_lines, codes = lines.distinct()
    keys = (
        np.repeat(np.arange(len(line_counts)) * len(distinct_lines), line_counts)
        + codes
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    occurrences = np.where(lines.lengths > 0, counts[inverse], 1)
    return [occurrences > 1, np.log(occurrences)]
