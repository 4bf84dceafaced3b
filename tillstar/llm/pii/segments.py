"""Generate candidate PII segments and extract segment-level features."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, repeat
from types import SimpleNamespace

import numpy as np
from xxhash import xxh3_64_intdigest

from tillstar.llm.arrays import lengths_to_offsets, range_hashes, concat_ranges, mix64
from tillstar.llm.pii.patterns import extract_digits, iban_remainder, luhn_remainder
from tillstar.llm.pii.semi_crf import Lattice

# Access key prefixes of widely used cloud services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza")

# An entity must lie within one line and contain the last character of a trigger match: a prefixed
# access key, a digit, an email marker, or the first character after a name or password cue.
TRIGGER_PATTERN = (
    rf"\b(?:{'|'.join(KEY_PREFIXES)})\w{{16}}|"
    r"[0-9@]|[\[(](?:at|AT)[\])]| (?:dot|DOT)\b"
    r"|\b(?:(?:Mr|Mrs|Ms|Dr|Prof)\.?|Dear|[Nn]ame(?: is|:)) [A-Z]"
    r"""|[Pp]assword ?[:=] ?["']?[A-Za-z]"""
)
MOST_TOKENS, MOST_WORDS = 20, 8

# Cue words that precede an entity or form part of one, grouped by role.
ROLE_WORDS = {
    "title": "mr mrs ms dr prof dear name",
    "phone": "call phone tel telephone mobile cell fax",
    "secret": "token key secret password passwd apikey bearer",
    "street": "street st avenue ave road rd lane drive boulevard way court",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov info io uk fr",
}
_ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}

_TRIGGER_REGEX = re.compile(TRIGGER_PATTERN, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S")
_LENGTH_CLASSES = (1, 2, 3, 4, 5, 6, 9, 10, 12, 20, 32)
# Token kinds: lower, title and upper case, digits, mixed, access key, and one per punctuation mark.
_TOKEN_KINDS = "aAUdxk" + string.punctuation
_LINE_BREAK = "\n"
# Features are extracted one window at a time. A segment needs _BEFORE tokens of context before its
# first token and _AFTER tokens after it.
_WINDOW = 8192
_BEFORE = 5
_AFTER = MOST_TOKENS + 2

_TOKEN_FEATURES_DTYPE = np.dtype(
    [
        *((name, np.uint64) for name in ("word", "shape", "kind", "role")),
        *((name, np.int64) for name in ("digits", "luhn_even", "luhn_odd")),
        *(
            (name, bool)
            for name in ("is_alnum", "opens", "is_plain", "is_large", "opens_account")
        ),
    ]
)


def build_lattices(text: str) -> Iterator[Lattice]:
    """Yield the candidate segments of a text as bounded-size lattices, ordered by start offset."""
    triggers = np.fromiter(
        (match.end() - 1 for match in _TRIGGER_REGEX.finditer(text)), np.int64
    )
    tokens = _tokenize_candidate_lines(text, triggers)
    window = []
    while new_tokens := list(islice(tokens, _WINDOW)):
        window = window[-_BEFORE - _AFTER :] + new_tokens
        yield _TokenWindow(text, window, triggers).lattice()


def _tokenize_candidate_lines(
    text: str, triggers: np.ndarray
) -> Iterator[tuple[str, int]]:
    """Tokenize the lines that contain a trigger into alphanumeric runs and single symbols."""
    line_end = 0
    yield from repeat((_LINE_BREAK, -2), _BEFORE)
    for trigger in triggers.data:
        if trigger >= line_end:
            line_end = text.find(_LINE_BREAK, trigger) % (len(text) + 1)
            tokens = _TOKEN.finditer(
                text, text.rfind(_LINE_BREAK, 0, trigger) + 1, line_end
            )
            yield from ((token[0], token.start()) for token in tokens)
            yield from repeat((_LINE_BREAK, -2), 2)
    yield from repeat((_LINE_BREAK, -2), _AFTER)


def _token_shape(token: str) -> str:
    """Encode a token as a character for its kind, followed by its role or length bucket, if any."""
    if len(token) >= 20 and token.startswith(KEY_PREFIXES):
        return "k"
    if token.isalpha():
        case = "a" if token.islower() else "U" if token.isupper() else "A"
        return case + _ROLES.get(token.lower(), "")
    if token.isalnum():
        return f"{'d' if token.isdigit() else 'x'}{bisect_right(_LENGTH_CLASSES, len(token))}"
    return token


def _kind_bits(kinds: str) -> int:
    return sum(1 << _TOKEN_KINDS.find(kind) + 1 for kind in kinds)


def _token_features(token: str) -> tuple:
    shape = _token_shape(token)
    role = _ROLES.get(token.lower())
    digits = extract_digits(token) if shape[0] == "d" else []
    return (
        xxh3_64_intdigest(token.lower().encode()),
        xxh3_64_intdigest(shape.encode()),
        _kind_bits(shape[0]),
        xxh3_64_intdigest(role.encode()) if role else 0,
        len(digits),
        luhn_remainder(digits) if digits else 0,
        luhn_remainder([*digits, 0]) if digits else 0,
        token.isalnum(),
        token.isalnum() or token in "+(",
        shape in ("a", "A", "U"),
        (len(digits), digits) > (3, [2, 5, 5]),
        shape[0] == "x" and token[:2].isupper() and token[2:4].isdigit(),
    )


class _TokenWindow:
    """A window of consecutive tokens and the candidate segments that start in it.

    A segment covers tokens ``first`` to ``last`` inclusive. Both must be alphanumeric, except that
    the first may also be a plus sign or an opening parenthesis.
    A *word* is a run of tokens with no whitespace between them.
    """

    def __init__(self, text: str, window: list[tuple[str, int]], triggers: np.ndarray):
        token_texts, starts = zip(*window)
        vocab = {
            token: token_id for token_id, token in enumerate(dict.fromkeys(token_texts))
        }
        features = np.array(list(map(_token_features, vocab)), _TOKEN_FEATURES_DTYPE)
        token_ids = np.fromiter(map(vocab.get, token_texts), np.int64)
        self._text, self._starts = text, np.array(starts)
        self._ends = self._starts + np.fromiter(map(len, token_texts), np.int64)
        self._tokens = SimpleNamespace(
            **{name: features[name][token_ids] for name in _TOKEN_FEATURES_DTYPE.names}
        )
        self._attached = self._starts == np.roll(self._ends, 1)
        self._word = np.cumsum(~self._attached) - 1
        self._word_borders = np.append(np.flatnonzero(~self._attached), len(window))
        self._first, self._last = self._segments(triggers)

    def lattice(self) -> Lattice:
        """Build the lattice, hashing each segment's tuple of values for every feature template."""
        features = []
        for template_id, values in enumerate(self._features(), 1):
            features.append(np.full(len(self._first), template_id, np.uint64))
            for value in values:
                features[-1] = mix64(features[-1]) + value.astype(np.uint64)
        hashes = np.column_stack(features).view(np.int64)
        return Lattice(self._starts[self._first], self._ends[self._last], hashes)

    def _segments(self, triggers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate the single-line segments of bounded length that contain a trigger."""

        def find_next_index(mask: np.ndarray) -> np.ndarray:
            indices = np.append(np.flatnonzero(mask), len(mask))
            return indices[np.searchsorted(indices, first)]

        first = _BEFORE + np.flatnonzero(self._tokens.opens[_BEFORE:-_AFTER])
        next_trigger = find_next_index(
            np.searchsorted(triggers, self._starts)
            < np.searchsorted(triggers, self._ends)
        )
        word_limit = self._word_borders.take(
            self._word[first] + MOST_WORDS, mode="clip"
        )
        end = np.minimum.reduce(
            [first + MOST_TOKENS, word_limit, find_next_index(self._starts < 0)]
        )
        num_candidates = np.maximum(end - next_trigger, 0)
        first, last = np.repeat(first, num_candidates), concat_ranges(
            next_trigger, num_candidates
        )
        is_valid_end = self._tokens.is_alnum[last]
        return first[is_valid_end], last[is_valid_end]

    def _features(self) -> list[tuple[np.ndarray, ...]]:
        """Extract shape, validity and context features for each segment."""
        tokens = self._tokens
        first = self._first
        last = self._last
        num_words = self._word[last] - self._word[first] + 1
        first_word = first, np.minimum(
            last, self._word_borders[self._word[first] + 1] - 1
        )
        last_word = np.maximum(first, self._word_borders[self._word[last]]), last
        kinds = np.bitwise_or.reduceat(
            tokens.kind, np.column_stack([first, last + 1]).ravel()
        )[::2]
        shape_hash = self._form(tokens.shape, first, last)
        checks = self._checks(kinds)
        coarse_shape = (
            kinds,
            self._form(tokens.kind, *first_word),
            self._form(tokens.kind, *last_word),
        )
        is_sole_alnum = np.bincount(self._word, tokens.is_alnum)[self._word] == 1
        num_plain_words = self._total(tokens.is_plain & is_sole_alnum)
        left_kinds = self._touching(first, -1)
        right_kinds = self._touching(last, 1)
        splits_word = (
            np.bitwise_or.reduce([*left_kinds, *right_kinds]) & _kind_bits("aAUdxk")
        ) > 0
        previous_word, cue_role = self._lead()
        return [
            (),
            (shape_hash,),
            (self._form(tokens.kind, first, last),),
            coarse_shape,
            (self._form(tokens.shape, *first_word), num_words > 1),
            (self._form(tokens.shape, *last_word), num_words > 1),
            (tokens.word[first],),
            (tokens.word[last],),
            (num_plain_words,),
            (num_plain_words, num_words),
            (kinds,),
            checks,
            (*checks, shape_hash),
            (*checks, splits_word),
            left_kinds,
            right_kinds,
            (tokens.shape[first - 1], tokens.shape[first]),
            (tokens.shape[last], tokens.shape[last + 1]),
            (previous_word,),
            (cue_role,),
            (cue_role, *coarse_shape),
        ]

    def _total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._last + 1] - prefix_sums[self._first]

    def _form(
        self, feature: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Hash a feature over each token range, including where whitespace separates the tokens."""
        token_hashes = mix64(mix64(feature) + self._attached)
        return mix64(feature[first]) + range_hashes(token_hashes, first + 1, last + 1)

    def _checks(self, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Check whether each segment could be a card number, IBAN, phone number or IP address."""
        tokens = self._tokens
        num_digits = self._total(self._tokens.digits)
        is_odd = np.cumsum(tokens.digits) % 2 == 1
        luhn_sum = np.where(
            is_odd[self._last],
            self._total(np.where(is_odd, tokens.luhn_even, tokens.luhn_odd)),
            self._total(np.where(is_odd, tokens.luhn_odd, tokens.luhn_even)),
        )
        is_numeric = kinds | _kind_bits("d-") == _kind_bits("d-")
        is_card = (
            is_numeric & (12 <= num_digits) & (num_digits <= 19) & (luhn_sum % 10 == 0)
        )
        is_iban = tokens.opens_account[self._first]
        bounds = zip(
            self._starts[self._first[is_iban]], self._ends[self._last[is_iban]]
        )
        is_iban[is_iban] = [
            iban_remainder(self._text[start:end]) == 1 for start, end in bounds
        ]
        return (
            is_card,
            is_iban,
            (9 <= num_digits) & (num_digits <= 15),
            self._total(tokens.is_large) == 0,
        )

    def _touching(
        self, token: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the kinds of the next two tokens in ``direction``, or 0 past a word boundary."""
        adjacent = token + direction, token + 2 * direction
        return tuple(
            self._tokens.kind[i] * (self._word[i] == self._word[token])
            for i in adjacent
        )

    def _lead(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and role of the word preceding each segment, within a bounded lookback.

        If that word has no role, use the role of the word before it.
        """
        tokens = self._tokens
        indices = np.arange(len(self._starts))
        last_word_idx = np.maximum.accumulate(
            indices * (tokens.is_alnum | (self._starts < 0))
        )
        prev = np.maximum(last_word_idx[self._first - 1], self._first - _BEFORE + 1)
        prev2 = np.maximum(last_word_idx[prev - 1], self._first - _BEFORE)
        return tokens.word[prev], np.where(
            tokens.role[prev], tokens.role[prev], tokens.role[prev2]
        )
