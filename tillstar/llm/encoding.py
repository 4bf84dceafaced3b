"""Tokenize text with a ``tokenizers`` file, caching the token IDs of each distinct word."""

import json
import os
import string
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tillstar.llm.arrays import batch_bounds, lengths_to_offsets
from tillstar.llm.texts import Strings

TOKEN_ID = np.dtype("<u4")

_CUT_BETWEEN, _CUT_BEFORE = 1, 2
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_CACHE_BYTES, _BYTES_PER_CALL = 8 << 20, 1 << 13


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file, resolving relative names against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def build_safe_split_table(tokenizer_json: str) -> np.ndarray:
    """Build a lookup table of byte pairs where text can be split without changing its tokens.

    The byte-level pre-tokenizer never merges a character with following whitespace, or a letter
    with following punctuation, and it attaches the last space before a word to that word. No
    assumptions are made about other tokenizers, so their texts are encoded without splitting.
    """
    config = json.loads(tokenizer_json)
    table = np.zeros((256, 256), np.uint8)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    reserved = set("".join(token["content"] for token in added_tokens).encode())
    whitespace = set(string.whitespace.encode())
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or reserved & whitespace
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        letters = string.ascii_letters.encode()
        punct = set(string.punctuation.encode()) - reserved
        table[np.ix_(range(0x21, 0x7F), list(whitespace))] = _CUT_BETWEEN
        table[np.ix_(list(letters), list(punct))] = _CUT_BETWEEN
        added_lead_bytes = {token["content"].encode()[0] for token in added_tokens}
        table[
            0x20,
            list(
                set(range(0x21, 0x100)) - _UNICODE_SPACE_LEAD_BYTES - added_lead_bytes
            ),
        ] = _CUT_BEFORE
    return table.ravel()


class CachingEncoder:
    """Produces the same IDs as the underlying tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str, split_table: np.ndarray):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cuts = split_table
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = Strings.none()

    def encode(self, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        if len(self._words.data) > _CACHE_BYTES:
            self._words = self._ids = Strings.none()
        words = self._split(texts)
        num_cached = len(self._words)
        self._words, codes = (self._words + words).distinct()
        self._ids += self._encode_each(
            self._words.take(np.arange(num_cached, len(self._words)))
        )
        ids = self._ids.take(codes[num_cached:])
        byte_offsets = ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        return ids.data.view(TOKEN_ID), byte_offsets // TOKEN_ID.itemsize

    def _split(self, texts: Strings) -> Strings:
        data = texts.data
        rules = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = rules == _CUT_BETWEEN
        is_boundary[:-2] |= rules == _CUT_BEFORE
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return Strings(data, np.flatnonzero(is_boundary))

    def _encode_each(self, words: Strings) -> Strings:
        decoded = [word.decode(errors="replace") for word in words]
        ids = [np.empty(0, TOKEN_ID)]
        counts = np.zeros(len(words), np.int64)
        for start, end in batch_bounds(words.lengths, _BYTES_PER_CALL):
            encoded = self._tokenizer.encode(
                decoded[start:end], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID))
            counts[start:end] = np.bincount(
                np.array(encoded.word_ids, np.int64), None, end - start
            )
        return Strings(
            np.concatenate(ids).view(np.uint8),
            lengths_to_offsets(counts) * TOKEN_ID.itemsize,
        )
