"""Token counting with a unigram language model, reusing computation across common prefixes.

A pre-token is a word prefixed with the word-start marker. Its tokens are its most probable
segmentation into vocabulary pieces. This is found by a Viterbi forward pass over its prefixes, so
pre-tokens with a common prefix share intermediate results. Distinct pre-tokens are inserted into a
trie, where each node is scored once and each terminal node holds the token count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.encoding import resolve_tokenizer_path
from tillstar.llm.texts import (
    WHITESPACE_CHARS,
    Strings,
    Words,
    select_id_and_text,
    ensure_min_partitions,
    split_batches,
)
from tillstar.llm.unigram import Spellings, UnigramModel

WORD_START = "▁"
VOCABULARY = "piece_bpe_32k.model"

_TEXT_PER_TRIE = 8 << 20


def read_vocabulary(name: str = VOCABULARY) -> tuple[dict[str, float], bool]:
    """Return the piece scores of a SentencePiece model and whether it uses byte fallback.

    ``name`` is a path or a file name in ``TOKENIZER_DIR``. Unigram models provide their own scores.
    BPE models only order their pieces from common to rare, so probabilities are derived from the
    ranks using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(name)))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if np.all(scores == np.rint(scores)):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    byte_fallback = any(map(processor.is_byte, range(len(processor))))
    return dict(zip(processor.id_to_piece(ids), scores.tolist())), byte_fallback


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for every row.

    Each task builds one trie per few megabytes of text, so counting needs no shuffle. Whitespace
    only delimits words, so null, empty and blank texts count as 0. Words may have any length. Ids
    pass through unchanged, including nulls and duplicates. Empty input returns no rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_PER_TRIE):
            words = Words.of(Strings.of(batch["text"]))
            distinct, codes = words.spaced.distinct()
            word_counts = np.diff(words.offsets)
            row_idx = np.repeat(np.arange(len(word_counts)), word_counts)
            token_counts, scores = (
                np.bincount(row_idx, word_values[codes], len(word_counts))
                for word_values in model.measure(_pre_tokenize(distinct.data))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": word_counts,
                    "n_tokens": token_counts.astype(np.int64),
                    "log_probability": scores.astype(np.float64),
                }
            )

    schema = (
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_probability double"
    )
    return ensure_min_partitions(select_id_and_text(docs)).mapInArrow(
        count_partition, schema
    )


def count_tokens_by_word(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct ``word`` of a corpus with its ``occurrences`` and its ``n_tokens``.

    Words are range-partitioned and sorted so that those with a common prefix share a trie.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_counts, _ = model.measure(
                _pre_tokenize(Words.of(Strings.of(batch["text"])).spaced.data)
            )
            yield pa.record_batch(
                [*batch.columns, token_counts], ["word", "occurrences", "n_tokens"]
            )

    words = F.regexp_extract_all("text", F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
    word_counts = (
        select_id_and_text(docs)
        .select(F.explode(words).alias("text"))
        .groupBy("text")
        .count()
    )
    schema = "word string, occurrences bigint, n_tokens bigint"
    return (
        word_counts.repartitionByRange("text")
        .sortWithinPartitions("text")
        .mapInArrow(count_partition, schema)
    )


def _pre_tokenize(word_bytes: np.ndarray) -> Spellings:
    """Convert space-terminated words to pre-tokens prefixed with the word-start marker."""
    text = Spellings.of([word_bytes.tobytes().decode(errors="replace")])
    characters = np.roll(text.characters, 1)
    starts = np.flatnonzero(characters == ord(" "))
    characters[starts] = ord(WORD_START)
    return Spellings(characters, np.append(starts, len(characters)))
