import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_rows_with_duplicates
from tillstar.llm.encoding import (
    TOKEN_ID,
    CachingEncoder,
    build_safe_split_table,
    resolve_tokenizer_path,
)
from tillstar.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    assign_pieces_to_sequences,
    tokenize_and_split,
)
from tillstar.llm.patterns import (
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_packing,
)
from tillstar.llm.texts import Strings


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name):
    rng = random.Random(0)
    parts = [*"ab Z  \n\n\t\r.,!|'1é世  　\x85\x1c\x00<>", "'s", "'ll", "<|endoftext|>"]
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, build_safe_split_table(tokenizer_json))
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
        ids, offsets = encoder.encode(Strings.of(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_patterns_cover_all_integer_partitions():
    assert enumerate_full_patterns(5, 3).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 2, 0],
        [3, 1, 1],
        [2, 2, 1],
    ]


def test_least_squares_recovers_a_perfect_packing():
    patterns = enumerate_full_patterns(32, 3)
    pattern_counts = np.random.default_rng(0).integers(0, 50, len(patterns))
    demand = np.bincount(patterns.ravel(), np.repeat(pattern_counts, 3))
    fitted_counts = fit_pattern_counts(patterns, demand)
    assert fitted_counts.min() >= 0 and np.count_nonzero(fitted_counts) <= 32
    slots = np.bincount(patterns.ravel(), np.repeat(fitted_counts, 3))
    assert slots[1:] == pytest.approx(demand[1:], abs=0.01)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: (rng.lognormal(6.4, 1.0, 20_000).astype(int) % 2048) + 1,
        lambda rng: (rng.lognormal(6.4, 1.0, 300).astype(int) % 2048) + 1,
        lambda rng: rng.integers(1, 2049, 5_000),
        lambda rng: rng.integers(1, 40, 20_000),
        lambda rng: rng.integers(513, 1024, 9_000),
        lambda rng: rng.choice([1, 683, 1025, 2047, 2048], 5_000),
    ],
)
def test_plan_packs_every_piece_within_tolerance_of_best_fit_decreasing(draw):
    lengths = draw(np.random.default_rng(1))
    plan = plan_packing(np.bincount(lengths, minlength=2049))
    packed_counts = Counter()
    for pattern, repeats in plan.items():
        assert (
            repeats > 0 and 0 < sum(length * count for length, count in pattern) <= 2048
        )
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(lengths.tolist())
    assert plan.total() <= best_fit_decreasing(lengths, 2048) * 1.002 + 1


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    rows = [
        *generate_rows_with_duplicates(),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
        (8, " a" * 63),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for piece, end in enumerate(end_offsets):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1

    packed_df = assign_pieces_to_sequences(
        tokenize_and_split(documents(spark, rows), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    sequences = {
        key: np.frombuffer(ids, TOKEN_ID).tolist() for key, ids in sequences.items()
    }
    actual = Counter(
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in packed_df.collect()
    )
    total_tokens = sum(len(ids) * count for (*_, ids), count in expected.items())
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= total_tokens / 64 * 1.005


def test_packing_preserves_extra_columns(spark):
    pieces = spark.createDataFrame(
        [(3, "a", "b", 9)] * 3, "length int, key string, row string, offset int"
    )
    assert sorted(
        map(tuple, assign_pieces_to_sequences(pieces, 6).drop("sequence_id").collect())
    ) == [
        (3, "a", "b", 0),
        (3, "a", "b", 0),
        (3, "a", "b", 3),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        assign_pieces_to_sequences(tokenize_and_split(documents(spark, []))).count()
        == 0
    )


@pytest.mark.parametrize("length", [0, 7, None])
def test_invalid_lengths_raise_value_error(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        assign_pieces_to_sequences(spark.createDataFrame([(length,)], "length int"), 6)
