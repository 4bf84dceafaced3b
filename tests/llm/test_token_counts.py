import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import documents, generate_rows_with_duplicates
from tests.support import collect_rows, sample_dir
from tillstar.llm.encoding import resolve_tokenizer_path
from tillstar.llm.queries import document_token_counts, read_corpus_table
from tillstar.llm.token_counts import (
    count_tokens,
    count_tokens_by_word,
    read_vocabulary,
)
from tillstar.llm.unigram import Spellings, Trie, UnigramModel


@pytest.fixture(scope="module")
def model():
    return UnigramModel(*read_vocabulary())


def all_segmentations(text: str, scores: dict) -> list[tuple[float, int]]:
    if not text:
        return [(0.0, 0)]
    return [
        (scores[text[:end]] + score, count + 1)
        for end in range(1, len(text) + 1)
        if text[:end] in scores
        for score, count in all_segmentations(text[end:], scores)
    ]


def test_trie_finds_best_segmentation_and_scores_each_prefix_once():
    rng = random.Random(0)
    pieces = [
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randrange(2, 5))) for _ in range(60)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 10))) for _ in range(500)]
    pre_tokens = Spellings.of("▁" + word for word in words)
    counts, log_probs = UnigramModel(scores).measure(pre_tokens)
    best_log_probs, best_counts = zip(
        *(max(all_segmentations("▁" + word, scores)) for word in words)
    )
    assert tuple(counts) == best_counts and log_probs == pytest.approx(best_log_probs)
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert len(Trie.of(pre_tokens).edges) == 2 + len(prefixes)


@pytest.mark.parametrize("byte_fallback, count", [(False, 3), (True, 5)])
def test_unknown_characters(byte_fallback, count):
    model = UnigramModel({"▁a": -1.0, "a": -2.0}, byte_fallback)
    assert model.measure(Spellings.of(["▁a世a", ""]))[0].tolist() == [count, 0]


def test_tie_break_prefers_longer_last_piece():
    model = UnigramModel({"a": -1.0, "b": -1.0, "ab": -2.0})
    assert model.measure(Spellings.of(["ab"]))[0].tolist() == [1]


def test_long_string_scores_match_trie_scores():
    rng = random.Random(1)
    pieces = [
        *"ab",
        *("".join(rng.choices("abé", k=rng.randrange(2, 5))) for _ in range(60)),
    ]
    model = UnigramModel(
        {piece: -rng.randrange(1, 4) for piece in pieces}, byte_fallback=True
    )
    strings = Spellings.of(
        "".join(rng.choices("abé", k=size)) for size in (300, 0, 65, 64, 0)
    )
    trie = Trie.of(strings)
    for actual, node_values in zip(model.measure(strings), model.forward(trie)):
        assert actual.tolist() == node_values[trie.terminals].tolist()


def test_counts_match_reference_unigram_tokenizer(spark, model):
    byte_pieces = [(f"<0x{byte:02X}>", -12.0) for byte in range(256)]
    reference = Unigram(
        [("<unk>", -12.0), *byte_pieces, *read_vocabulary()[0].items()], 0, True
    )
    rows = [
        *generate_rows_with_duplicates(),
        (None, "no id 🦕"),
        (1, "twice"),
        (1, "twice"),
        (2, "ab" * 20_000),
    ]
    rows.append((3, "".join(random.Random(0).choices("abcdefgh012+/", k=30_000))))
    doc_words = [
        [word.decode() for word in (text or "").encode().split()] for _, text in rows
    ]
    word_counts = Counter(word for words in doc_words for word in words)
    token_counts = {word: len(reference.tokenize("▁" + word)) for word in word_counts}
    docs_df = documents(spark, rows)
    assert collect_rows(
        count_tokens(docs_df, model).drop("log_probability")
    ) == Counter(
        (doc_id, len(words), sum(map(token_counts.get, words)))
        for (doc_id, _), words in zip(rows, doc_words)
    )
    assert collect_rows(count_tokens_by_word(docs_df, model)) == Counter(
        (word, count, token_counts[word]) for word, count in word_counts.items()
    )


def test_counts_approximate_sentencepiece_tokenizer(spark):
    data_dir = sample_dir("sf0.001")
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    texts = [
        " ".join(row.text.split())
        for row in read_corpus_table(spark, data_dir).collect()
    ]
    total_tokens = sum(
        row.n_tokens for row in document_token_counts(spark, data_dir).collect()
    )
    assert total_tokens == pytest.approx(
        sum(map(len, tokenizer.encode(texts))), rel=0.06
    )


def test_handles_empty_table_and_null_text(spark, model):
    assert count_tokens(documents(spark, []), model).count() == 0
    assert count_tokens(documents(spark, [(1, None)]), model).collect() == [
        (1, 0, 0, 0.0)
    ]
