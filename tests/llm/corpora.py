"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "address component_id draw fingerprint identity ids key kept length node piece place quality "
    "removed row score size spans start taken target wanted weight _group _range _salt"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``doc_id, text`` rows, with a default source and columns to ignore."""
    rows = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string"
    ).coalesce(2)
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    """Generate text by sampling uniformly from a vocabulary of syllable-based words."""
    syllables = "ka lo mi ne su ta ré vo bü shi den par".split()

    def build_word(word_id: int) -> str:
        prefix_id, syllable_index = divmod(word_id, len(syllables))
        return (build_word(prefix_id) if prefix_id else "") + syllables[syllable_index]

    return " ".join(build_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_rows_with_duplicates(seed: int = 0) -> list[tuple]:
    """Return rows with exact and near duplicates, shared passages, periodic text and edge cases."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randrange(1, 150)) for _ in range(40)]
    passage = generate_text(rng, 60)
    texts = [
        *originals,
        *rng.choices(originals, k=15),
        *(apply_random_edits(rng, rng.choice(originals[:5]), 2) for _ in range(25)),
        *(
            f"{generate_text(rng, 9)}\n{passage}\t {generate_text(rng, rng.randrange(9))}"
            for _ in range(30)
        ),
        *(generate_text(rng, 200, vocabulary=2) for _ in range(5)),
        f"{passage} {passage}",
        *(" ".join(["la"] * count) for count in (19, 20, 21, 300)),
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        "世界 " * 40,
        "世界 " * 45,
        "\x00" * 70,
        "\x00" * 60,
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "One  two",
        "a b\x1cc\x0bd\x0ce\rf",
        generate_text(rng, 40_000),
    ]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-500, 10**12, 10**9), len(texts)), texts))


def brute_force_component_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest id in each node's connected component, from a symmetric adjacency matrix."""
    labels = [None] * len(ids)
    for root in np.argsort(ids):
        stack = [root] if labels[root] is None else []
        while stack:
            node = stack.pop()
            if labels[node] is None:
                labels[node] = ids[root]
                stack += np.flatnonzero(adjacency[node]).tolist()
    return labels


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors: np.ndarray, cosine) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
