import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, generate_rows_with_duplicates
from tillstar.llm.chunking import GEAR, Chunker, fingerprint_documents
from tillstar.llm.texts import Strings


def chunk_bytewise(text: str | None, chunker: Chunker = Chunker()) -> list[bytes]:
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        threshold = 2**16 // chunker.normal
        threshold = threshold // 2 if len(chunk) < chunker.normal else threshold * 2
        if len(chunk) == chunker.longest or (
            len(chunk) >= chunker.shortest and rolling_hash < threshold
        ):
            chunks = [*chunks, bytes(chunk)]
            chunk = bytearray()
            rolling_hash = 0
    return [*chunks, bytes(chunk)] if chunk else chunks


def compute_containments(spark, pairs: list[tuple]) -> list[float]:
    chunker = Chunker()
    pairs_df = spark.createDataFrame(pairs, "part string, whole string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *[chunker.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns]
    )
    containment_df = fingerprints_df.select(
        chunker.containment(F.col("part"), F.col("whole"))
    )
    return [containment for (containment,) in containment_df.collect()]


@pytest.mark.parametrize(
    "sizes", [Chunker(), Chunker(16, 16, 16), Chunker(64, 512, 2000)]
)
def test_chunks_match_bytewise_rolling_hash_reference(sizes):
    texts = [text or "" for _, text in generate_rows_with_duplicates()]
    expected = [chunk for text in texts for chunk in chunk_bytewise(text, sizes)]
    assert list(sizes.chunks(Strings.of(pa.array(texts)))) == expected


def test_chunk_sizes_are_close_to_target_size():
    lengths = [
        len(chunk) for chunk in chunk_bytewise(generate_text(random.Random(0), 20_000))
    ]
    assert 48 < np.mean(lengths) < 80 and np.std(lengths) < 0.6 * np.mean(lengths)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    rng = random.Random(0)
    text = generate_text(rng, 1000)
    other = generate_text(rng, 1000)
    pairs = [
        (text, "x" + text),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    containments = compute_containments(spark, pairs)
    for (part, whole), containment in zip(pairs, containments):
        part_chunks = set(chunk_bytewise(part))
        whole_chunks = set(chunk_bytewise(whole))
        assert containment == sum(map(len, part_chunks & whole_chunks)) / sum(
            map(len, part_chunks)
        )
    assert containments == pytest.approx([1, 1, 0.5, 0], abs=0.05)


def test_containment_of_empty_texts(spark):
    assert compute_containments(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_fingerprint_depends_only_on_text(spark):
    rows = [*generate_rows_with_duplicates(), (None, "one"), (1, "one"), (1, "one")]
    result = fingerprint_documents(documents(spark, rows)).collect()
    fingerprints_by_text = {}
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, result):
        assert (
            fingerprints_by_text.setdefault(text or "", row.fingerprint)
            == row.fingerprint
        )
        assert len(row.fingerprint) == len(set(chunk_bytewise(text)))
    assert fingerprint_documents(documents(spark, [])).count() == 0
