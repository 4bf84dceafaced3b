import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tests.llm.test_simhash import fingerprint
from tests.support import assert_matches_sql, sample_dir
from tillstar.llm import queries
from tillstar.llm.encoding import resolve_tokenizer_path
from tillstar.llm.packing import TOKENIZER
from tillstar.statements import load_statement


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return dict(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", [queries.repeated_bytes, queries.repeated_passages])
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), load_statement(query.__name__), data_dir)


def test_piece_checksums_match_token_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    for row in queries.packed_pieces(spark, data_dir).collect():
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.start :][: row.length], "<u4")
        )


def test_fingerprints_are_formatted_as_unsigned_hex(spark, data_dir, texts):
    fingerprints_df = queries.near_duplicate_documents(spark, data_dir).select(
        "doc_id", "fingerprint"
    )
    assert dict(fingerprints_df.collect()) == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }
