"""Operators whose final stages read shuffle output must return the same rows after shuffle loss."""

import pytest

from tests.llm.corpora import documents, generate_rows_with_duplicates
from tests.support import collect_rows_with_shuffle_loss, collect_rows
from tillstar.llm.mixing import assign_cyclic_weights, mix_sources
from tillstar.llm.packing import assign_pieces_to_sequences, tokenize_and_split
from tillstar.llm.substring_dedup import remove_repeated_passages
from tillstar.llm.suffix_dedup import remove_repeated_bytes

OPERATORS = {
    "repeated bytes": lambda docs: remove_repeated_bytes(docs).drop("removed"),
    "repeated passages": lambda docs: remove_repeated_passages(docs).drop("removed"),
    "mixing": lambda docs: mix_sources(docs, assign_cyclic_weights(docs), share=1.5),
    "packing": lambda docs: assign_pieces_to_sequences(
        tokenize_and_split(docs, 64), 64
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_loss(spark, as_if_large, name):
    result = OPERATORS[name](documents(spark, generate_rows_with_duplicates()))
    assert collect_rows_with_shuffle_loss(result) == collect_rows(result)
