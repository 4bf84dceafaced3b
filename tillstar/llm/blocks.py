"""Partition a corpus into blocks of a few megabytes that exchange records through shuffles.

Substring search emits a record for every few bytes of text, which is too many to shuffle as rows.
Each block pre-aggregates its records to at most one per key and sends them as batched messages to
numbered *buckets*, which reply in the same way.

Documents are hash-partitioned by content and sorted within each block, so positions are stable
across task retries. A plan may process the blocks many times; Spark shuffles their text only once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from tillstar.llm.parcels import MESSAGE_SCHEMA, MessageCodec, addresses_per_relay
from tillstar.llm.texts import Strings, select_id_and_text
from tillstar.session import get_shuffle_partitions

BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class Block:
    """A block's documents, sorted by ID. ``ranks`` holds the IDs with nulls set to max int64."""

    number: int
    ids: pa.ChunkedArray
    ranks: np.ndarray
    texts: Strings

    @classmethod
    def of(cls, block_id: int, rows: pa.Table) -> "Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ranks = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return cls(block_id, rows["doc_id"], ranks, Strings.of(rows["text"]))


class Blocks:
    """A corpus partitioned into ``count`` blocks, with ``count`` buckets, both numbered from 0.

    A step's ``output`` is a schema if its function returns a table, or a :class:`MessageCodec` if
    it returns records. *Messages* are any rows with an ``address`` column.
    """

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        docs_df = select_id_and_text(docs_df)
        total_bytes = (
            docs_df.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 1
        )
        self._tasks = get_shuffle_partitions(docs_df.sparkSession)
        self.count = self._tasks * math.ceil(total_bytes / block_bytes / self._tasks)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._docs = docs_df.withColumn("address", block_id).repartitionById(
            self._tasks, "address"
        )

    def visit(self, func: Callable, output: str | MessageCodec) -> DataFrame:
        """Apply ``func(block)`` to each block."""
        return self._run(
            self._grouped(),
            lambda block_id, rows: func(Block.of(block_id, rows)),
            output,
        )

    def deliver(
        self, messages_df: DataFrame, func: Callable, output: str | MessageCodec
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``func(block, messages)``."""
        cogrouped = self._grouped().cogroup(self._by_address(messages_df))
        return self._run(
            cogrouped,
            lambda block_id, rows, messages: func(Block.of(block_id, rows), messages),
            output,
        )

    def gather(
        self, messages_df: DataFrame, func: Callable, output: str | MessageCodec
    ) -> DataFrame:
        """Group messages by bucket and apply ``func(messages)`` to each group."""
        return self._run(
            self._by_address(messages_df), lambda _, messages: func(messages), output
        )

    def _run(
        self,
        groups: GroupedData | PandasCogroupedOps,
        func: Callable,
        output: str | MessageCodec,
    ) -> DataFrame:
        relay_fanout = addresses_per_relay(self.count)
        emits_messages = isinstance(output, MessageCodec)

        def process_group(key: tuple, *tables: pa.Table) -> pa.Table:
            address = key[0].as_py()
            result = func(address, *tables)
            return (
                output.pack(address, result, relay_fanout) if emits_messages else result
            )

        # Spark uses the function's parameter count to decide whether to pass the grouping key.
        schema = MESSAGE_SCHEMA if emits_messages else output
        if isinstance(groups, GroupedData):
            result_df = groups.applyInArrow(
                lambda key, rows: process_group(key, rows), schema
            )
        else:
            result_df = groups.applyInArrow(
                lambda key, rows, messages: process_group(key, rows, messages), schema
            )
        return output.relay(result_df, relay_fanout) if emits_messages else result_df

    def _grouped(self) -> GroupedData:
        # Re-alias the columns to avoid self-join ambiguity when cogrouping with derived messages.
        return self._docs.toDF(*self._docs.columns).groupBy("address")

    def _by_address(self, messages_df: DataFrame) -> GroupedData:
        return messages_df.repartitionById(self._tasks, "address").groupBy("address")
