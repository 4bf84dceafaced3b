"""Batch large numbers of small records into a few rows for shuffling.

All records from one sender to one destination address are shuffled as a single *message*: a row
holding a compressed Arrow batch. With very many addresses, each message would hold only about one
record. Messages are then routed in two hops, via a relay that serves a range of addresses and
regroups the records of many senders by destination.
"""

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import find_runs
from tillstar.llm.texts import Strings

MESSAGE_SCHEMA = "address int, sender int, size bigint, parcel binary"
MOST_DIRECT_ADDRESSES = 4096

# One array for ``address`` and one per field. Numbers are truncated to the width of the field type.
Records = Mapping[str, np.ndarray | Strings]


def addresses_per_relay(num_addresses: int) -> int:
    """Return how many addresses one relay serves; 1 means messages are sent directly."""
    return (
        1
        if num_addresses <= MOST_DIRECT_ADDRESSES
        else math.isqrt(num_addresses - 1) + 1
    )


class MessageCodec:
    """Encodes and decodes shuffle messages for records with the given field types."""

    def __init__(self, **fields: pa.DataType):
        self._schema = pa.schema(
            {"address": pa.int32(), "sender": pa.int32(), **fields}
        )

    def pack(self, sender: int, records: Records, fanout: int) -> pa.Table:
        """Serialize records into one ``MESSAGE_SCHEMA`` row per range of ``fanout`` addresses."""
        records = {**records, "sender": np.full(len(records["address"]), sender)}
        columns = [_to_arrow(records[field.name], field.type) for field in self._schema]
        return _serialize_messages(
            sender, pa.record_batch(columns, self._schema), fanout
        )

    def relay(self, messages: DataFrame, fanout: int) -> DataFrame:
        """Regroup messages that each cover ``fanout`` addresses into single-address messages."""
        if fanout == 1:
            return messages

        def repack(key: tuple, received: pa.Table) -> pa.Table:
            return _serialize_messages(
                key[1].as_py(), pa.concat_batches(self._open(received)), 1
            )

        relay_groups = messages.groupBy(
            "address", (F.col("sender") % fanout).alias("shift")
        )
        return relay_groups.applyInArrow(repack, MESSAGE_SCHEMA)

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Deserialize messages into one array per record field, including ``sender``."""
        records = pa.Table.from_batches(self._open(messages), self._schema)
        return SimpleNamespace(
            **dict(zip(self._schema.names, map(_from_arrow, records.columns)))
        )

    def _open(self, messages: pa.Table) -> list[pa.RecordBatch]:
        return [
            pa.ipc.read_record_batch(
                pa.decompress(payload.as_buffer(), size, "zstd"), self._schema
            )
            for payload, size in zip(messages["parcel"], messages["size"].to_pylist())
        ]


def _serialize_messages(sender: int, records: pa.RecordBatch, fanout: int) -> pa.Table:
    addresses = records["address"].to_numpy() // fanout
    order = np.argsort(addresses, kind="stable")
    starts, counts = find_runs(addresses[order])
    sizes = np.empty(len(starts), np.int64)
    payloads = []
    for i, (start, count) in enumerate(zip(starts, counts)):
        serialized = records.take(order[start : start + count]).serialize()
        sizes[i] = serialized.size
        payloads.append(pa.compress(serialized, "zstd", asbytes=True))
    return pa.table(
        {
            "address": addresses[order[starts]],
            "sender": np.full(len(starts), sender, np.int32),
            "size": sizes,
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _to_arrow(values: np.ndarray | Strings, data_type: pa.DataType) -> pa.Array:
    array = values.to_arrow() if isinstance(values, Strings) else pa.array(values)
    return array.cast(data_type, safe=False)


def _from_arrow(values: pa.ChunkedArray) -> np.ndarray | Strings:
    return Strings.of(values) if values.type == pa.binary() else values.to_numpy()
