"""Shuffle many small records as a few compressed messages, one per sender and destination.

Words and shingles are much smaller than the per-row overhead of a shuffle. An operator that needs corpus-wide
information about them partitions the documents into shards, sends each shard's distinct items to buckets, and has
the buckets respond. Each item then costs one record per shard, regardless of how often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from genoloom.llm.support.arrays import iter_bounded_slices, byte_lengths

MESSAGE_SCHEMA = "destination int, sender int, parcel binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"destination": pa.int32(), "sender": pa.int32(), "parcel": pa.binary()}
)
# Above this many senders, the per-message overhead of direct routing costs more than shuffling the records twice.
MAX_DIRECT = 2048


def pack_messages(
    records: pa.Table, destinations: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialize records into one compressed message per destination, preserving record order."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    records = records.combine_chunks()
    order = np.argsort(destinations, kind="stable")
    unique_destinations, starts = np.unique(destinations[order], return_index=True)
    payloads = []
    for row_indices in np.split(order, starts)[1:]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.take(row_indices))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        [unique_destinations.astype(np.int32), [sender] * len(payloads), payloads],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def unpack_messages(messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deserialize one or more messages, returning the records ordered by sender and each record's sender."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    messages = messages.sort_by("sender")
    tables = [
        pa.ipc.open_stream(payload.as_py(), options=options).read_all()
        for payload in messages["parcel"]
    ]
    records = pa.concat_tables(tables)
    if "relayed_from" in records.column_names:
        return records.drop_columns("relayed_from"), np.asarray(records["relayed_from"])
    return records, np.repeat(
        np.asarray(messages["sender"]), [len(table) for table in tables]
    )


def get_destination(messages: pa.Table) -> int:
    """Return the destination shared by a group of delivered messages."""
    return messages["destination"][0].as_py()


def deliver(messages: DataFrame, n_destinations: int) -> GroupedData:
    """Group messages by destination. Their byte size understates the work, so each destination gets its own task."""
    return messages.repartitionById(n_destinations, "destination").groupBy(
        "destination"
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """A routing strategy from `size` senders to `size` destinations. Every route delivers the same records.

    Direct routing needs `size` squared messages, which at scale hold only one record each. With `width` above 1, a
    sender instead packs one message per `width` consecutive destinations. A relay collects these from a range of
    senders, about one sender's volume of records in total, and repacks them by destination.
    """

    size: int
    width: int

    @classmethod
    def among(cls, size: int) -> ShuffleRoute:
        """Choose direct routing when it is cheaper, otherwise the width that minimizes the message count."""
        return cls(size, 1 if size <= MAX_DIRECT else math.isqrt(size))

    def send(
        self, records: pa.Table, destinations: np.ndarray, sender: int
    ) -> pa.Table:
        """Pack one sender's records into messages."""
        if self.width == 1:
            return pack_messages(records, destinations, sender)
        group_ids, group_offsets = np.divmod(destinations.astype(np.int32), self.width)
        routed_records = records.append_column(
            "door", pa.array(group_offsets.astype(np.min_scalar_type(self.width)))
        )
        return pack_messages(
            routed_records,
            group_ids * self.width + sender * self.width // self.size,
            sender,
        )

    def relay(self, messages: pa.Table) -> pa.Table:
        """Repack a relay's incoming messages by final destination. Relay ids follow the order of their senders."""
        (records, senders), relay_id = unpack_messages(messages), get_destination(
            messages
        )
        destinations = (
            np.asarray(records["door"]).astype(np.int32)
            + relay_id // self.width * self.width
        )
        return pack_messages(
            records.drop_columns("door").append_column(
                "relayed_from", pa.array(senders)
            ),
            destinations,
            relay_id,
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Group all senders' messages by final destination, routing them through relays if needed."""

        def relay(incoming: pa.Table) -> pa.Table:
            return self.relay(incoming)

        if self.width > 1:
            messages = deliver(messages, self.size + self.width).applyInArrow(
                relay, MESSAGE_SCHEMA
            )
        return deliver(messages, self.size)


def shard_rows(
    df: DataFrame,
    n_shards: int,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
    row_bytes: Callable[[pa.Table], np.ndarray] = lambda table: byte_lengths(
        table["text"]
    ),
) -> GroupedData:
    """Apply `preprocess` and partition rows into `n_shards` groups of messages. Row size defaults to that of `text`.

    Rows are assigned by a hash of their values, so a retried task sends the same rows to the same shards.
    Exact duplicates within a task are distributed round-robin over consecutive shards to avoid skew.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_hashes = np.empty(0, np.int64)
        for batch in batches:
            batch = batch.sort_by("draw")
            hashes = np.asarray(batch["draw"])
            duplicate_ranks = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
            duplicate_ranks += np.searchsorted(
                seen_hashes, hashes, "right"
            ) - np.searchsorted(seen_hashes, hashes)
            seen_hashes = np.sort(np.concatenate([seen_hashes, hashes]), kind="stable")
            shards = (hashes + duplicate_ranks) % n_shards
            table = pa.table(batch).drop_columns("draw")
            for span in iter_bounded_slices(row_bytes(table), 32 * 2**20):
                yield from pack_messages(
                    preprocess(table[span]), shards[span]
                ).to_batches()

    row_hash = F.xxhash64(*(F.col(name).cast("string") for name in df.columns))
    return deliver(
        df.withColumn("draw", row_hash).mapInArrow(pack_batches, MESSAGE_SCHEMA),
        n_shards,
    )
