"""Distributed counting to find hashed items, such as shingles or lattice cells, that occur more than once in a corpus.

Each shard pre-aggregates its items, and buckets sum the partial counts. A shard gets results back only for duplicated
items: the total count and the leader, which is the smallest id among the rows containing the item. A bucket receives
one record per item and shard, so an item that appears in every row does not cause skew.

Items are keyed by a truncated hash. A collision can only cause a false positive, making an item look duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from genoloom.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_destination,
    unpack_messages,
)


@dataclass(frozen=True)
class DistributedCounter:
    """Counts items across the shards of `route`, using as many buckets as there are shards."""

    route: ShuffleRoute

    def tally(self, hashes: np.ndarray, row_ids: np.ndarray, shard: int) -> pa.Table:
        """Build a shard's partial-count messages for the buckets. `hashes` must be unsigned and sorted by `row_ids`."""
        addresses, first_indices, counts = np.unique(
            self._addresses(hashes), return_index=True, return_counts=True
        )
        # Ordering by first occurrence keeps each leader's records adjacent, so the leader column compresses well.
        order = np.argsort(first_indices)
        addresses = addresses[order]
        counts = counts[order].astype(np.uint32)
        records = pa.table(
            {
                "token": addresses.astype(np.uint32),
                "count": counts,
                "leader": row_ids[first_indices[order]],
            }
        )
        return self.route.send(
            records,
            (addresses >> 32).astype(np.min_scalar_type(self.route.size)),
            shard,
        )

    def answers(self, partial_counts: DataFrame) -> GroupedData:
        """Sum the partial counts in each bucket and return the totals of duplicated items, grouped by shard."""

        def aggregate_bucket(messages: pa.Table) -> pa.Table:
            records, shards = unpack_messages(messages)
            tokens, token_indices = np.unique(
                np.asarray(records["token"]), return_inverse=True
            )
            counts = np.bincount(token_indices, np.asarray(records["count"])).astype(
                np.int64
            )
            shard_leaders = np.asarray(records["leader"])
            leaders = np.full(len(tokens), shard_leaders.max())
            np.minimum.at(leaders, token_indices, shard_leaders)
            is_duplicate = counts[token_indices] > 1
            totals = pa.table({"token": tokens, "count": counts, "leader": leaders})
            return self.route.send(
                totals.take(token_indices[is_duplicate]),
                shards[is_duplicate],
                get_destination(messages),
            )

        return self.route.deliver(
            self.route.deliver(partial_counts).applyInArrow(
                aggregate_bucket, MESSAGE_SCHEMA
            )
        )

    def shared(
        self, hashes: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the duplicated items in a shard's `hashes`, with their counts and leaders."""
        if not len(responses):
            return tuple(np.empty((3, 0), np.int64))
        totals, buckets = unpack_messages(responses)
        duplicate_addresses = pa.array(
            buckets.astype(np.uint64) << 32 | np.asarray(totals["token"])
        )
        match_indices = pc.index_in(self._addresses(hashes), duplicate_addresses)
        totals = totals.take(match_indices.drop_null())
        return (
            np.flatnonzero(np.asarray(match_indices.is_valid())),
            np.asarray(totals["count"]),
            np.asarray(totals["leader"]),
        )

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to a bucket id in the upper 32 bits and a token within that bucket in the lower 32."""
        return hashes % np.uint64(self.route.size << 32)
