"""Blocking by prefix filtering, so that any two similar documents share at least one block.

Shingles are ordered globally, rarest first. Two sets with Jaccard similarity of at least t share a shingle in their
prefixes, the first n - ceil(t * n) + 1 shingles of each. Every shingle has a leader, one of the documents containing
it, and a document joins the block of each leader in its prefix. Near-duplicates have mostly the same leaders, so they
share a few blocks rather than one per shingle. A document with no shared shingle in its prefix joins no block, and
passages that are common in the corpus sort too late to affect blocking.

Shingles are counted by a truncated hash. A collision can only add a document to a block.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from genoloom.llm.dedup.census import DistributedCounter
from genoloom.llm.dedup.shingles import build_shingle_sets
from genoloom.llm.support.arrays import (
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from genoloom.llm.support.frames import count_shards
from genoloom.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_destination,
    shard_rows,
    unpack_messages,
)


def assign_blocks(
    texts: DataFrame, shingle_size: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return the key, `n_shingles`, `blocks`, text and shingle set digest (`content`) of each (key, text) row.

    The text and digest are null for rows without blocks.
    """
    n_shards = count_shards(texts, shard_bytes)
    counter = DistributedCounter(ShuffleRoute.among(n_shards))

    def count_shingles(messages: pa.Table) -> pa.Table:
        return _count_shard_shingles(
            unpack_messages(messages)[0]["text"],
            shingle_size,
            counter,
            get_destination(messages),
        )

    def assign_shard_blocks(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _assign_shard_blocks(
            unpack_messages(messages)[0], responses, shingle_size, threshold, counter
        )

    shards = shard_rows(texts, n_shards)
    responses = counter.answers(shards.applyInArrow(count_shingles, MESSAGE_SCHEMA))
    output_fields = StructType.fromDDL(
        "n_shingles bigint, blocks array<bigint>, text string, content binary"
    )
    return shards.cogroup(responses).applyInArrow(
        assign_shard_blocks, StructType([texts.schema["key"], *output_fields])
    )


def _count_shard_shingles(
    texts: pa.ChunkedArray,
    shingle_size: int,
    counter: DistributedCounter,
    shard_id: int,
) -> pa.Table:
    """Count the shingles in one shard. Each shingle's leader is the text with the smallest hash."""
    text_hashes = hash_strings(texts.fill_null("")).astype(np.uint32)
    hash_order = np.argsort(text_hashes)
    shingles, sizes = build_shingle_sets(texts.take(hash_order), shingle_size)
    return counter.tally(shingles, np.repeat(text_hashes[hash_order], sizes), shard_id)


def _find_prefix_leaders(
    shared_indices: np.ndarray,
    counts: np.ndarray,
    leaders: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> pa.ListArray:
    """Return the distinct leaders of the shared shingles in each set's prefix."""
    row_indices = lengths_to_row_indices(sizes)[shared_indices]
    leaders = leaders[np.lexsort([leaders, counts, row_indices])]
    # Unshared shingles sort first, so the prefix includes all but the last ceil(t * n) - 1 shared ones.
    rank_from_end = np.searchsorted(row_indices, row_indices, "right") - np.arange(
        len(row_indices)
    )
    in_prefix = (
        rank_from_end * threshold.denominator
        >= sizes[row_indices] * threshold.numerator
    )
    packed_pairs = np.unique(row_indices[in_prefix] << 32 | leaders[in_prefix])
    return to_list_array(
        packed_pairs & 0xFFFFFFFF, np.bincount(packed_pairs >> 32, minlength=len(sizes))
    )


def _assign_shard_blocks(
    rows: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    threshold: Fraction,
    counter: DistributedCounter,
) -> pa.Table:
    shingles, sizes = build_shingle_sets(rows["text"], shingle_size)
    blocks = _find_prefix_leaders(
        *counter.shared(shingles, responses), sizes, threshold
    )
    has_blocks = pc.greater(blocks.value_lengths(), 0)
    digests = pa.array(
        map(
            xxhash.xxh3_128_digest, np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        ),
        pa.binary(),
    )
    text, content = (
        pc.if_else(has_blocks, values, None) for values in (rows["text"], digests)
    )
    columns = {
        "key": rows["key"],
        "n_shingles": sizes,
        "blocks": blocks,
        "text": text,
        "content": content,
    }
    return pa.table(columns).combine_chunks()
