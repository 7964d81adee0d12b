"""Blocking for vector deduplication, based on the lattice cells that each vector hashes to or probes.

Vectors that hash to or probe a cell join the block of its leader, one of the vectors that hash to it. Similar vectors
share many cells, but mostly with the same leader, so each embedding is shuffled only a few times. A vector has over a
hundred cells, most of them unshared, so cells are computed twice rather than stored. Vectors without a block skip the
later stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoloom.llm.dedup.census import DistributedCounter
from genoloom.llm.dedup.e8 import LatticeHasher, normalize_rows
from genoloom.llm.support.arrays import flatten_lists, to_list_array, lengths_to_offsets
from genoloom.llm.support.frames import count_shards
from genoloom.llm.support.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRoute,
    get_destination,
    shard_rows,
    unpack_messages,
)

_HASH_BATCH_SIZE = 1024
_CELL_BYTES_PER_VECTOR = 1024
# Sentinel ID for probes. It sorts after all real IDs, so it is the leader only of cells that no vector hashes to.
_NO_VECTOR_ID = np.iinfo(np.int64).max


def assign_blocks(
    vectors: DataFrame, hasher_factory: Callable[[int], LatticeHasher], shard_bytes: int
) -> DataFrame:
    """Return the key, embedding and `blocks` of each (key, embedding) row.

    The embedding is set to null for rows without blocks, and null embeddings get no blocks.
    `hasher_factory` returns the hasher for a given vector dimension.
    """
    n_shards = count_shards(
        vectors,
        shard_bytes,
        8 * F.zeroifnull(F.array_size("embedding")) + _CELL_BYTES_PER_VECTOR,
    )
    counter = DistributedCounter(ShuffleRoute.among(n_shards))

    def count_cells(messages: pa.Table) -> pa.Table:
        cells, _, vector_ids = _compute_cell_probes(
            unpack_messages(messages)[0], hasher_factory
        )
        id_order = np.argsort(vector_ids, kind="stable")
        return counter.tally(
            cells[id_order], vector_ids[id_order], get_destination(messages)
        )

    def assign_shard_blocks(messages: pa.Table, responses: pa.Table) -> pa.Table:
        rows = unpack_messages(messages)[0]
        cells, row_indices, _ = _compute_cell_probes(rows, hasher_factory)
        shared_indices, _, leaders = counter.shared(cells, responses)
        memberships = np.unique(
            np.column_stack([row_indices[shared_indices], leaders])[
                leaders != _NO_VECTOR_ID
            ],
            axis=0,
        )
        n_blocks = np.bincount(memberships[:, 0], minlength=len(rows))
        embedding = rows["embedding"].take(
            pa.array(np.arange(len(rows)), mask=n_blocks == 0)
        )
        blocks = to_list_array(memberships[:, 1], n_blocks)
        return pa.table(
            {"key": rows["key"], "embedding": embedding, "blocks": blocks}
        ).combine_chunks()

    shards = shard_rows(
        vectors,
        n_shards,
        row_bytes=lambda rows: 8 * flatten_lists(rows["embedding"])[1],
    )
    schema = StructType([*vectors.schema, *StructType.fromDDL("blocks array<bigint>")])
    return shards.cogroup(
        counter.answers(shards.applyInArrow(count_cells, MESSAGE_SCHEMA))
    ).applyInArrow(assign_shard_blocks, schema)


def batch_by_dimension(
    vectors: pa.Array | pa.ChunkedArray, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, unit vectors) in batches of up to `max_rows` rows of equal dimension, skipping nulls."""
    values, lengths = flatten_lists(vectors)
    offsets = lengths_to_offsets(lengths)
    for dim in np.unique(lengths[lengths > 0]):
        dim_indices = np.flatnonzero(lengths == dim)
        for row_indices in np.split(
            dim_indices, range(max_rows, len(dim_indices), max_rows)
        ):
            yield row_indices, normalize_rows(
                values[offsets[row_indices, None] + np.arange(dim)].astype(np.float64)
            )


def _compute_cell_probes(
    rows: pa.Table, hasher_factory: Callable[[int], LatticeHasher]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell, row index and candidate leader ID for every cell that a shard's vectors hash to or probe."""
    vector_ids = np.asarray(pc.struct_field(rows["key"], "variant")) >> 1
    hasher_factory = cache(hasher_factory)
    probes = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for row_indices, unit_vectors in batch_by_dimension(
        rows["embedding"], _HASH_BATCH_SIZE
    ):
        cells = hasher_factory(unit_vectors.shape[1]).cells(unit_vectors)
        candidate_ids = np.full(cells.shape, _NO_VECTOR_ID)
        candidate_ids[:, :, 0] = vector_ids[row_indices, None]
        probes.append(
            (
                cells.ravel().view(np.uint64),
                np.repeat(row_indices, cells[0].size),
                candidate_ids.ravel(),
            )
        )
    return tuple(map(np.concatenate, zip(*probes)))
