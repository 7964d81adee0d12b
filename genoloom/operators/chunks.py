"""Partition a matrix of any width into tiles, each one chunk of selected columns by one block of rows.

Per-chunk parameters, such as fill values or loadings, are stored as a table row and shuffled to that chunk's tiles.
All chunks are processed by the same few Spark jobs, and no process holds more than one chunk at a time. Each tile is
streamed through its task in row batches, so worker memory depends only on the chunk width.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions import vectors
from genoloom.operators.reshaping import select_cells_by_chromosome
from genoloom.plans.shaping import (
    limit_arrow_batch_size,
    get_shuffle_partitions,
    union_for_arrow,
)
from genoloom.plans.staging import broadcast_bounded

ROWS_PER_BLOCK = 12_000
# Inputs smaller than a full block still benefit from a few parallel tasks.
_FEW_BLOCKS, _SMALL_BLOCK = 4, 800
# Number of bits in a Spark bitmap.
_BITMAP_BITS = 2**15
# Number of tile cells a worker holds in memory at once.
CELLS_PER_BATCH = 2**22

Batches = Iterator[pa.RecordBatch]
# A tile's row keys and imputed cells, one batch of rows at a time.
DenseBatches = Iterator[tuple[pa.Array, np.ndarray]]


def count_blocks(n_rows: int) -> int:
    """Return the number of blocks to partition `n_rows` rows into."""
    return max(
        -(-n_rows // ROWS_PER_BLOCK), min(_FEW_BLOCKS, n_rows // _SMALL_BLOCK + 1)
    )


def _decode_column_bitmaps(bitmaps: dict[int, np.ndarray]) -> np.ndarray:
    col_nos = (
        start + np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        for start, bits in bitmaps.items()
    )
    return np.concatenate([np.empty(0, np.int64), *col_nos])


@dataclass(frozen=True)
class ColumnMask:
    """A selection of `count` matrix columns, with the index of each chromosome's first column in that selection.

    The mask is broadcast as one bit per column, an eighth of the size of one sample's dosages. No ids are collected.
    """

    bitmaps: Broadcast[dict[int, dict[int, np.ndarray]]]
    firsts: dict[int, int]
    count: int

    @classmethod
    def of(cls, columns: DataFrame) -> ColumnMask:
        """Build a mask from the distinct (chrom, col_no) pairs in `columns`."""
        bit_position = F.col("col_no") % _BITMAP_BITS
        bitmap_rows = (
            columns.groupBy("chrom", F.col("col_no") - bit_position)
            .agg(F.bitmap_construct_agg(bit_position))
            .collect()
        )
        bitmaps = defaultdict(dict)
        chrom_offsets = {}
        count = 0
        for chrom, start, bits in sorted(bitmap_rows):
            bitmaps[chrom][start] = np.frombuffer(bits, np.uint8)
            chrom_offsets.setdefault(chrom, count)
            count += int.from_bytes(bits).bit_count()
        return cls(
            broadcast_bounded(columns.sparkSession, dict(bitmaps), "column flags"),
            chrom_offsets,
            count,
        )

    def place(self) -> Column:
        """Return the 0-based index of each row's (chrom, col_no) among the selected columns."""

        def lookup_indices(chroms: pa.Array, col_nos: pa.Array) -> pa.Array:
            chroms = np.asarray(chroms)
            indices = np.asarray(col_nos).astype(np.int64)
            for chrom in np.unique(chroms):
                in_chrom = chroms == chrom
                indices[in_chrom] = self.firsts[chrom] + _decode_column_bitmaps(
                    self.bitmaps.value[chrom]
                ).searchsorted(indices[in_chrom])
            return pa.array(indices)

        return F.arrow_udf(lookup_indices, "bigint")("chrom", "col_no")

    def cut(self, rows: DataFrame, chunk_size: int) -> DataFrame:
        """Split matrix rows into `TiledMatrix` pieces without a shuffle, preserving all columns but chrom and dosages."""

        def split_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = select_cells_by_chromosome(
                    batch,
                    lambda chrom: _decode_column_bitmaps(
                        self.bitmaps.value.get(chrom, {})
                    ),
                )
                for chrom, chrom_batch, cells in blocks:
                    offset = self.firsts.get(chrom)
                    passthrough = chrom_batch.drop_columns(["chrom", "dosages"])
                    while cells.shape[1]:
                        chunk, start = divmod(offset, chunk_size)
                        piece, cells = np.hsplit(cells, [chunk_size - start])
                        position_columns = np.full(
                            len(chrom_batch), chunk, np.int32
                        ), np.full(len(chrom_batch), start, np.int32)
                        names = [*passthrough.column_names, "chunk", "start", "dosages"]
                        yield pa.record_batch(
                            [
                                *passthrough.columns,
                                *position_columns,
                                vectors.from_matrix(piece),
                            ],
                            names,
                        )
                        offset += piece.shape[1]

        schema = f"{rows.drop('chrom', 'dosages').schema.toDDL()}, chunk int, start int, dosages binary"
        return rows.mapInArrow(split_rows, schema)


def _batch_complete_rows(
    batches: Batches, key: str, max_rows: int
) -> Iterator[pa.Table]:
    """Rebatch pieces sorted by `key` into tables that each hold all the pieces of up to `max_rows` matrix rows."""
    pending = []
    for batch in filter(len, batches):
        pieces = pa.Table.from_batches([*pending, batch])
        run_ends = pc.run_end_encode(pieces[key].combine_chunks()).run_ends.to_pylist()
        # The last matrix row may continue in the next batch.
        bounds = [0, *run_ends[max_rows - 1 : -1 : max_rows]]
        yield from (pieces[start:end] for start, end in pairwise(bounds))
        pending = pieces[bounds[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _assemble(
    pieces: pa.Table, key: str, fills: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the row keys and imputed cells. Pieces are copied in small slices, so the output is the only large array."""
    keys = pieces[key].combine_chunks().dictionary_encode()
    offset = 0
    cells = np.tile(fills.astype(np.int8), (len(keys.dictionary), 1))
    row_indices = np.asarray(keys.indices)
    for batch_slice in (
        batch_slice
        for batch in pieces.to_batches()
        for batch_slice in vectors.split_into_slices(batch)
    ):
        starts = np.asarray(batch_slice["start"])
        for start in np.unique(starts):
            piece_indices = np.flatnonzero(starts == start)
            block = vectors.to_matrix(batch_slice["dosages"].take(piece_indices))
            columns = slice(start, start + block.shape[1])
            cells[row_indices[offset + piece_indices], columns] = (
                vectors.fill_missing_cells(block, fills[columns])
            )
        offset += len(batch_slice)
    return keys.dictionary, cells


@dataclass(frozen=True)
class TiledMatrix:
    """A matrix stored as `pieces`: a row `key`, a 0-based `chunk`, and packed `dosages` from offset `start` in that chunk.

    Cells not covered by any piece are missing. A row appears in a chunk's tiles only if it has a piece in that
    chunk, even an empty one.
    """

    pieces: DataFrame
    key: str
    n_chunks: int
    n_blocks: int

    def apply(
        self,
        chunks: DataFrame,
        func: Callable[[DenseBatches, pa.RecordBatch], Batches],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each tile's `DenseBatches` and matching row of `chunks`, appending `chunk` to the results.

        `chunks` has one row per `chunk`, with `fills` holding the imputation value for each of its columns.
        """
        key = "_key"

        def process_tile(batches: Batches) -> Batches:
            first_batch = next(batches, None)
            if first_batch is None or first_batch["start"][0].is_valid:
                return
            chunk_params = first_batch[:1]
            fills = np.asarray(first_batch["fills"][0].values)
            pieces = (
                batch.select([key, "start", "dosages"])
                for batch in chain([first_batch[1:]], batches)
            )
            tables = _batch_complete_rows(
                pieces, key, max(1, CELLS_PER_BATCH // len(fills))
            )
            for result in func(
                (_assemble(table, key, fills) for table in tables), chunk_params
            ):
                yield result.append_column(
                    "chunk", pa.repeat(chunk_params["chunk"][0], len(result))
                )

        limit_arrow_batch_size(chunks.sparkSession)
        first_tile_id = F.col("chunk") * self.n_blocks
        tile_id = (
            first_tile_id + F.pmod(F.hash(self.key), F.lit(self.n_blocks))
        ).alias("tile")
        pieces = self.pieces.select(
            F.col(self.key).alias(key), "chunk", "start", "dosages", tile_id
        )
        replicated_chunks = chunks.withColumn(
            "tile",
            F.explode(F.sequence(first_tile_id, first_tile_id + self.n_blocks - 1)),
        )
        tiles = union_for_arrow(pieces, replicated_chunks).repartitionById(
            max(1, self.n_chunks) * self.n_blocks, "tile"
        )
        # The chunk's parameter row has a null key and start, so it sorts first.
        return tiles.sortWithinPartitions(key, "start").mapInArrow(
            process_tile, f"{schema}, chunk int"
        )

    def project(self, chunks: DataFrame) -> DataFrame:
        """Compute each row's `scores` per `chunk` from the chunk's per-column arrays of fills, means, stds and loadings."""
        key = self.key

        def project_tile(
            dense_batches: DenseBatches, chunk_params: pa.RecordBatch
        ) -> Batches:
            weights, offset = build_affine_transform(
                *(
                    chunk_params[name][0].values
                    for name in ("means", "stds", "loadings")
                )
            )
            for keys, cells in dense_batches:
                scores = np.vstack(
                    [
                        cells[rows] @ weights - offset
                        for rows in vectors.iter_row_blocks(*cells.shape)
                    ]
                )
                yield pa.record_batch(
                    {key: keys, "scores": vectors.matrix_to_lists(scores)}
                )

        schema = f"{self.pieces.select(key).schema.toDDL()}, scores array<double>"
        return self.apply(
            chunks.select("chunk", "fills", "means", "stds", "loadings"),
            project_tile,
            schema,
        )


def build_affine_transform(
    means: pa.Array, stds: pa.Array, loadings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return (weights, offset) such that `dosages @ weights - offset` standardizes and projects a chunk in one step."""
    weights = (
        vectors.lists_to_matrix(loadings, len(loadings[0])) / np.asarray(stds)[:, None]
    )
    return weights, np.asarray(means) @ weights


def concat_chunk_scores(scores: DataFrame, key: str) -> DataFrame:
    """Concatenate the output of `TiledMatrix.project` into one `features` array per row, in chunk order."""
    sorted_scores = F.sort_array(F.collect_list(F.struct("chunk", "scores")))
    # Repartition explicitly: rows are small but expensive to process, so size-based coalescing would leave too few tasks.
    repartitioned_df = scores.repartition(
        get_shuffle_partitions(scores.sparkSession), key
    )
    return repartitioned_df.groupBy(key).agg(
        F.flatten(sorted_scores["scores"]).alias("features")
    )
