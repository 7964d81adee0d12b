"""Tests that DataFrame-based chunking, fitting and projection match dense linear algebra."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from genoloom.functions.vectors import MISSING, from_matrix
from genoloom.operators import chunks
from genoloom.operators.projection import VariantList
from genoloom.plans.joins import BROADCAST_SETTING
from tests.support import make_dataframe, collect_sorted_rows, settings


def test_selected_columns_are_indexed_across_bitmaps_and_chromosomes(spark):
    columns = [(1, 7), (1, 32_767), (1, 32_768), (1, 5_000_000), (10, 0), (10, 9)]
    columns_df = make_dataframe(spark, "chrom int, col_no int", columns[::-1])
    mask = chunks.ColumnMask.of(columns_df)
    assert mask.count == 6
    assert collect_sorted_rows(columns_df.withColumn("place", mask.place())) == [
        (*column, index) for index, column in enumerate(columns)
    ]


@pytest.mark.parametrize("limit", [2**27, 0])
def test_loadings_above_broadcast_threshold_are_joined_by_chunk_instead_of_collected(
    spark, limit
):
    variants = [
        (5, "a", 7, 1.0, 2.0, [1.0, 2.0]),
        (6, "b", 3, 0.5, 1.0, [4.0]),
        (9, "c", 7, 1.0, 1.0, [10.0, 0.0]),
    ]
    with settings(spark, {BROADCAST_SETTING: limit}):
        variant_list = VariantList.load(
            make_dataframe(spark, "model_variants", variants)
        )
    assert ("loadings" in variant_list.table.column_names) == bool(limit)
    rows = [(1, bytes([2, 0])), (2, np.int8([MISSING, -1]).tobytes()), (3, None)]
    feature_names = ["PC2_Chr7", "PC9_Chr9", "PC1_Chr3", "PC1_Chr7"]
    column_indices = np.array([1, 0, -1])
    projected = variant_list.project(
        make_dataframe(spark, "key int, cells binary", rows),
        "key",
        "cells",
        feature_names,
        column_indices,
    )
    assert collect_sorted_rows(projected, "key", "features") == [
        (1, [-1, 0, 6, -10.5]),
        (2, [-2, 0, -2, -11]),
        (3, None),
    ]


def test_tile_is_assembled_and_imputed_without_extra_copy():
    dosages = np.random.default_rng(0).choice(np.int8([0, 1, MISSING]), (6000, 4000))
    halves = [
        pa.table(
            {
                "key": np.arange(6000),
                "start": np.full(6000, start),
                "dosages": from_matrix(half),
            }
        )
        for start, half in zip((0, 2000), np.hsplit(dosages, 2))
    ]
    tracemalloc.start()
    keys, tile = chunks._assemble(pa.concat_tables(halves), "key", np.full(4001, 2))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.3 * dosages.nbytes and keys.to_pylist() == list(range(6000))
    assert (tile[:, :-1] == np.where(dosages == MISSING, 2, dosages)).all() and (
        tile[:, -1] == 2
    ).all()


def make_memory_guarded_tiles(spark, monkeypatch, n_chunks):
    """Build 9000 x 1000 tiles with row n set to n % 3; assembling over 5M cells at once raises MemoryError."""
    assemble = chunks._assemble

    def assemble_with_size_limit(segments, key, fill_values):
        keys, matrix = assemble(segments, key, fill_values)
        if matrix.size > 5_000_000:
            raise MemoryError("Too many cells at once.")
        return keys, matrix

    monkeypatch.setattr(chunks, "_assemble", assemble_with_size_limit)
    chunk_ids_df = spark.range(n_chunks).selectExpr("CAST(id AS int) AS chunk")
    segments_df = spark.range(9000).selectExpr(
        "id",
        "explode(array(0, 250, 500, 750)) AS start",
        "unhex(repeat(concat('0', id % 3), 250)) AS dosages",
    )
    tiles = chunks.TiledMatrix(segments_df.crossJoin(chunk_ids_df), "id", n_chunks, 1)
    return tiles, chunk_ids_df.withColumn("fills", F.array_repeat(F.lit(0), 1000))


def test_tile_is_projected_in_row_batches(spark, monkeypatch):
    tiles, chunks_df = make_memory_guarded_tiles(spark, monkeypatch, 1)
    model_params = {
        "means": F.lit(1.0),
        "stds": F.lit(2.0),
        "loadings": F.array(F.lit(1.0)),
    }
    fitted_df = chunks_df.withColumns(
        {name: F.array_repeat(value, 1000) for name, value in model_params.items()}
    )
    scores = sorted((row.id, row.scores) for row in tiles.project(fitted_df).collect())
    assert scores == [(n, [500.0 * (n % 3 - 1)]) for n in range(9000)]


@contextmanager
def holding_less_than(n_bytes):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < n_bytes
    finally:
        tracemalloc.stop()
