"""Genotype counts per variant, from which all per-variant statistics are derived.

Dosages are 0, 1 or 2, so the three counts n_0, n_1 and n_2 determine a variant's mode, mean, variance,
chi-square score and ANOVA. They are integers, so sums are exact in any order. Cells are counted batch by batch
on the map side and are never exploded into rows. Any other dosage raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions import vectors
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import limit_arrow_batch_size, get_shuffle_partitions

VARIANT_KEYS = ["chrom", "col_no"]
COUNT_COLUMNS = ["n_0", "n_1", "n_2"]
MAX_OPEN_COUNTERS = 30_000_000
TILE_WIDTH = 128
_TILE_BYTES = TILE_WIDTH * 3 * 4
_TILES_PER_BATCH = 4096
_COUNT_FIELDS = "n_0 bigint, n_1 bigint, n_2 bigint"


def _group_batch(
    batch: pa.RecordBatch, keys: list[str]
) -> tuple[pa.RecordBatch, list[tuple], np.ndarray]:
    """Return the batch sorted by `keys`, the distinct keys in that order, and the row offsets of the group boundaries."""
    sort_keys = [(key, "ascending") for key in keys]
    groups = (
        pa.table(batch)
        .group_by(keys, use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by(sort_keys)
    )
    distinct_keys = list(zip(*(groups[key].to_pylist() for key in keys)))
    return (
        batch.sort_by(sort_keys),
        distinct_keys,
        np.append(0, groups["count_all"].to_numpy().cumsum()),
    )


def _count_batch(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct value of `keys` with its counts, of shape (3, n_columns). The first key must be chrom."""
    batch, groups, bounds = _group_batch(
        batch.select(keys).append_column("dosages", vectors.pack(batch["dosages"])),
        keys,
    )
    _, first_groups, groups_per_chrom = np.unique(
        [group[0] for group in groups], return_index=True, return_counts=True
    )
    for start, end in zip(first_groups, first_groups + groups_per_chrom):
        cells = vectors.to_matrix(batch["dosages"][bounds[start] : bounds[end]])
        invalid = (cells.view(np.uint8) > 2) & (cells != vectors.MISSING)
        if invalid.any():
            raise ValueError(
                f"Dosages must be 0, 1 or 2, never negative; found {cells[invalid][0]}."
            )
        one_hot = cells == np.arange(3, dtype=np.int8)[:, None, None]
        row_offsets = bounds - bounds[start]
        for group in range(start, end):
            yield groups[group], one_hot[
                :, row_offsets[group] : row_offsets[group + 1]
            ].sum(axis=1, dtype=np.uint32)


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Sum a partition's counts by key and width, flushing partial totals once they exceed `MAX_OPEN_COUNTERS`."""
    totals, n_counters = {}, 0
    for batch in batches:
        for key, counts in _count_batch(batch, keys):
            if n_counters > MAX_OPEN_COUNTERS:
                yield from totals.items()
                totals, n_counters = {}, 0
            group_key = (*key, counts.shape[1])
            if group_key in totals:
                totals[group_key] += counts
            else:
                totals[group_key] = counts
                n_counters += counts.size
    yield from totals.items()


def _build_variant_batch(
    chrom: int, first_column: int, counts: np.ndarray, **extra_columns: pa.Array
) -> pa.RecordBatch:
    """Convert counts of shape (3, n_columns) to one row per variant with at least one called genotype."""
    col_no = np.arange(first_column, first_column + counts.shape[1], dtype=np.int32)
    count_columns = dict(zip(COUNT_COLUMNS, counts.astype(np.int64)))
    batch = pa.record_batch(
        {
            "chrom": np.full_like(col_no, chrom),
            "col_no": col_no,
            **count_columns,
            **extra_columns,
        }
    )
    return batch.filter(counts.any(axis=0))


def count_genotypes(rows: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Count genotypes for each variant with a call, over `samples` if given or else all rows. Supports streaming input."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chrom, _), counts in _aggregate_partition(batches, ["chrom"]):
            yield _build_variant_batch(chrom, 0, counts)

    limit_arrow_batch_size(rows.sparkSession)
    if samples is not None:
        rows = lookup_join(rows, samples.select("sample_id"), ["sample_id"])
    partial_counts = rows.select("chrom", "dosages").mapInArrow(
        count_partition, f"chrom int, col_no int, {_COUNT_FIELDS}"
    )
    return partial_counts.groupBy(VARIANT_KEYS).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles = (
        (
            chrom,
            start,
            pop,
            counts[:, start : start + TILE_WIDTH].T.tobytes().ljust(_TILE_BYTES, b"\0"),
        )
        for (chrom, pop, width), counts in _aggregate_partition(
            batches, ["chrom", "pop"]
        )
        for start in range(0, width, TILE_WIDTH)
    )
    schema = pa.schema(
        {
            "chrom": pa.int32(),
            "start": pa.int32(),
            "pop": pa.string(),
            "tile": pa.binary(),
        }
    )
    while tile_batch := list(islice(tiles, _TILES_PER_BATCH)):
        yield pa.record_batch(list(zip(*tile_batch)), schema=schema)


def _merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for unsorted_batch in batches:
        batch, pops, bounds = _group_batch(unsorted_batch, ["pop"])
        tiles = (
            vectors.to_matrix(batch["tile"]).view(np.uint32).reshape(-1, TILE_WIDTH, 3)
        )
        for (pop,), counts in zip(
            pops, np.add.reduceat(tiles, bounds[:-1], dtype=np.int64)
        ):
            totals[pop] = totals.get(pop, 0) + counts
    pops = sorted(totals)
    counts = np.stack([totals[pop].T for pop in pops], axis=2)
    column, pop = counts.any(axis=0).nonzero()
    by_pop = pa.MapArray.from_arrays(
        column.searchsorted(np.arange(TILE_WIDTH + 1)),
        pa.array(pops).take(pop),
        pa.StructArray.from_arrays(list(counts[:, column, pop]), COUNT_COLUMNS),
    )
    yield _build_variant_batch(
        batch["chrom"][0].as_py(),
        batch["start"][0].as_py(),
        counts.sum(axis=2),
        by_pop=by_pop,
    )


def count_genotypes_by_population(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Like `count_genotypes` over the samples in `labels`, plus a `by_pop` map of counts for each population with a call.

    With one row per variant and population, a task's partial counts could be larger than its input. They are
    shuffled as packed tiles of `TILE_WIDTH` columns instead, and each tile is aggregated incrementally.
    """
    limit_arrow_batch_size(rows.sparkSession)
    labelled_df = lookup_join(
        rows, labels.select("sample_id", "pop"), ["sample_id"]
    ).select("chrom", "pop", "dosages")
    tiles = labelled_df.mapInArrow(
        _count_tiles, "chrom int, start int, pop string, tile binary"
    )
    schema = f"chrom int, col_no int, {_COUNT_FIELDS}, by_pop map<string, struct<{_COUNT_FIELDS}>>"
    # Repartition explicitly: tiles compress so well that size-based coalescing would leave too few tasks.
    tiles = tiles.repartition(
        get_shuffle_partitions(rows.sparkSession), "chrom", "start"
    )
    return tiles.groupBy("chrom", "start").applyInArrow(_merge_tiles, schema)


def _get_count_columns(counts: Column | None) -> list[Column]:
    """Return the fields of the `counts` struct, or the top-level count columns if it is None."""
    return [F.col(name) if counts is None else counts[name] for name in COUNT_COLUMNS]


def n_called(counts: Column | None = None) -> Column:
    """Return the number of called genotypes."""
    n_0, n_1, n_2 = _get_count_columns(counts)
    return n_0 + n_1 + n_2


def dosage_sum(counts: Column | None = None) -> Column:
    """Return the sum of the called dosages."""
    _, n_1, n_2 = _get_count_columns(counts)
    return n_1 + 2 * n_2


def squared_deviations(counts: Column | None = None) -> Column:
    """Return the sum of squared deviations from the mean. It avoids subtraction, so it is 0 only if all dosages are equal."""
    n_0, n_1, n_2 = (count.cast("double") for count in _get_count_columns(counts))
    return (n_1 * (n_0 + n_2) + 4 * n_0 * n_2) / (n_0 + n_1 + n_2)


def mode_dosage() -> Column:
    """Return the most frequent dosage (the smallest on ties), or null if there are no calls."""
    return F.expr(
        "case when n_2 > greatest(n_0, n_1) then 2 when n_1 > n_0 then 1 when n_0 > 0 then 0 end"
    )


def scale() -> Column:
    """Return the standard deviation with divisor n (ddof=0), or 1 if all dosages are equal."""
    sum_of_squares = squared_deviations()
    return F.when(sum_of_squares == 0, 1.0).otherwise(
        F.sqrt(sum_of_squares / n_called())
    )
