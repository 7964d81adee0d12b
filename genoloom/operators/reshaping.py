"""Select genotype matrix columns and reshape the matrix to one row per sample or per cell.

A *header* here is an Arrow table with one row per selected column, in output order, containing at least chrom and
col_no. It is sorted by ascending chromosome; within a chromosome, columns may appear in any order and may repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions import vectors
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import limit_arrow_batch_size
from genoloom.plans.staging import collect_bounded, broadcast_bounded

MAX_COLUMNS = 20_000_000


def collect_header(
    columns: DataFrame, order_by: str = "col_no", max_columns: int = MAX_COLUMNS
) -> pa.Table:
    """Collect `columns` to the driver as a header sorted by (chrom, `order_by`).

    A header has one entry per cell of a single sample's row, so its size is independent of the cohort size.
    """
    table = collect_bounded(columns, max_columns, "matrix columns")
    return table.sort_by(
        [("chrom", "ascending"), (order_by, "ascending")]
    ).combine_chunks()


def columns_by_chromosome(header: pa.Table) -> dict[int, np.ndarray]:
    """Group the header's col_no values by chromosome."""
    chroms, starts = np.unique(header["chrom"].to_numpy(), return_index=True)
    return dict(zip(chroms.tolist(), np.split(header["col_no"].to_numpy(), starts[1:])))


def _split_by_chromosome(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    batch = batch.sort_by("chrom")
    runs = zip(*np.unique(batch["chrom"], return_index=True, return_counts=True))
    return ((chrom, batch.slice(start, count)) for chrom, start, count in runs)


def select_cells_by_chromosome(
    batch: pa.RecordBatch, get_column_indices: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield (chrom, rows, cells) per chromosome in a batch of matrix rows, with cells at `get_column_indices(chrom)`."""
    batch = batch.drop_columns("dosages").append_column(
        "dosages", vectors.pack(batch["dosages"])
    )
    for chrom, rows in _split_by_chromosome(batch):
        columns = get_column_indices(chrom)
        yield chrom, rows, vectors.to_matrix(
            rows["dosages"], columns.max(initial=-1) + 1
        ).take(columns, axis=1)


def has_text_dosages(rows: DataFrame) -> bool:
    """Check whether the dosages column is stored as CSV text."""
    return dict(rows.dtypes)["dosages"] == "string"


def select_columns(rows: DataFrame, header: pa.Table) -> DataFrame:
    """Select the header's columns for each matrix row's chromosome, packed or as text. Requires no shuffle."""
    limit_arrow_batch_size(rows.sparkSession)
    broadcast_columns = broadcast_bounded(
        rows.sparkSession, columns_by_chromosome(header), "column numbers"
    )
    is_text = has_text_dosages(rows)

    def get_column_indices(chrom: int) -> np.ndarray:
        return broadcast_columns.value.get(chrom, np.empty(0, np.int32))

    def select_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                (chrom_rows, vectors.from_matrix(cells))
                for _, chrom_rows, cells in select_cells_by_chromosome(
                    batch, get_column_indices
                )
            )
            yield pa.concat_batches(
                [
                    chrom_rows.set_column(2, "dosages", packed)
                    for chrom_rows, packed in blocks
                ]
            )

    def select_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in vectors.split_into_slices(batch)
        ):
            for chrom, chrom_rows in _split_by_chromosome(batch_slice):
                yield chrom_rows.set_column(
                    2,
                    "dosages",
                    vectors.take_fields(
                        chrom_rows["dosages"], get_column_indices(chrom)
                    ),
                )

    schema = f"sample_id string, chrom int, dosages {'string' if is_text else 'binary'}"
    return rows.select("sample_id", "chrom", "dosages").mapInArrow(
        select_text if is_text else select_packed, schema
    )


def concat_chromosomes(selected_rows: DataFrame, header: pa.Table) -> DataFrame:
    """Concatenate the output of `select_columns` into one row of sample_id and dosages per sample.

    Chromosomes absent from a sample are filled with missing cells. A single shuffle replaces a chain of outer
    joins, and each group has at most one row per chromosome.
    """
    padding_template = (
        "repeat(',', {})"
        if has_text_dosages(selected_rows)
        else f"unhex(repeat('{vectors.MISSING % 256:x}', {{}}))"
    )
    chrom_exprs = [
        f"coalesce(pieces[{chrom}], {padding_template.format(len(columns))})"
        for chrom, columns in columns_by_chromosome(header).items()
    ]
    by_sample = selected_rows.repartition("sample_id").groupBy("sample_id")
    grouped_df = by_sample.agg(
        F.map_from_entries(F.collect_list(F.struct("chrom", "dosages"))).alias("pieces")
    )
    return grouped_df.select(
        "sample_id",
        F.concat(*map(F.expr, [padding_template.format(0), *chrom_exprs])).alias(
            "dosages"
        ),
    )


def build_sample_vectors(rows: DataFrame, header: pa.Table) -> DataFrame:
    """Build one packed vector of the header's columns for each sample in `rows`."""
    return concat_chromosomes(select_columns(rows, header), header)


def build_missing_rows(rows: DataFrame, chroms: Sequence[int]) -> DataFrame:
    """Build an empty matrix row for each chromosome in `chroms` that a sample is missing."""
    sample_chroms = rows.groupBy("sample_id").agg(
        F.collect_set("chrom").alias("chroms")
    )
    missing_chroms = F.array_except(F.lit(list(chroms)).cast("array<int>"), "chroms")
    empty_dosages = F.array().cast("array<tinyint>")
    return sample_chroms.select(
        "sample_id",
        F.explode(missing_chroms).alias("chrom"),
        empty_dosages.alias("dosages"),
    )


def unpivot_dosages(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Unpivot unpacked matrix rows to one row per cell, with sample_id, the column's fields and dosage."""
    cells = lookup_join(rows, columns, ["chrom"], salt_by=["sample_id"])
    dosage = F.get("dosages", F.col("col_no")).cast("int")
    return cells.select("sample_id", *columns.columns, dosage.alias("dosage"))
