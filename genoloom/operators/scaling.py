"""Per-variant mode imputation and standardization of dosages."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.datasets import GenotypeMatrix
from genoloom.functions import vectors
from genoloom.functions.variant_ids import clean_id
from genoloom.operators.counting import (
    COUNT_COLUMNS,
    VARIANT_KEYS,
    dosage_sum,
    count_genotypes,
    mode_dosage,
    n_called,
    scale,
    squared_deviations,
)
from genoloom.operators.reshaping import collect_header, build_sample_vectors
from genoloom.plans.staging import broadcast_bounded

log = logging.getLogger(__name__)

CHUNK_SIZE = 7000


def chunk_number(index_col: str, chunk_size: int = CHUNK_SIZE) -> Column:
    """Return the 1-based chunk number for a 0-based column index."""
    return (F.floor(F.col(index_col) / chunk_size) + 1).cast("int")


def chunk_slices(n_columns: int, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Return the column slice for each chunk. The last chunk may be shorter."""
    return [
        slice(start, min(start + chunk_size, n_columns))
        for start in range(0, n_columns, chunk_size)
    ]


def fit_modes(matrix_columns: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each matrix column with its clean_id, genotype counts and mode_dosage (null if all values are missing)."""
    variants = matrix_columns.select(
        *VARIANT_KEYS, clean_id("snp_id").alias("clean_id")
    )
    return (
        variants.join(counts, VARIANT_KEYS, "left")
        .fillna(0, COUNT_COLUMNS)
        .withColumn("mode_dosage", mode_dosage())
    )


def impute(matrix: GenotypeMatrix, samples: DataFrame) -> DataFrame:
    """Return the genotyped `samples` with their imputed row as text in `cells` and the imputed count in `n_filled`.

    Modes are computed from those samples. Variants missing for all of them are dropped and logged.
    """
    modes = collect_header(
        fit_modes(matrix.columns, count_genotypes(matrix.rows, samples)).drop(
            *COUNT_COLUMNS
        )
    )
    has_mode = pc.field("mode_dosage").is_valid()
    if dropped_ids := modes.filter(~has_mode)["clean_id"].to_pylist():
        log.warning(
            "Dropped %d variants that are missing for all samples: %s.",
            len(dropped_ids),
            dropped_ids,
        )
    valid_modes = modes.filter(has_mode)
    fill_values = broadcast_bounded(
        samples.sparkSession, valid_modes["mode_dosage"].to_numpy(), "fill values"
    )
    n_filled = (valid_modes.num_rows - vectors.count_called("dosages")).alias(
        "n_filled"
    )
    cells = vectors.as_text(vectors.fill_missing("dosages", fill_values)).alias("cells")
    return (
        build_sample_vectors(matrix.rows, valid_modes)
        .join(samples, "sample_id")
        .select(*samples.columns, n_filled, cells)
    )


def fit_scaler(modes: DataFrame, n_samples: Column | int) -> DataFrame:
    """Compute per-variant scaling statistics over `n_samples` values, imputing missing calls with mode_dosage.

    Adds mean_dosage, std_dosage (population standard deviation, or 1 for zero variance) and the `varies` flag.
    """
    n_filled = n_samples - n_called()
    imputed_counts = {
        name: F.col(name)
        + F.when(F.col("mode_dosage") == dosage, n_filled).otherwise(0)
        for dosage, name in enumerate(COUNT_COLUMNS)
    }
    moments = {
        "mean_dosage": dosage_sum() / n_called(),
        "std_dosage": scale(),
        "varies": squared_deviations() > 0,
    }
    return modes.withColumns(imputed_counts).withColumns(moments).drop(*COUNT_COLUMNS)


def scaler_to_arrays(scaler: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the fill values, means and standard deviations from a collected `fit_scaler` result."""
    return tuple(
        scaler[name].to_numpy() for name in ("mode_dosage", "mean_dosage", "std_dosage")
    )


def standardize(
    samples: DataFrame, scaler: pa.Table, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split each row's packed `dosages` into one row per chunk, with chunk_no and the standardized values `z`."""
    scaler_broadcast = broadcast_bounded(
        samples.sparkSession, scaler_to_arrays(scaler), "scalers"
    )
    chunks = chunk_slices(scaler.num_rows, chunk_size)

    def standardize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fill_values, means, stds = scaler_broadcast.value
        for batch in batches:
            for row_slice in vectors.iter_row_blocks(
                batch.num_rows, min(chunk_size, len(fill_values))
            ):
                dosages = vectors.fill_missing_cells(
                    vectors.to_matrix(batch["dosages"][row_slice], len(fill_values)),
                    fill_values,
                )
                passthrough = batch[row_slice].drop_columns("dosages")
                for chunk_no, chunk in enumerate(chunks, 1):
                    z = vectors.matrix_to_lists(
                        (dosages[:, chunk] - means[chunk]) / stds[chunk]
                    )
                    chunk_batch = passthrough.append_column(
                        "chunk_no", np.full(len(z), chunk_no, np.int32)
                    )
                    yield chunk_batch.append_column("z", z)

    return samples.mapInArrow(
        standardize_batches,
        f"{samples.drop('dosages').schema.toDDL()}, chunk_no int, z array<double>",
    )
