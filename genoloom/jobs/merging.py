"""Job that merges the samples of many call files into per-chromosome matrices, the input of the filter step."""

from __future__ import annotations

import logging
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.datasets import AUTOSOMES, GenotypeMatrix
from genoloom.functions import vectors
from genoloom.operators.records import explode_sample_genotypes
from genoloom.plans.joins import lookup_join
from genoloom.plans.ranking import add_group_row_index
from genoloom.plans.shaping import nested_literal, get_shuffle_partitions
from genoloom.plans.staging import materialize, new_staging_path
from genoloom.sources.call_files import add_line_numbers, read_call_folder
from genoloom.sources.matrix_csv import write_chromosome_csvs
from genoloom.sources.storage import replacing, store

log = logging.getLogger(__name__)

MIN_CARRIER_SHARE = 0.01
MATRIX_FOLDER = "genotypes"
# Input text per aggregation task. Kept small because nearly every cell has a distinct grouping key.
TASK_BYTES = 32 * 2**20


def build_common_variant_matrix(
    lines: DataFrame, min_share: float = MIN_CARRIER_SHARE
) -> GenotypeMatrix:
    """Build the dosage matrix of the autosomal variants carried by at least `min_share` of all samples.

    A sample is one sample column of one upload. Duplicate calls for a variant resolve to the last line. A variant
    absent from the sample's file is 0, as in scoring, and an unparseable genotype is missing. Columns are ordered by id.
    """
    if not 0 <= min_share <= 1:
        raise ValueError(
            f"The share of carriers must lie between 0 and 1, not {min_share}."
        )
    genotypes = explode_sample_genotypes(lines).filter(
        F.col("chrom").isin(*map(str, AUTOSOMES))
    )
    n_bytes = lines.agg(F.sum(F.octet_length("line_text"))).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(lines.sparkSession), n_bytes // TASK_BYTES
    )
    sample_id = F.concat_ws("_", "upload_id", "sample_no").alias("sample_id")
    cell_keys = ["sample_id", "chrom", "snp_id"]
    calls = genotypes.select(
        sample_id, F.col("chrom").cast("int"), "snp_id", "dosage", "line_no"
    )
    latest_dosage = F.max_by("dosage", "line_no").cast("tinyint").alias("dosage")
    cells = (
        calls.repartition(n_partitions, *cell_keys)
        .groupBy(cell_keys)
        .agg(latest_dosage)
    )
    cells = store(cells, new_staging_path(lines.sparkSession, "cells"))
    samples = materialize(cells.select("sample_id").distinct())

    min_carriers = math.ceil(Fraction(str(min_share)) * samples.count())
    by_variant = cells.repartition(n_partitions, "chrom", "snp_id").groupBy(
        "chrom", "snp_id"
    )
    carrier_counts = by_variant.agg(F.count_if(F.col("dosage") > 0).alias("carriers"))
    common_variants = materialize(
        carrier_counts.filter(F.col("carriers") >= min_carriers).drop("carriers")
    )
    columns, column_counts = add_group_row_index(
        common_variants, "chrom", "snp_id", "col_no"
    )
    columns = columns.select("chrom", F.col("col_no").cast("int"), "snp_id")

    # Shuffle only the non-zero and missing cells; rows are densified after the shuffle.
    sparse_df = lookup_join(
        cells.filter("dosage is distinct from 0"),
        columns,
        ["chrom", "snp_id"],
        salt_by=["sample_id"],
    )
    by_row = sparse_df.repartition(n_partitions, "sample_id", "chrom").groupBy(
        "sample_id", "chrom"
    )
    sparse_df = by_row.agg(F.collect_list(F.struct("col_no", "dosage")).alias("listed"))
    widths = [
        {"chrom": chrom, "width": width} for chrom, width in column_counts.items()
    ]
    rows = samples.select(
        "sample_id",
        F.inline(nested_literal(widths, "array<struct<chrom: int, width: int>>")),
    )
    dosages = F.arrow_udf(_densify_dosages, "binary")("width", "listed").alias(
        "dosages"
    )
    rows = rows.join(sparse_df, ["sample_id", "chrom"], "left")
    return GenotypeMatrix(columns, rows.select("sample_id", "chrom", dosages))


def _densify_dosages(widths: pa.Array, listed: pa.Array) -> pa.Array:
    offsets = np.append(0, np.cumsum(widths))
    col_indices, dosages = listed.flatten().flatten()
    dense = np.zeros(offsets[-1], np.int8)
    dense[
        np.repeat(offsets[:-1], listed.value_lengths().fill_null(0)) + col_indices
    ] = dosages.fill_null(vectors.MISSING)
    return vectors.pack(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), dense))


def merge_calls(
    lines: DataFrame, folder: str, min_share: float = MIN_CARRIER_SHARE
) -> str:
    """Write the common variant matrix as one wide CSV per chromosome, overwriting. Return the path template."""
    with replacing(lines.sparkSession, folder, MATRIX_FOLDER) as staging_folder:
        template = write_chromosome_csvs(
            build_common_variant_matrix(lines, min_share),
            f"{staging_folder}/{MATRIX_FOLDER}",
        )
    template = folder + template.removeprefix(staging_folder)
    log.info("Wrote the matrices to %s.", template)
    return template


def merge_call_files(
    spark: SparkSession,
    call_folder: str,
    folder: str,
    min_share: float = MIN_CARRIER_SHARE,
) -> str:
    """Run `merge_calls` on the call files under `call_folder`. Sample ids are prefixed with the source file's URI."""
    return merge_calls(
        add_line_numbers(read_call_folder(spark, call_folder)[1]), folder, min_share
    )
