"""Profiling statistics for the genotype matrix and variant ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.datasets import GenotypeMatrix
from genoloom.functions.variant_ids import clean_id, site_of
from genoloom.functions.vectors import count_called

WHOLE_MATRIX = 0
PREVIEW_IDS = 5


def _count_called_cells(rows: DataFrame) -> DataFrame:
    return rows.select("sample_id", "chrom", count_called("dosages").alias("n_called"))


def shape(matrix: GenotypeMatrix) -> DataFrame:
    """Return the dimensions, missing cell count and first ids per chromosome, and for the whole matrix as chrom 0."""
    scope = F.explode(F.array("chrom", F.lit(WHOLE_MATRIX)))
    preview_entry = F.when(
        F.col("col_no") < PREVIEW_IDS, F.struct("chrom", "col_no", "snp_id")
    )
    first_ids = F.slice(F.sort_array(F.collect_list(preview_entry)), 1, PREVIEW_IDS)[
        "snp_id"
    ]
    column_stats = (
        matrix.columns.withColumn("scope", scope)
        .groupBy("scope")
        .agg(F.count("*").alias("n_columns"), first_ids.alias("first_ids"))
    )
    row_stats = (
        _count_called_cells(matrix.rows)
        .withColumn("scope", scope)
        .groupBy("scope")
        .agg(
            F.count_distinct("sample_id").alias("n_samples"),
            F.sum("n_called").alias("n_called"),
        )
    )
    n_missing = F.col("n_samples") * F.col("n_columns") - F.col("n_called")
    return (
        column_stats.join(row_stats, "scope", "left")
        .fillna(0, ["n_samples", "n_called"])
        .select(
            F.col("scope").alias("chrom"),
            "n_samples",
            "n_columns",
            n_missing.alias("n_missing"),
            "first_ids",
        )
    )


def compute_sample_coverage(matrix: GenotypeMatrix) -> DataFrame:
    """Return each sample's absent chromosomes, missing cell count and call rate across the whole matrix."""
    all_chroms = matrix.columns.agg(F.sort_array(F.collect_set("chrom"))).scalar()
    n_columns = matrix.columns.agg(F.count("*")).scalar()
    sample_stats = (
        _count_called_cells(matrix.rows)
        .groupBy("sample_id")
        .agg(
            F.collect_list("chrom").alias("chroms"), F.sum("n_called").alias("n_called")
        )
    )
    return sample_stats.select(
        "sample_id",
        F.size("chroms").alias("n_chroms"),
        F.array_except(all_chroms, "chroms").alias("absent_chroms"),
        (n_columns - F.col("n_called")).alias("n_missing"),
        F.try_divide("n_called", n_columns).alias("call_rate"),
    )


def profile_variant_ids(*tables: DataFrame) -> DataFrame:
    """Return each distinct raw snp_id in `tables` with its clean id, site (if any) and row count."""
    ids = reduce(DataFrame.union, (table.select("snp_id") for table in tables)).filter(
        "snp_id is not null"
    )
    id_counts = (
        ids.groupBy("snp_id")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("clean_id", clean_id("snp_id"))
    )
    return id_counts.withColumn("site", site_of("clean_id")).select(
        "snp_id", "clean_id", "site.*", "n_rows"
    )
