"""Queries that import and export the tables as CSV, TSV and VCF files.

Each ingest query is a round trip: it exports its tables in the external file format, then loads those
files and returns the result. To load existing files without exporting first, call
`genoloom.jobs.loading` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.text import count_cells, strip_prefix_bytes
from genoloom.jobs import loading
from genoloom.jobs.merging import MATRIX_FOLDER, MIN_CARRIER_SHARE, merge_calls
from genoloom.plans.staging import new_staging_path, get_stable_staging_path
from genoloom.sources.call_files import write_call_files, parse_upload_id
from genoloom.sources.matrix_csv import read_written_lines, write_chromosome_csvs
from genoloom.sources.panel_tsv import write_panel_tsv
from genoloom.sources.pvalue_csv import write_pvalue_csvs
from genoloom.sources.tables import Tables


def ingest_matrix_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load wide per-chromosome CSV files into a long-format table and return counts and dosage sums per variant."""
    output = output or new_staging_path(spark, "matrix")
    path_template = write_chromosome_csvs(
        Tables(spark, folder).matrix, f"{output}/genotypes"
    )
    cells = loading.load_matrix(spark, path_template, f"{output}/cells.parquet")
    return cells.groupBy("chrom", "col_no", "snp_id").agg(
        F.count("*").alias("n_samples"),
        F.count("dosage").alias("n_called"),
        F.zeroifnull(F.sum("dosage")).alias("dosage_sum"),
    )


def ingest_pvalue_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load per-chromosome p-value CSV files as typed rows, excluding non-numeric values."""
    output = output or new_staging_path(spark, "pvalues")
    path_template = write_pvalue_csvs(
        Tables(spark, folder).read("variant_pvalues"), f"{output}/pvalues"
    )
    return loading.load_pvalues(spark, path_template, f"{output}/pvalues.parquet")


def ingest_panel_tsv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the sample panel from TSV and save the labels of the genotyped samples."""
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "panel")
    write_panel_tsv(tables.read("sample_panel"), f"{output}/panel.tsv")
    return loading.load_labels(
        spark,
        f"{output}/panel.tsv",
        tables.read("matrix_rows"),
        f"{output}/labels.parquet",
    )


def ingest_vcf_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder of plain and gzipped VCF files into one table of records, preserving each file's line order."""
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "calls")
    write_call_files(
        tables.read("uploads"), tables.read("vcf_lines"), f"{output}/uploads"
    )
    return loading.load_records(
        spark, f"{output}/uploads", f"{output}/records.parquet", parse_upload_id()
    )


def export_filtered_genotypes(
    spark: SparkSession, folder: str, n: int = 100, output: str | None = None
) -> DataFrame:
    """Write the filtered, combined genotypes as a long-format table partitioned by chromosome. Reruns overwrite it."""
    tables = Tables(spark, folder)
    output = output or get_stable_staging_path(spark, "export", folder)
    return loading.export_filtered(
        tables.matrix, tables.read("variant_pvalues"), n, output
    )


def build_matrix_from_calls(
    spark: SparkSession,
    folder: str,
    min_share: float = MIN_CARRIER_SHARE,
    output: str | None = None,
) -> DataFrame:
    """Merge the samples from all VCF files into per-chromosome matrices of common variants and return their rows.

    The `merge` command runs the same job on a folder of plain and gzipped VCF files. Reruns overwrite the matrices.
    """
    output = output or get_stable_staging_path(spark, "merged", folder)
    merge_calls(Tables(spark, folder).vcf_lines, output, min_share)
    n_columns = count_cells(F.col("fields"))
    cells = strip_prefix_bytes(F.col("fields"), 1)
    lines = read_written_lines(spark, f"{output}/{MATRIX_FOLDER}")
    return lines.select(
        "sample_id", "chrom", n_columns.alias("n_columns"), cells.alias("cells")
    )
