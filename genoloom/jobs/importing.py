"""Jobs that import source files into a folder of tables for the built-in queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from genoloom.functions.vectors import unpack
from genoloom.plans.ranking import add_row_index
from genoloom.plans.staging import materialize
from genoloom.sources.call_files import add_line_numbers, read_call_folder
from genoloom.sources.matrix_csv import read_chromosome_csvs
from genoloom.sources.panel_tsv import read_panel_tsv
from genoloom.sources.populations import get_default_populations
from genoloom.sources.pvalue_csv import PValueColumns, read_pvalue_csvs
from genoloom.sources.tables import Tables


def import_matrix(
    tables: Tables, path_template: str, call_within: float | None = None
) -> None:
    """Write the matrix_columns and matrix_rows tables from per-chromosome wide CSV files."""
    matrix = read_chromosome_csvs(tables.spark, path_template, call_within=call_within)
    tables.write("matrix_columns", matrix.columns)
    tables.write("matrix_rows", matrix.rows.withColumn("dosages", unpack("dosages")))


def import_pvalues(
    tables: Tables, path_template: str, columns: PValueColumns = PValueColumns()
) -> None:
    """Write the variant_pvalues table from per-chromosome CSV files."""
    tables.write(
        "variant_pvalues",
        read_pvalue_csvs(tables.spark, path_template, columns=columns),
    )


def import_panel(tables: Tables, panel_tsv: str) -> None:
    """Write the sample_panel table from a TSV file, and the populations table from the built-in display names."""
    tables.write("sample_panel", read_panel_tsv(tables.spark, panel_tsv))
    tables.write("populations", get_default_populations(tables.spark))


def import_calls(tables: Tables, call_folder: str) -> None:
    """Write the uploads and vcf_lines tables from the files under a folder, numbering uploads from 0 in URI order.

    Corrupt files and unsupported file types become uploads without lines.
    """
    files, lines = read_call_folder(tables.spark, call_folder)
    files = files.repartitionByRange("uri").withColumn("part", F.spark_partition_id())
    uploads = materialize(add_row_index(materialize(files), "part", "uri", "upload_id"))
    # Sort so that each output file covers one upload_id range, which enables data skipping in filtered scans.
    tables.write(
        "vcf_lines", add_line_numbers(lines, uploads).orderBy("upload_id", "line_no")
    )
    received_at = F.current_timestamp().alias("received_at")
    tables.write(
        "uploads", uploads.select("upload_id", "job_id", "file_name", received_at)
    )
