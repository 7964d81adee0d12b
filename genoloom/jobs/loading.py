"""Jobs that ingest raw text files into Parquet tables and export the filtered genotypes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.datasets import GenotypeMatrix
from genoloom.functions.pvalues import parse_p_value
from genoloom.functions.vectors import unpack
from genoloom.operators import filtering
from genoloom.operators.cohort import get_labelled_samples
from genoloom.operators.records import parse_lines
from genoloom.operators.reshaping import build_missing_rows, unpivot_dosages
from genoloom.plans.shaping import by_default, repartition_if_needed
from genoloom.plans.staging import materialize
from genoloom.sources.call_files import add_line_numbers, read_call_folder
from genoloom.sources.matrix_csv import read_chromosome_csvs
from genoloom.sources.panel_tsv import read_panel_tsv
from genoloom.sources.pvalue_csv import PValueColumns, read_pvalue_csvs
from genoloom.sources.storage import replace_table, store

log = logging.getLogger(__name__)

FILTERED_TABLE = "filtered_genotypes"
FILTERED_COLUMNS = ["sample_id", "column_idx", "chrom", "snp_id", "dosage"]
# One open writer per chromosome lets a task stream its rows. Otherwise Spark sorts and spills them before writing.
MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", 32


def load_matrix(
    spark: SparkSession, template: str, path: str, call_within: float | None = None
) -> DataFrame:
    """Unpivot wide per-chromosome CSV files to one row per cell and write them partitioned by chromosome."""
    matrix = read_chromosome_csvs(spark, template, call_within=call_within)
    rows = matrix.rows.withColumn("dosages", unpack("dosages"))
    with by_default(spark, *MAX_OPEN_WRITERS_CONF):
        return store(unpivot_dosages(rows, matrix.columns), path, "chrom")


def load_pvalues(
    spark: SparkSession,
    template: str,
    path: str,
    columns: PValueColumns = PValueColumns(),
) -> DataFrame:
    """Ingest per-chromosome p-value CSV files and return the rows with a numeric p-value.

    Valid rows are written to the partition kind=typed. Invalid rows are quarantined in kind=set_aside with their
    raw text, and their counts are logged.
    """
    raw_df = read_pvalue_csvs(spark, template, columns=columns).withColumnRenamed(
        "p_value", "text"
    )
    parsed_df = raw_df.withColumn("p_value", parse_p_value(F.col("text")))
    validation_cols = {
        "text": F.when(F.isnull("p_value"), F.col("text")),
        "kind": F.when(F.isnull("p_value"), "set_aside").otherwise("typed"),
    }
    stored_df = store(parsed_df.withColumns(validation_cols), path, "kind")
    if invalid_counts := dict(
        sorted(
            stored_df.filter(F.col("kind") == "set_aside")
            .groupBy("chrom")
            .count()
            .collect()
        )
    ):
        log.warning(
            "Set aside p-values that are not numbers, by chromosome: %s.",
            invalid_counts,
        )
    return stored_df.filter(F.col("kind") == "typed").select(
        "chrom", "snp_id", "p_value"
    )


def load_labels(
    spark: SparkSession, panel_tsv: str, matrix_rows: DataFrame, path: str
) -> DataFrame:
    """Write the label of every genotyped sample that has one in the panel file."""
    return store(
        get_labelled_samples(matrix_rows, read_panel_tsv(spark, panel_tsv)), path
    )


def load_records(
    spark: SparkSession, call_folder: str, path: str, upload_id: Column | None = None
) -> DataFrame:
    """Write the records of all call files under a folder, each with its line number in the source file.

    `upload_id` is an expression over the columns of `list_uploads` that identifies each file. It defaults to the URI.
    """
    uploads, lines = read_call_folder(spark, call_folder)
    parsed_df = parse_lines(lines).select(
        "upload_id", "line_no", "chrom", "pos", "ref", "alt", "gt", "damaged"
    )
    numbered_df = add_line_numbers(
        parsed_df,
        None if upload_id is None else uploads.withColumn("upload_id", upload_id),
    )
    return store(
        numbered_df.filter("pos IS NOT NULL").withColumnRenamed("line_no", "file_line"),
        path,
    )


def export_filtered(
    matrix: GenotypeMatrix, pvalues: DataFrame, n: int, folder: str
) -> DataFrame:
    """Overwrite `FILTERED_TABLE` in `folder` with the filtered, combined matrix as one row per sample and column."""
    columns = filtering.combined_columns(
        filtering.locate(filtering.top_variants(pvalues, n), matrix.columns)
    )
    columns = materialize(columns)
    chroms = columns.agg(F.collect_set("chrom")).first()[0]
    rows = matrix.rows.filter(F.col("chrom").isin(chroms))
    complete_df = repartition_if_needed(rows, "chrom", "sample_id").unionByName(
        build_missing_rows(rows, chroms)
    )
    with by_default(pvalues.sparkSession, *MAX_OPEN_WRITERS_CONF):
        stored_df = replace_table(
            unpivot_dosages(complete_df, columns).select(FILTERED_COLUMNS),
            folder,
            FILTERED_TABLE,
            "chrom",
        )
    log.info("Stored the filtered genotypes at %s/%s.", folder, FILTERED_TABLE)
    return stored_df
