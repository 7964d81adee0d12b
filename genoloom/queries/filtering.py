"""Queries that select variants by p-value and filter the genotype matrix to that selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.text import strip_prefix_bytes
from genoloom.jobs.filtering import (
    WARNING_SCHEMA,
    FilterRun,
    combined_matrix_name,
    combined_matrix_path,
    run_filter,
)
from genoloom.operators import association, cohort, filtering, profiling
from genoloom.operators.counting import count_genotypes_by_population
from genoloom.operators.filtering import VARIANTS_PER_CHROMOSOME
from genoloom.operators.reshaping import (
    collect_header,
    columns_by_chromosome,
    select_columns,
)
from genoloom.plans.staging import (
    run_concurrently,
    create_local_dataframe,
    new_staging_path,
    get_stable_staging_path,
)
from genoloom.sources.delimited import ChromosomeFiles
from genoloom.sources.matrix_csv import ALL_CHROMOSOMES, read_data_lines
from genoloom.sources.storage import replacing
from genoloom.sources.tables import Tables


def _locate_top_variants(tables: Tables, n: int) -> DataFrame:
    return filtering.locate(
        filtering.top_variants(tables.read("variant_pvalues"), n),
        tables.read("matrix_columns"),
    )


def _read_output_rows(spark: SparkSession, run: FilterRun) -> DataFrame:
    if run.path is None:
        return create_local_dataframe(
            spark, [], "sample_id string, n_columns int, cells string"
        )
    lines = read_data_lines(
        spark, ChromosomeFiles.single(spark, run.path, ALL_CHROMOSOMES)
    )
    cells = strip_prefix_bytes(F.col("fields"), 1).alias("cells")
    return lines.select("sample_id", F.lit(run.n_columns).alias("n_columns"), cells)


def top_variants_per_chromosome(
    spark: SparkSession, folder: str, n: int = VARIANTS_PER_CHROMOSOME
) -> DataFrame:
    """Return each autosome's `n` variants with the lowest p-values, with their ranks."""
    return filtering.top_variants(Tables(spark, folder).read("variant_pvalues"), n)


def top_variants_missing_from_matrix(
    spark: SparkSession, folder: str, n: int = 500
) -> DataFrame:
    """Find top-ranked variants missing from the genotype matrix, flagging ids that differ only in quoting."""
    top_variants = top_variants_per_chromosome(spark, folder, n)
    return filtering.absent_variants(
        top_variants, Tables(spark, folder).read("matrix_columns")
    )


def combined_column_order(
    spark: SparkSession, folder: str, n: int = VARIANTS_PER_CHROMOSOME
) -> DataFrame:
    """Return the combined matrix's column order, which determines downstream tie-breaking and chunk assignment."""
    return filtering.combined_columns(_locate_top_variants(Tables(spark, folder), n))


def duplicate_variant_ids(
    spark: SparkSession, folder: str, n: int = VARIANTS_PER_CHROMOSOME
) -> DataFrame:
    """Report duplicate variant ids in the combined matrix header, which indicate invalid input."""
    return filtering.repeated_ids(combined_column_order(spark, folder, n))


def filter_run_report(
    spark: SparkSession, folder: str, n: int = VARIANTS_PER_CHROMOSOME
) -> DataFrame:
    """Summarize a filter run per autosome: counts of variants read, dropped and kept, and any skip reason."""
    tables = Tables(spark, folder)
    matrix = tables.matrix
    histogram = filtering.PValueHistogram.of(tables.read("variant_pvalues"))
    located_variants = filtering.locate(histogram.top_variants(n), matrix.columns)
    return filtering.run_report(
        matrix.columns, histogram, located_variants, matrix.rows
    )


def filter_one_chromosome(
    spark: SparkSession,
    folder: str,
    chrom: int = 1,
    n: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Write one chromosome's top `n` variants by p-value as a wide CSV and return one row per sample.

    `genoloom.jobs.filtering.filter_file` runs the same job on a matrix CSV and a p-value CSV.
    """
    tables = Tables(spark, folder)
    path = (
        f"{output or new_staging_path(spark, 'filter')}/genotypes_chr{chrom}_top{n}.csv"
    )
    return _read_output_rows(
        spark,
        run_filter(tables.matrix, tables.read("variant_pvalues"), n, path, [chrom]),
    )


def filter_combine_chromosomes(
    spark: SparkSession,
    folder: str,
    n: int = VARIANTS_PER_CHROMOSOME,
    output: str | None = None,
) -> DataFrame:
    """Write each autosome's top `n` variants by p-value to a single wide training matrix and return its rows.

    `genoloom.jobs.filtering.filter_and_combine_files` runs the same job on per-chromosome CSV files.
    """
    tables = Tables(spark, folder)
    path = combined_matrix_path(output or new_staging_path(spark, "filter"), n)
    return _read_output_rows(
        spark, run_filter(tables.matrix, tables.read("variant_pvalues"), n, path)
    )


def filter_warnings(
    spark: SparkSession,
    folder: str,
    n: int = VARIANTS_PER_CHROMOSOME,
    output: str | None = None,
) -> DataFrame:
    """Run the filter job, overwriting any previous output, and return its warnings.

    A chromosome is flagged if it has fewer than `n` numeric p-values or none of its top variants is in the matrix.
    """
    tables = Tables(spark, folder)
    with replacing(
        spark,
        output or get_stable_staging_path(spark, "filter", folder),
        combined_matrix_name(n),
    ) as temp_dir:
        run = run_filter(
            tables.matrix,
            tables.read("variant_pvalues"),
            n,
            combined_matrix_path(temp_dir, n),
        )
    return create_local_dataframe(spark, run.warnings, WARNING_SCHEMA)


def top_variant_dosage_by_population(
    spark: SparkSession, folder: str, n: int = 100
) -> DataFrame:
    """Compute the mean dosage of the top-ranked variants per population and chromosome."""
    tables = Tables(spark, folder)
    rows = tables.matrix.rows
    panel = tables.read("sample_panel")
    header, population_sizes = run_concurrently(
        spark,
        lambda: collect_header(
            _locate_top_variants(tables, n)
            .select("chrom", "col_no")
            .dropna()
            .distinct()
        ),
        lambda: cohort.count_samples_by_population(
            cohort.get_labelled_samples(rows, panel)
        ),
    )
    n_variants_by_chrom = {
        chrom: len(columns) for chrom, columns in columns_by_chromosome(header).items()
    }
    filtered_rows = select_columns(
        rows.filter(F.col("chrom").isin(*n_variants_by_chrom)), header
    )
    genotype_counts = count_genotypes_by_population(
        filtered_rows, cohort.get_non_null_labels(panel)
    )
    return association.mean_dosage_by_population(
        genotype_counts, n_variants_by_chrom, population_sizes
    )


def parse_variant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize and parse all variant ids so they can be compared across files with different id formats."""
    tables = Tables(spark, folder)
    return profiling.profile_variant_ids(
        *map(tables.read, ("variant_pvalues", "matrix_columns", "model_variants"))
    )


def approx_pvalue_quantiles(
    spark: SparkSession, folder: str, keep_percents: tuple[int, ...] = (1, 5, 25, 50)
) -> DataFrame:
    """Estimate the p-value cutoffs that retain the given percentages of each autosome's variants, to help choose N."""
    return filtering.pvalue_cutoffs(
        Tables(spark, folder).read("variant_pvalues"), keep_percents
    )
