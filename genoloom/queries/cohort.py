"""Queries on the genotyped cohort: matrix profiling, sample labels and per-variant training statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.variant_ids import clean_id, site_of
from genoloom.operators import association, cohort, profiling, scaling
from genoloom.operators.association import NUM_SELECTED_VARIANTS
from genoloom.operators.counting import (
    COUNT_COLUMNS,
    VARIANT_KEYS,
    count_genotypes,
    n_called,
    count_genotypes_by_population,
)
from genoloom.operators.reshaping import collect_header, build_sample_vectors
from genoloom.plans.ranking import add_row_index
from genoloom.plans.staging import create_local_dataframe, materialize, new_staging_path
from genoloom.sources.pvalue_csv import write_pvalue_csvs
from genoloom.sources.tables import Tables


def _load_labelled_samples(tables: Tables) -> DataFrame:
    return cohort.get_labelled_samples(
        tables.read("matrix_rows"), tables.read("sample_panel")
    )


def _load_labels(tables: Tables) -> DataFrame:
    return cohort.get_non_null_labels(tables.read("sample_panel"))


def _count_by_population(tables: Tables) -> DataFrame:
    return count_genotypes_by_population(tables.matrix.rows, _load_labels(tables))


def _fit_scaler(tables: Tables, fit_set: DataFrame) -> DataFrame:
    fit_set = materialize(fit_set)
    modes = scaling.fit_modes(
        tables.matrix.columns, count_genotypes(tables.matrix.rows, fit_set)
    )
    return scaling.fit_scaler(
        modes.dropna(subset="mode_dosage"), fit_set.agg(F.count("*")).scalar()
    )


def _select_variants(spark: SparkSession, folder: str, k: int) -> DataFrame:
    top_variants = materialize(
        association.select_top_variants(chi2_scores(spark, folder), k)
    )
    return add_row_index(top_variants, "chrom", "col_no", "snp_idx")


def matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Report dimensions, missing cells and first variant ids per chromosome, with matrix totals as chrom 0."""
    return profiling.shape(Tables(spark, folder).matrix)


def sample_chromosome_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sample's missing chromosomes and calls, which become empty cells in the combined matrix."""
    return profiling.compute_sample_coverage(Tables(spark, folder).matrix)


def reconcile_samples_with_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Report which samples are eligible for training and why the others are excluded."""
    tables = Tables(spark, folder)
    return cohort.reconcile_samples(
        tables.read("matrix_rows"), tables.read("sample_panel")
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out a quarter of the labelled samples for testing, stratified by population."""
    return cohort.stratified_split(
        materialize(_load_labelled_samples(Tables(spark, folder)))
    ).samples


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class weights that give every population the same total weight in the training set."""
    population_sizes = cohort.count_samples_by_population(
        _load_labelled_samples(Tables(spark, folder))
    )
    test_counts = cohort.allocate_test_counts(population_sizes)
    train_counts = cohort.train_sizes(population_sizes, test_counts)
    rows = [
        {
            "pop": pop,
            "n_train": train_counts[pop],
            "n_test": test_counts[pop],
            "weight": weight,
        }
        for pop, weight in cohort.compute_class_weights(train_counts).items()
    ]
    return create_local_dataframe(
        spark, rows, "pop string, n_train bigint, n_test bigint, weight double"
    )


def variant_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the imputer by computing each variant's genotype counts and mode dosage over the labelled samples."""
    tables = Tables(spark, folder)
    n_missing = _load_labelled_samples(tables).agg(F.count("*")).scalar() - n_called()
    modes = scaling.fit_modes(
        tables.matrix.columns, count_genotypes(tables.matrix.rows, _load_labels(tables))
    )
    return modes.select(
        *VARIANT_KEYS,
        "clean_id",
        *COUNT_COLUMNS,
        n_missing.alias("n_missing"),
        "mode_dosage",
    )


def impute_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the labelled samples' missing dosages with each variant's mode.

    Variants with no call in any labelled sample are dropped and logged.
    """
    tables = Tables(spark, folder)
    return scaling.impute(tables.matrix, _load_labels(tables))


def population_dosage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed and expected dosage per variant and population, the inputs to the chi-squared score."""
    tables = Tables(spark, folder)
    return association.compute_population_dosages(
        _count_by_population(tables),
        cohort.count_samples_by_population(_load_labelled_samples(tables)),
    )


def chi2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each variant's chi-squared score for association between dosage and population."""
    tables = Tables(spark, folder)
    scores = association.compute_chi2_scores(
        _count_by_population(tables),
        cohort.count_samples_by_population(_load_labelled_samples(tables)),
    )
    scores_with_ids = scores.join(tables.matrix.columns, VARIANT_KEYS)
    return scores_with_ids.select(
        *VARIANT_KEYS, clean_id("snp_id").alias("clean_id"), "total_dosage", "chi2"
    )


def select_best_variants(
    spark: SparkSession,
    folder: str,
    k: int = NUM_SELECTED_VARIANTS,
    output: str | None = None,
) -> DataFrame:
    """Select the top `k` variants by chi-squared score and save them, indexed in matrix order."""
    chunk_no = scaling.chunk_number("snp_idx").alias("chunk_no")
    selected = _select_variants(spark, folder, k).select(
        "snp_idx", chunk_no, *VARIANT_KEYS, "clean_id", "chi2"
    )
    return Tables(spark, output or new_staging_path(spark, "selection")).write(
        "selected_variants", selected
    )


def selection_changes(
    spark: SparkSession, folder: str, k: int = NUM_SELECTED_VARIANTS
) -> DataFrame:
    """Preview which variants a new selection would keep, add or drop relative to the saved model."""
    saved_variants = (
        Tables(spark, folder)
        .read("model_variants")
        .withColumn("clean_id", clean_id("snp_id"))
    )
    return association.diff_variant_selections(
        saved_variants, _select_variants(spark, folder, k)
    )


def anova_per_variant(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a one-way ANOVA of dosage by population for each variant.

    The p-values are written to `output`/pvalues/chromosome={} in the filter job's input format.
    """
    tables = Tables(spark, folder)
    results = materialize(
        association.anova(tables.matrix.columns, _count_by_population(tables))
    )
    with_positions = results.withColumn("pos", site_of(clean_id("snp_id"))["pos"])
    write_pvalue_csvs(
        with_positions, f"{output or new_staging_path(spark, 'anova')}/pvalues"
    )
    return results


def anova_top_variants(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Select each autosome's top `n` variants by running ANOVA on the cohort instead of using stored p-values."""
    tables = Tables(spark, folder)
    results = association.anova(tables.matrix.columns, _count_by_population(tables))
    return association.top_associations(results, n)


def scaler_fit(
    spark: SparkSession,
    folder: str,
    fit_set: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a scaler per chunk on `fit_set` (distinct genotyped sample_ids; default: the labelled samples)."""
    tables = Tables(spark, folder)
    scaler = materialize(
        _fit_scaler(
            tables, _load_labelled_samples(tables) if fit_set is None else fit_set
        )
    )
    scaler_params = add_row_index(scaler, "chrom", "col_no", "column_idx").select(
        *VARIANT_KEYS,
        F.col("column_idx").cast("int"),
        scaling.chunk_number("column_idx").alias("chunk_no"),
        F.col("mean_dosage").alias("fit_mean"),
        F.col("std_dosage").alias("fit_std"),
    )
    return Tables(spark, output or new_staging_path(spark, "scaler")).write(
        "scalers", scaler_params, "chunk_no"
    )


def standardize_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize all genotyped samples by chunk, using a scaler fitted on the labelled samples only."""
    tables = Tables(spark, folder)
    scaler = collect_header(
        _fit_scaler(tables, _load_labelled_samples(tables)).drop("clean_id")
    )
    samples = build_sample_vectors(tables.matrix.rows, scaler).join(
        _load_labels(tables), "sample_id", "left"
    )
    with_fit_flag = samples.select(
        "sample_id", F.isnotnull("pop").alias("in_fit"), "dosages"
    )
    return scaling.standardize(with_fit_flag, scaler).select(
        "sample_id", "chunk_no", "in_fit", "z"
    )
