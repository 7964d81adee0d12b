"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from genoloom.queries import (
    calls,
    calls_sql,
    cohort,
    cohort_sql,
    files,
    files_sql,
    filtering,
    filtering_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

CASES = [
    (filtering.top_variants_per_chromosome, filtering_sql.TOP_VARIANTS),
    (filtering.top_variants_missing_from_matrix, filtering_sql.ABSENT_VARIANTS),
    (filtering.combined_column_order, filtering_sql.COMBINED_COLUMNS),
    (filtering.duplicate_variant_ids, filtering_sql.REPEATED_IDS),
    (filtering.filter_run_report, filtering_sql.RUN_REPORT),
    (filtering.filter_one_chromosome, filtering_sql.ONE_CHROMOSOME_MATRIX),
    (filtering.filter_combine_chromosomes, filtering_sql.COMBINED_MATRIX),
    (filtering.top_variant_dosage_by_population, filtering_sql.DOSAGE_BY_POPULATION),
    (filtering.parse_variant_ids, filtering_sql.ID_SPELLINGS),
    (cohort.matrix_shape, cohort_sql.MATRIX_SHAPE),
    (cohort.sample_chromosome_coverage, cohort_sql.SAMPLE_COVERAGE),
    (cohort.reconcile_samples_with_panel, cohort_sql.RECONCILED_SAMPLES),
    (cohort.balanced_class_weights, cohort_sql.CLASS_WEIGHTS),
    (cohort.variant_modes, cohort_sql.VARIANT_MODES),
    (cohort.impute_matrix, cohort_sql.IMPUTED_MATRIX),
    (cohort.population_dosage_table, cohort_sql.POPULATION_DOSAGES),
    (cohort.chi2_scores, cohort_sql.CHI2_SCORES),
    (cohort.select_best_variants, cohort_sql.BEST_VARIANTS),
    (cohort.selection_changes, cohort_sql.SELECTION_CHANGES),
    (cohort.anova_per_variant, cohort_sql.ANOVA),
    (cohort.anova_top_variants, cohort_sql.STRONGEST_ASSOCIATIONS),
    (cohort.scaler_fit, cohort_sql.SCALERS),
    (cohort.standardize_samples, cohort_sql.STANDARDIZED_SAMPLES),
    (calls.split_alt_alleles, calls_sql.ALT_ALLELES),
    (calls.genotype_code_counts, calls_sql.GENOTYPE_SPELLINGS),
    (calls.multisample_vcf_genotypes, calls_sql.ALL_SAMPLE_GENOTYPES),
    (calls.model_variant_lookup, calls_sql.POSITION_LOOKUP),
    (calls.vcf_line_audit, calls_sql.LINE_AUDIT),
    (calls.match_upload_calls, calls_sql.MATCHED_CALLS),
    (calls.match_calls_by_substring, calls_sql.CALLS_NAMED_BY_SUBSTRING),
    (calls.last_call_per_variant, calls_sql.LAST_CALLS),
    (calls.allele_mismatch_sites, calls_sql.MISMATCHED_SITES),
    (calls.evidence_gate, calls_sql.GATE_VERDICTS),
    (calls.align_upload_vectors, calls_sql.ALIGNED_VECTORS),
    (calls.project_upload_features, calls_sql.UPLOAD_FEATURES),
    (calls.model_variant_coverage, calls_sql.VARIANT_COVERAGE),
    (scoring.score_uploads, scoring_sql.UPLOAD_OUTCOMES),
    (scoring.score_uploads_by_substring, scoring_sql.OUTCOMES_NAMED_BY_SUBSTRING),
    (scoring.upload_class_percentages, scoring_sql.CLASS_PERCENTAGES),
    (scoring.upload_ranked_breakdown, scoring_sql.RANKED_BREAKDOWN),
    (scoring.scored_population_summary, scoring_sql.POPULATION_SUMMARY),
    (scoring.export_prediction_payloads, scoring_sql.PAYLOADS),
    (scoring.score_uploads_unphased, scoring_sql.UNPHASED_COMPARISON),
    (scoring.score_uploads_mode_filled, scoring_sql.MODE_FILLED_COMPARISON),
    (scoring.classify_cohort, scoring_sql.COHORT_PREDICTIONS),
    (scoring.cohort_confusion_matrix, scoring_sql.CONFUSION_MATRIX),
    (scoring.cohort_classification_report, scoring_sql.CLASSIFICATION_REPORT),
    (files.ingest_matrix_csv, files_sql.COLUMN_TOTALS),
    (files.ingest_pvalue_csv, files_sql.TYPED_PVALUES),
    (files.ingest_panel_tsv, files_sql.LABELS),
    (files.ingest_vcf_folder, files_sql.FILE_RECORDS),
    (files.export_filtered_genotypes, files_sql.FILTERED_GENOTYPES),
    (files.build_matrix_from_calls, files_sql.COMMON_VARIANT_MATRICES),
    (filtering.filter_warnings, filtering_sql.CHROMOSOME_WARNINGS),
    (streams.score_uploads_stream, scoring_sql.UPLOAD_OUTCOMES),
    (streams.stream_last_call_upsert, streams_sql.CURRENT_CALLS),
    (streams.stream_evidence_counts, streams_sql.EVIDENCE_COUNTS),
    (streams.stream_daily_intake, streams_sql.DAILY_INTAKE),
    (streams.stream_top_variants, streams_sql.CURRENT_TOP_VARIANTS),
    (streams.stream_variant_statistics, streams_sql.VARIANT_STATISTICS),
]


@pytest.fixture(
    scope="module",
    params=["supplied_tables", "awkward_tables", "scrambled_tables", "empty_tables"],
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently in the shared session and yield their futures, keyed by query."""
    tests = [test for test in request.session.items if test.path == request.path]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query):
        return query(spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(folder, empty_tables, results, query, sql):
    expected = run_sql(sql, folder)
    assert expected.num_rows or folder == empty_tables
    assert_same_rows(results[query].result(), expected)
