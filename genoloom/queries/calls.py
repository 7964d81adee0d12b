"""Queries that profile uploaded VCF records and match them against the saved model's variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.operators import matching, records, results, scoring
from genoloom.operators.matching import SiteMatcher
from genoloom.operators.projection import VariantList
from genoloom.operators.scoring import GenotypeEncoding
from genoloom.plans.staging import (
    run_concurrently,
    materialize,
    new_staging_path,
    get_stable_staging_path,
)
from genoloom.sources.storage import replace_table
from genoloom.sources.tables import Tables


def _build_matcher(tables: Tables) -> SiteMatcher:
    return SiteMatcher(tables.read("model_variants"))


def _gate_uploads(tables: Tables) -> DataFrame:
    return scoring.gate(
        tables.read("uploads"), _build_matcher(tables).calls(tables.vcf_lines)
    )


def split_alt_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Split multi-allelic records into one row per alternate allele, with a normalized variant id."""
    return records.explode_alleles(Tables(spark, folder).vcf_lines)


def genotype_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the genotype formats in each upload and the records that cannot be encoded as a dosage."""
    return records.count_genotype_formats(Tables(spark, folder).vcf_lines)


def multisample_vcf_genotypes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write genotypes from VCF files with any number of samples in long format, as input for a new matrix."""
    genotypes = records.explode_sample_genotypes(Tables(spark, folder).vcf_lines)
    return Tables(spark, output or new_staging_path(spark, "genotypes")).write(
        "genotypes", genotypes
    )


def approx_distinct_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the shape of a matrix built from all VCF files, as site and file counts per chromosome."""
    return records.estimate_matrix_shape(Tables(spark, folder).vcf_lines)


def model_variant_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """List the saved model's allele pairs at each genomic position."""
    return matching.build_position_lookup(Tables(spark, folder).read("model_variants"))


def vcf_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each VCF file's lines by match outcome to help diagnose low match rates."""
    tables = Tables(spark, folder)
    return _build_matcher(tables).audit(tables.vcf_lines)


def match_upload_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Match VCF lines to the saved model's variants and encode their genotypes."""
    tables = Tables(spark, folder)
    return _build_matcher(tables).calls(tables.vcf_lines)


def match_calls_by_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Match each call to the first variant id containing its site, and flag differences from the exact match."""
    tables = Tables(spark, folder)
    matcher = _build_matcher(tables)
    substring_matches = matcher.named_by_substring(
        matcher.calls(tables.vcf_lines)
    ).withColumnRenamed("snp_idx", "exact_idx")
    is_mismatch = (F.col("named_idx") != F.col("exact_idx")).alias("misnamed")
    return substring_matches.select(
        "upload_id", "line_no", "exact_idx", "named_idx", "named_id", is_mismatch
    )


def last_call_per_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate calls by file and variant, keeping the last call and flagging conflicts."""
    return matching.get_last_calls(match_upload_calls(spark, folder)).drop("dosage")


def allele_mismatch_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions where uploaded alleles differ from the model's, suggesting allele swaps or another genome build."""
    tables = Tables(spark, folder)
    return _build_matcher(tables).mismatches(tables.vcf_lines)


def evidence_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each upload's file type and call count, and write the results partitioned by status."""
    validation_results = _gate_uploads(Tables(spark, folder)).select(
        "upload_id", "status", "matched_lines", "distinct_variants"
    )
    return Tables(spark, output or new_staging_path(spark, "gate")).write(
        "verdicts", validation_results, "status"
    )


def align_upload_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Align each accepted upload's calls to the model's variant list as a dense vector."""
    tables = Tables(spark, folder)
    gated_uploads, variants = run_concurrently(
        spark,
        lambda: _gate_uploads(tables),
        lambda: VariantList.load(tables.model.variants),
    )
    return scoring.build_dense_codes(gated_uploads, variants)


def project_upload_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale and project each accepted upload with the saved transforms to produce the forest's input features."""
    tables = Tables(spark, folder)
    gated_uploads, variants, feature_names = run_concurrently(
        spark,
        lambda: _gate_uploads(tables),
        lambda: VariantList.load(tables.read("model_variants")),
        lambda: scoring.load_feature_names(tables.read("model_columns")),
    )
    return scoring.build_forest_inputs(gated_uploads, variants, feature_names)


def model_variant_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model variant's coverage across accepted uploads, showing which are mostly zero-filled."""
    tables = Tables(spark, folder)
    gated_uploads = materialize(
        _gate_uploads(tables).select("status", GenotypeEncoding.STRICT.column)
    )
    return scoring.compute_variant_coverage(
        gated_uploads, tables.read("model_variants")
    )


def explain_rejected_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the reason and user-facing message for each rejected upload, overwriting any previous output."""
    tables = Tables(spark, folder)
    output = output or get_stable_staging_path(spark, "rejections", folder)
    rejected = results.build_rejections(
        _gate_uploads(tables), tables.read("model_variants").count()
    )
    return replace_table(rejected, output, "rejections.parquet")
