"""Schemas and containers for the tables shared between jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

AUTOSOMES = tuple(range(1, 23))

SCHEMAS = {
    "matrix_columns": "chrom int, col_no int, snp_id string",
    "matrix_rows": "sample_id string, chrom int, dosages array<tinyint>",
    "variant_pvalues": "chrom int, pos bigint, snp_id string, p_value string",
    "sample_panel": "sample_id string, pop string, super_pop string, gender string",
    "populations": "pop string, display_name string",
    "uploads": "upload_id bigint, job_id string, file_name string, received_at timestamp",
    "vcf_lines": "upload_id bigint, line_no bigint, line_text string",
    "model_variants": (
        "snp_idx bigint, snp_id string, chunk_no int, mean_dosage double, std_dosage double, "
        "loadings array<double>, mode_dosage int"
    ),
    "model_columns": "feature_idx bigint, feature_name string",
    "model_nodes": (
        "node_id bigint, tree_no int, is_root boolean, feature_idx bigint, threshold double, "
        "left_id bigint, right_id bigint, leaf_probs array<struct<pop: string, prob: double>>"
    ),
}


@dataclass(frozen=True)
class GenotypeMatrix:
    """A samples-by-variants matrix, split into one block of columns per chromosome.

    `columns` is the header: chrom, col_no (0-based, contiguous) and the raw snp_id. Columns are ordered by
    (chrom, col_no) and their ids need not be unique.

    `rows` holds at most one row per sample_id and chrom. Its `dosages` are alternate allele counts indexed
    by col_no, as an array or as a packed vector (see `genoloom.functions.vectors`). A cell is missing if
    it is null, if it is past the end of the list, or if the sample has no row for the chromosome.
    For filtering and writing only, `dosages` may also be a string of comma-prefixed cells, which may be fractional.
    """

    columns: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class SavedModel:
    """A trained classifier stored as three tables.

    `variants` is the ordered variant list with each variant's scaler parameters and component loadings, and
    optionally its imputation value from training. `columns` names the forest's features, and `nodes` holds the trees.
    """

    variants: DataFrame
    columns: DataFrame
    nodes: DataFrame
