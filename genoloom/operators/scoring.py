"""Score uploaded VCF files and genotype matrix samples with a saved model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.datasets import GenotypeMatrix, SavedModel
from genoloom.functions import vectors
from genoloom.functions.genotypes import INVALID_DOSAGE
from genoloom.functions.uploads import is_call_file, derive_sample_id
from genoloom.functions.variant_ids import clean_id
from genoloom.operators.forest.voting import Forest
from genoloom.operators.matching import get_last_calls
from genoloom.operators.projection import VariantList, match_matrix_columns
from genoloom.operators.reshaping import collect_header, build_sample_vectors
from genoloom.operators.results import top_class
from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import collect_bounded, run_concurrently, broadcast_bounded

MIN_CALLS = 800
MAX_FEATURES = 100_000


class GenotypeEncoding(Enum):
    """Numeric encoding of a genotype call. Each member is a SQL expression over the output of `get_last_calls`.

    A null value is treated as a missing call.
    """

    STRICT = "code"
    UNPHASED = "dosage"
    READABLE_ONLY = f"nullif(code, {INVALID_DOSAGE})"

    @property
    def column(self) -> str:
        """Name of the `gate` output column that holds the calls in this encoding."""
        return f"{self.name.lower()}_calls"


def gate(uploads: DataFrame, calls: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """Validate each upload, adding sample_id, status, match counts and, if accepted, its calls per `GenotypeEncoding`.

    The status is 'bad_file_type', 'damaged_file' (signaled by a call with a null snp_idx), 'too_few_calls' or
    'accepted'. Calls are first deduplicated to the last one per variant, so each array is bounded by the model's
    variant count regardless of file size. Spark prunes encodings that are unused downstream.
    """
    call_aggs = {
        encoding.column: F.expr(
            f"collect_list(struct(snp_idx, {encoding.value} as value))"
        )
        for encoding in GenotypeEncoding
    }
    count_aggs = {"matched_lines": F.sum("n_calls"), "distinct_variants": F.count("*")}
    agg_exprs = [expr.alias(name) for name, expr in {**count_aggs, **call_aggs}.items()]
    calls_by_upload = (
        get_last_calls(calls)
        .groupBy("upload_id")
        .agg(*agg_exprs, F.bool_or(F.isnull("snp_idx")).alias("damaged"))
    )

    is_valid_type = is_call_file(F.col("file_name"))
    is_damaged = F.coalesce("damaged", F.lit(False))
    status = (
        F.when(~is_valid_type, "bad_file_type")
        .when(is_damaged, "damaged_file")
        .when(F.zeroifnull("matched_lines") < min_calls, "too_few_calls")
        .otherwise("accepted")
    )
    return (
        uploads.join(calls_by_upload, "upload_id", "left")
        .withColumns({"sample_id": derive_sample_id(F.col("job_id")), "status": status})
        .withColumns(
            {
                name: F.when(is_valid_type & ~is_damaged, F.zeroifnull(name))
                for name in count_aggs
            }
        )
        .withColumns(
            {
                name: F.when(F.col("status") == "accepted", F.coalesce(name, F.array()))
                for name in call_aggs
            }
        )
    )


def filter_accepted(gated_uploads: DataFrame) -> DataFrame:
    """Return the uploads that passed validation."""
    return gated_uploads.filter(F.col("status") == "accepted")


def build_dense_codes(gated_uploads: DataFrame, variants: VariantList) -> DataFrame:
    """Return each accepted upload's codes in model variant order, with the number of missing calls filled with 0."""
    aligned = variants.align(GenotypeEncoding.STRICT.column)
    n_uncalled = (
        (len(variants) - vectors.count_called(aligned)).cast("int").alias("n_uncalled")
    )
    return filter_accepted(gated_uploads).select(
        "upload_id", "sample_id", n_uncalled, vectors.as_array(aligned).alias("codes")
    )


def build_forest_inputs(
    gated_uploads: DataFrame, variants: VariantList, feature_names: Mapping[int, str]
) -> DataFrame:
    """Return one row per accepted upload and model feature. `feature_names` is keyed by feature_idx."""
    features = F.arrays_zip(
        nested_literal(list(feature_names), "array<bigint>").alias("feature_idx"),
        nested_literal(list(feature_names.values()), "array<string>").alias(
            "feature_name"
        ),
        F.col("features").alias("feature_value"),
    )
    values = variants.align(GenotypeEncoding.STRICT.column)
    projected = variants.project(
        filter_accepted(gated_uploads),
        "upload_id",
        values,
        list(feature_names.values()),
    )
    # Use inline_outer: with inline, Spark infers a filter on the array and computes the projection twice.
    return projected.select("upload_id", F.inline_outer(features)).dropna(
        subset="feature_idx"
    )


def compute_variant_coverage(
    gated_uploads: DataFrame, variants: DataFrame
) -> DataFrame:
    """For each model variant, count the accepted uploads with each genotype code and those with no call.

    `gated_uploads` is read twice, so materialize it first.
    """
    uploads = filter_accepted(gated_uploads)
    n_uploads = uploads.agg(F.count("*")).scalar()
    codes = {"n_0": 0, "n_1": 1, "n_2": 2, "n_unreadable": INVALID_DOSAGE}
    code_counts = (
        uploads.select(F.inline(GenotypeEncoding.STRICT.column))
        .groupBy("snp_idx")
        .agg(
            *(
                F.count_if(F.col("value") == code).alias(name)
                for name, code in codes.items()
            )
        )
    )
    variant_ids = variants.select("snp_idx", clean_id("snp_id").alias("clean_id"))
    counts_by_id = code_counts.join(variant_ids, "snp_idx").drop("snp_idx")
    n_usable = F.expr("n_0 + n_1 + n_2")
    return (
        variant_ids.join(counts_by_id, "clean_id", "left")
        .fillna(0, list(codes))
        .select(
            "snp_idx",
            "clean_id",
            *codes,
            (n_uploads - n_usable - F.col("n_unreadable")).alias("n_uncalled"),
            F.try_divide(n_usable, n_uploads).alias("usable_rate"),
        )
    )


def load_feature_names(model_columns: DataFrame) -> dict[int, str]:
    """Collect the model_columns table into a mapping from feature_idx to feature name."""
    table = collect_bounded(model_columns, MAX_FEATURES, "model columns").sort_by(
        "feature_idx"
    )
    return dict(
        zip(table["feature_idx"].to_pylist(), table["feature_name"].to_pylist())
    )


@dataclass(frozen=True)
class Classifier:
    """A saved model, loaded once and reused to score uploads or samples."""

    model: SavedModel
    variants: VariantList
    forest: Forest
    inputs: list[str]

    @classmethod
    def load(cls, model: SavedModel) -> Classifier:
        """Load the variant list with its scalers and components, the model columns and the forest."""

        def load_forest() -> tuple[Forest, list[str]]:
            feature_names = load_feature_names(model.columns)
            forest = Forest.load(model.nodes, listed=feature_names)
            return forest, [
                feature_names[feature_idx] for feature_idx in forest.feature_ids
            ]

        variants, forest_and_inputs = run_concurrently(
            model.nodes.sparkSession,
            lambda: VariantList.load(model.variants),
            load_forest,
        )
        return cls(model, variants, *forest_and_inputs)

    def values(
        self,
        encoding: GenotypeEncoding = GenotypeEncoding.STRICT,
        fill_values: np.ndarray | None = None,
    ) -> Column:
        """Return a gated upload's packed values per model variant. Without `fill_values`, missing calls count as 0."""
        aligned = self.variants.align(encoding.column)
        if fill_values is None:
            return aligned
        return vectors.fill_missing(
            aligned, broadcast_bounded(self.variants.spark, fill_values, "fill values")
        )

    def classify_uploads(
        self,
        gated_uploads: DataFrame,
        values: Column | str,
        output_col: str = "probabilities",
    ) -> DataFrame:
        """Add the class probabilities predicted from `values`. Probabilities are null for rejected uploads."""
        projected = self.variants.project(
            gated_uploads, "upload_id", values, self.inputs
        )
        return self.forest.vote(
            projected, "upload_id", F.col("features"), output_col
        ).drop("features")

    def compare(
        self, uploads: DataFrame, default_values: Column, alternative_values: Column
    ) -> DataFrame:
        """Classify accepted uploads from `alternative_values`, alongside the population predicted from `default_values`."""
        with_values = uploads.select(
            "upload_id",
            default_values.alias("default"),
            alternative_values.alias("other"),
        )
        with_change_counts = with_values.withColumn(
            "n_changed", vectors.count_changed("default", "other")
        )
        scored = self.classify_uploads(
            self.classify_uploads(with_change_counts, "other"),
            "default",
            "default_probabilities",
        )
        return scored.withColumn("top", top_class()).select(
            "upload_id",
            "n_changed",
            F.col("top.pop").alias("dominant_pop"),
            F.col("top.percentage").alias("dominant_pct"),
            top_class("default_probabilities")["pop"].alias("default_pop"),
        )

    def classify_samples(self, matrix: GenotypeMatrix) -> DataFrame:
        """Predict class probabilities for every sample in a matrix. Missing values and columns count as 0."""
        header = collect_header(
            match_matrix_columns(self.model.variants, matrix.columns)
        )
        samples = build_sample_vectors(matrix.rows, header)
        column_indices = self.variants.places_in(header["clean_id"])
        projected = self.variants.project(
            samples, "sample_id", "dosages", self.inputs, column_indices
        ).drop("dosages")
        return self.forest.vote(projected, "sample_id", F.col("features")).drop(
            "features"
        )
