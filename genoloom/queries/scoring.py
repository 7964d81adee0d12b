"""Queries that apply the saved model to uploads and cohort samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.jobs.scoring import Scorer, ScoringSettings, score
from genoloom.operators import cohort, evaluation, results, scaling
from genoloom.operators.auditing import validate_model
from genoloom.operators.counting import count_genotypes
from genoloom.operators.projection import match_matrix_columns
from genoloom.operators.reshaping import collect_header
from genoloom.operators.scoring import Classifier, GenotypeEncoding
from genoloom.plans.staging import run_concurrently, new_staging_path
from genoloom.sources.payload_json import read_payloads, write_payloads
from genoloom.sources.populations import get_default_populations
from genoloom.sources.storage import exists
from genoloom.sources.tables import Tables


def _score_uploads(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the accepted uploads with their class probabilities, and the class display names."""
    tables = Tables(spark, folder)
    scorer = Scorer.load(tables.model, tables.read("populations"))
    return scorer.scored(tables.read("uploads"), tables.vcf_lines), scorer.names


def _store_outcomes(
    spark: SparkSession, folder: str, output: str | None, settings: ScoringSettings
) -> DataFrame:
    tables = Tables(spark, folder)
    scorer = Scorer.load(tables.model, tables.read("populations"), settings)
    outcomes = score(
        tables.read("uploads"),
        tables.vcf_lines,
        scorer,
        output or new_staging_path(spark, "scores"),
    )
    return outcomes.drop(*results.DETAIL_COLUMNS)


def score_uploads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score every upload and store its dominant population or rejection reason.

    `genoloom.jobs.scoring.score_files` runs the same job on a folder of plain and gzip call files.
    """
    return _store_outcomes(spark, folder, output, ScoringSettings())


def score_uploads_by_substring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reproduce substring-matched scores by assigning each call to the first variant id that contains its site."""
    return _store_outcomes(
        spark, folder, output, ScoringSettings(name_by_substring=True)
    )


def upload_class_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted upload's percentage for every population in the model."""
    return results.explode_class_percentages(*_score_uploads(spark, folder))


def upload_ranked_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ranked ancestry table shown to each user, excluding negligible populations."""
    return results.build_ranked_breakdown(*_score_uploads(spark, folder))


def scored_population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a scoring run: how often each population is dominant, and its mean percentage across uploads."""
    return results.summarize_populations(*_score_uploads(spark, folder))


def export_prediction_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each scored upload's result as a JSON document for the results page, and read them back."""
    path = f"{output or new_staging_path(spark, 'scores')}/payloads.json"
    write_payloads(results.build_payloads(*_score_uploads(spark, folder)), path)
    return read_payloads(spark, path)


def score_uploads_unphased(spark: SparkSession, folder: str) -> DataFrame:
    """Score with phased genotypes parsed as unphased and unparseable ones as 0, and compare with default scoring."""
    tables = Tables(spark, folder)
    return Scorer.load(tables.model).compare(
        tables.read("uploads"), tables.vcf_lines, GenotypeEncoding.UNPHASED
    )


def score_uploads_mode_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Score with missing dosages imputed with the cohort mode, as in training, and compare with default scoring."""
    tables = Tables(spark, folder)
    counts = count_genotypes(
        tables.matrix.rows, cohort.get_non_null_labels(tables.read("sample_panel"))
    )
    columns = match_matrix_columns(tables.model.variants, tables.matrix.columns)
    scorer, modes = run_concurrently(
        spark,
        lambda: Scorer.load(tables.model),
        lambda: collect_header(scaling.fit_modes(columns, counts)),
    )
    fill_values = scorer.classifier.variants.fills_from(modes)
    return scorer.compare(
        tables.read("uploads"),
        tables.vcf_lines,
        GenotypeEncoding.READABLE_ONLY,
        fill_values,
    )


def classify_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved model to every genotyped sample, to predict missing labels and detect possible mislabelling."""
    tables = Tables(spark, folder)
    predictions = (
        Classifier.load(tables.model)
        .classify_samples(tables.matrix)
        .withColumn("top", results.top_class())
    )
    labelled = predictions.join(
        cohort.get_panel_labels(tables.read("sample_panel")), "sample_id", "left"
    )
    return labelled.selectExpr(
        "sample_id",
        "pop",
        "top.pop as predicted_pop",
        "top.percentage as predicted_pct",
    )


def cohort_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved model's confusion matrix on the labelled cohort."""
    return evaluation.confusion_matrix(classify_cohort(spark, folder))


def cohort_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved model on the labelled cohort: accuracy, and precision, recall and F1 by population."""
    return evaluation.classification_report(classify_cohort(spark, folder))


def audit_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a saved model before use, listing anything that scoring would silently zero, ignore or never reach.

    `folder` may be a model folder and is not modified. Falls back to the built-in names without a populations table.
    """
    tables = Tables(spark, folder)
    has_names = exists(spark, tables.path("populations"))
    return validate_model(
        tables.model,
        tables.read("populations") if has_names else get_default_populations(spark),
    )
