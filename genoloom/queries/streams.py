"""Streaming queries that read the tables as file sources.

Each query processes all available data and returns its stored result. When rerun with the same `output`, it
resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.jobs.scoring import Scorer
from genoloom.operators.counting import COUNT_COLUMNS
from genoloom.operators.results import DETAIL_COLUMNS
from genoloom.plans.staging import new_staging_path
from genoloom.sources.tables import Tables
from genoloom.streaming import cohort, uploads


def score_uploads_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score each call file exactly once as it arrives, resuming after a restart.

    `genoloom.streaming.folders.score_arriving_files` does the same for a folder that call files are moved into.
    """
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "scores")
    scorer = Scorer.load(tables.model, tables.read("populations"))
    return (
        uploads.score_arriving_uploads(tables.stream("uploads"), tables, scorer, output)
        .catch_up()
        .drop(*DETAIL_COLUMNS)
    )


def stream_last_call_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest call for each upload and variant as lines arrive."""
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "calls")
    return uploads.upsert_last_calls(
        tables.stream("vcf_lines"), tables.read("model_variants"), output
    ).catch_up()


def stream_evidence_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally track whether each call file has enough matching calls to be scored."""
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "evidence")
    return uploads.track_call_counts(
        tables.stream("vcf_lines"), tables.read("model_variants"), output
    ).catch_up()


def stream_daily_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count incoming uploads by day and file type."""
    upload_stream = Tables(spark, folder).stream("uploads")
    return uploads.track_daily_uploads(
        upload_stream, output or new_staging_path(spark, "intake")
    ).catch_up()


def stream_top_variants(
    spark: SparkSession, folder: str, n: int = 500, output: str | None = None
) -> DataFrame:
    """Maintain the `n` variants with the lowest p-values per autosome as association results arrive."""
    pvalue_stream = Tables(spark, folder).stream("variant_pvalues")
    return cohort.track_top_variants(
        pvalue_stream, n, output or new_staging_path(spark, "top-variants")
    ).catch_up()


def stream_variant_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the imputation and scaling statistics as newly genotyped samples arrive."""
    tables = Tables(spark, folder)
    output = output or new_staging_path(spark, "statistics")
    job = cohort.track_variant_statistics(
        tables.stream("matrix_rows"), tables.read("sample_panel"), output
    )
    return job.catch_up().drop(*COUNT_COLUMNS)
