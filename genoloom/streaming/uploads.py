"""Streaming jobs for incoming uploads and their lines.

None of these jobs uses a watermark, so late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.uploads import file_kind, is_call_file, utc_date
from genoloom.jobs.scoring import LatestScorer, Scorer
from genoloom.operators.matching import SiteMatcher
from genoloom.operators.results import OUTCOME_SCHEMA
from genoloom.operators.scoring import MIN_CALLS
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import build_range_filter
from genoloom.sources.tables import Tables
from genoloom.streaming.runner import StreamJob, track_running_totals


def score_arriving_uploads(
    uploads: DataFrame, tables: Tables, scorer: Scorer | LatestScorer, path: str
) -> StreamJob:
    """Score each incoming upload once. All of its lines must already be in `tables.vcf_lines`."""

    def score_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        upload_ids = batch.filter(is_call_file(F.col("file_name"))).select("upload_id")
        # The range predicates are pushed down, so the scan skips the lines between a late upload and recent ones.
        candidate_lines = tables.vcf_lines.filter(
            build_range_filter(upload_ids, "upload_id")
        )
        lines = lookup_join(
            candidate_lines, upload_ids, ["upload_id"], salt_by=["line_no"]
        )
        return scorer.outcomes(batch, lines)

    return StreamJob(
        uploads, path, OUTCOME_SCHEMA.format(id_type="bigint"), score_batch
    )


def upsert_last_calls(lines: DataFrame, variants: DataFrame, path: str) -> StreamJob:
    """Keep the call with the highest line_no per upload and variant, regardless of arrival order.

    The output table is the only state, since a state store would duplicate every call indefinitely. Each batch appends
    its own deduplicated calls without reading earlier batches; reads select the highest line_no across all batches.
    """
    matcher = SiteMatcher(variants)

    def deduplicate_calls(calls: DataFrame) -> DataFrame:
        code = F.max_by("code", "line_no").alias("code")
        return calls.groupBy("upload_id", "snp_idx").agg(
            F.max("line_no").alias("line_no"), code
        )

    schema = "upload_id bigint, snp_idx bigint, line_no bigint, code int"
    return StreamJob(
        lines,
        path,
        schema,
        lambda batch, batch_id: deduplicate_calls(matcher.calls(batch)),
        deduplicate_calls,
    )


def track_call_counts(
    lines: DataFrame, variants: DataFrame, path: str, min_calls: int = MIN_CALLS
) -> StreamJob:
    """Track each upload's running line, record and call counts, and whether it has reached `min_calls`."""
    totals = (
        SiteMatcher(variants)
        .audit(lines)
        .select(
            "upload_id",
            "n_lines",
            F.expr("n_lines - n_header - n_short").alias("n_records"),
            F.col("n_matched").alias("matched_lines"),
            (F.col("n_matched") >= min_calls).alias("enough"),
        )
    )
    return track_running_totals(totals, ["upload_id"], path)


def track_daily_uploads(uploads: DataFrame, path: str) -> StreamJob:
    """Track upload counts by UTC day and file kind."""
    day = utc_date(F.col("received_at")).alias("received_day")
    totals = uploads.groupBy(day, file_kind(F.col("file_name")).alias("file_kind")).agg(
        F.count("*").alias("n_uploads")
    )
    return track_running_totals(totals, ["received_day", "file_kind"], path)
