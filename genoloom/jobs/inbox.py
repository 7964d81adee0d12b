"""Inbox job: incrementally score the pending call files in a folder and report which ones have been processed.

The inbox is emptied between runs, so file names can be reused. Each upload is therefore identified by its path, size
and modification time. The job never deletes input files; it only lists the ones that are safe to delete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.uploads import is_call_file
from genoloom.jobs.scoring import Scorer, ScoringSettings
from genoloom.operators.results import OUTCOME_SCHEMA
from genoloom.plans.staging import materialize
from genoloom.sources.batches import add_batch, read_batches
from genoloom.sources.call_files import list_uploads, read_lines
from genoloom.sources.tables import Tables

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
_STORED_OUTCOME_SCHEMA = (
    f"{OUTCOME_SCHEMA.format(id_type='string')}, job_id string, file_name string"
)


@dataclass(frozen=True)
class InboxRun:
    """Result of a run: the stored `outcomes` of all runs, the `uri` of each `handled` file, and the new file count."""

    outcomes: DataFrame
    handled: DataFrame
    n_new: int


def drain_inbox(
    spark: SparkSession,
    inbox: str,
    model_folder: str,
    output_folder: str,
    populations: DataFrame | None = None,
    settings: ScoringSettings = ScoringSettings(),
    files_per_batch: int = FILES_PER_BATCH,
) -> InboxRun:
    """Append a result, rejection or read error to `outcomes` in `output_folder` for each unprocessed call file.

    Files with other extensions are neither read nor listed. Outcomes are committed in batches of about
    `files_per_batch`, and a file counts as handled only once its outcome is stored, so an interrupted run can be
    safely restarted. Concurrent runs on the same output are not supported.
    """
    path = Tables(spark, output_folder).path("outcomes")
    fingerprint = F.md5(F.concat_ws(" ", "uri", "size", "modified_ns"))
    inbox_files = (
        list_uploads(spark, inbox)
        .filter(is_call_file(F.col("file_name")))
        .withColumn("job_id", fingerprint)
    )
    existing_outcomes = read_batches(spark, path, _STORED_OUTCOME_SCHEMA)
    pending_files = materialize(
        inbox_files.join(existing_outcomes, "job_id", "left_anti")
    )
    if n_new := pending_files.count():
        scorer = Scorer.load(Tables(spark, model_folder).model, populations, settings)
        first_batch_id = existing_outcomes.agg(F.max("batch_id") + 1).first()[0] or 0
        n_batches = -(-n_new // files_per_batch)
        for batch_idx in range(n_batches):
            uploads = pending_files.filter(
                F.pmod(F.xxhash64("job_id"), F.lit(n_batches)) == batch_idx
            )
            outcomes = scorer.outcomes(uploads, read_lines(uploads))
            enriched_outcomes = outcomes.join(
                uploads.select("upload_id", "job_id", "file_name"), "upload_id"
            )
            add_batch(enriched_outcomes, path, first_batch_id + batch_idx)
    log.info("Stored the outcomes of %d new files in %s.", n_new, path)
    outcomes = read_batches(spark, path, _STORED_OUTCOME_SCHEMA)
    return InboxRun(
        outcomes, inbox_files.join(outcomes, "job_id", "left_semi").select("uri"), n_new
    )
