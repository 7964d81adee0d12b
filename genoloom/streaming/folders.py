"""Score call files as they are moved into a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.jobs.scoring import LatestScorer, Scorer
from genoloom.operators.results import OUTCOME_SCHEMA
from genoloom.plans.staging import materialize
from genoloom.sources import call_files
from genoloom.sources.batches import add_batch, batch_path, read_batch, read_batches
from genoloom.sources.raw_files import FILE_ENTRY_SCHEMA
from genoloom.sources.storage import exists
from genoloom.streaming.runner import StreamJob


def score_arriving_files(
    spark: SparkSession,
    call_folder: str,
    scorer: Scorer | LatestScorer,
    path: str,
    files_per_batch: int = 1000,
) -> StreamJob:
    """Write one outcome to `path` per new file path under `call_folder`. Files must be complete before being moved in.

    Spark's file source skips empty and hidden files, so they never trigger a batch. A rate source therefore emits one
    heartbeat row per trigger, which prompts a scan for those files. They are recorded under the batch id before
    scoring, so a replayed batch processes the same files and later batches exclude them.
    """
    skipped_log_path = f"{path}/_overlooked"
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    file_stream = call_files.stream_files(spark, call_folder, files_per_batch)

    def record_skipped_files(batch_id: int) -> None:
        recorded_files = read_batches(spark, skipped_log_path, FILE_ENTRY_SCHEMA)
        new_files = materialize(
            call_files.list_skipped_files(spark, call_folder).join(
                recorded_files, "uri", "left_anti"
            )
        )
        if not new_files.isEmpty():
            add_batch(new_files, skipped_log_path, batch_id)

    def score_batch(batch: DataFrame, batch_id: int) -> DataFrame | None:
        if (
            not exists(spark, batch_path(skipped_log_path, batch_id))
            and not batch.filter("uri IS NULL").isEmpty()
        ):
            record_skipped_files(batch_id)
        files = batch.filter("uri IS NOT NULL").unionByName(
            read_batch(spark, skipped_log_path, batch_id, FILE_ENTRY_SCHEMA)
        )
        uploads = call_files.files_to_uploads(files, call_folder)
        return (
            None
            if uploads.isEmpty()
            else scorer.outcomes(uploads, call_files.read_lines(uploads))
        )

    stream = file_stream.unionByName(heartbeat.select(), allowMissingColumns=True)
    return StreamJob(stream, path, OUTCOME_SCHEMA.format(id_type="string"), score_batch)
