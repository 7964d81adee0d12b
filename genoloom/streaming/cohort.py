"""Streaming jobs for association results and newly genotyped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.operators import counting
from genoloom.operators.cohort import get_non_null_labels
from genoloom.operators.filtering import check_budget, lowest_pvalues, top_variants
from genoloom.sources.batches import read_batch
from genoloom.streaming.runner import StreamJob, track_running_totals


def track_top_variants(pvalues: DataFrame, n: int, path: str) -> StreamJob:
    """Track each autosome's `n` lowest-p variants, merging each batch's top `n` with only the previous snapshot."""
    check_budget(n)
    schema = "chrom int, p_rank int, snp_id string, p_value double"

    def merge_top_variants(batch: DataFrame, batch_id: int) -> DataFrame:
        previous_snapshot = read_batch(batch.sparkSession, path, batch_id - 1, schema)
        return lowest_pvalues(
            top_variants(batch, n).union(previous_snapshot), n, largest_group=2 * n
        )

    def get_latest_snapshot(stored: DataFrame) -> DataFrame:
        return stored.filter(
            F.col("batch_id") == stored.agg(F.max("batch_id")).scalar()
        )

    return StreamJob(pvalues, path, schema, merge_top_variants, get_latest_snapshot)


def _with_statistics(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "n_called": counting.n_called(),
            "mode_dosage": counting.mode_dosage(),
            "called_mean": counting.dosage_sum() / counting.n_called(),
            "called_std": counting.scale(),
        }
    )


def track_variant_statistics(
    matrix_rows: DataFrame, panel: DataFrame, path: str
) -> StreamJob:
    """Track each variant's running genotype counts, mode, mean and standard deviation over labelled samples.

    The state is three counters per variant, regardless of the number of samples.
    """
    labelled_rows = matrix_rows.join(
        get_non_null_labels(panel).select("sample_id"), "sample_id"
    )
    return track_running_totals(
        _with_statistics(counting.count_genotypes(labelled_rows)),
        counting.VARIANT_KEYS,
        path,
    )
