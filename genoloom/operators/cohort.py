"""Sample labels, stratified train/test splitting and class weights."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import collect_bounded

TEST_FRACTION = 0.25
SEED = 42
MAX_POPULATIONS = 10_000
SPLIT_BUCKETS = 1024


def get_panel_labels(panel: DataFrame) -> DataFrame:
    """One row per panel sample with its pop, possibly null. Fails on a sample with two different labels."""
    conflict_error = F.raise_error(
        F.format_string("Sample %s has two different labels.", "sample_id")
    )
    label = F.when(F.min("pop") != F.max("pop"), conflict_error).otherwise(F.max("pop"))
    return panel.groupBy("sample_id").agg(label.alias("pop"))


def get_non_null_labels(panel: DataFrame) -> DataFrame:
    """Return the panel samples that have a label, whether or not they are genotyped."""
    return get_panel_labels(panel).filter(F.col("pop").isNotNull())


def get_labelled_samples(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Return sample_id and pop for the samples usable in training: those both genotyped and labelled."""
    return get_non_null_labels(panel).join(
        rows.select("sample_id").distinct(), "sample_id"
    )


def reconcile_samples(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Return every sample in the matrix or panel, with a status explaining whether it is usable in training."""
    genotyped_df = rows.select("sample_id", F.lit(True).alias("genotyped")).distinct()
    labels_df = get_panel_labels(panel).withColumn("listed", F.lit(True))
    status = (
        F.when(F.col("genotyped").isNull(), "not_genotyped")
        .when(F.col("listed").isNull(), "not_in_panel")
        .when(F.col("pop").isNull(), "no_label")
        .otherwise("labelled")
    )
    return genotyped_df.join(labels_df, "sample_id", "full").select(
        "sample_id", status.alias("status"), "pop"
    )


def count_samples_by_population(samples: DataFrame) -> dict[str, int]:
    """Return the number of samples per population, sorted by population code."""
    pop_sizes = collect_bounded(
        samples.groupBy("pop").count(), MAX_POPULATIONS, "populations"
    )
    return dict(
        sorted(zip(pop_sizes["pop"].to_pylist(), pop_sizes["count"].to_pylist()))
    )


def allocate_test_counts(
    pop_sizes: Mapping[str, int], test_fraction: float = TEST_FRACTION
) -> dict[str, int]:
    """Allocate ceil(n * `test_fraction`) test samples by largest remainder, breaking ties by ascending population code."""
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_fraction}."
        )
    n = sum(pop_sizes.values())
    n_test = math.ceil(n * Fraction(str(test_fraction)))
    test_counts = {pop: n_test * size // n for pop, size in pop_sizes.items()}
    pops_by_remainder = sorted(
        pop_sizes, key=lambda pop: (-(n_test * pop_sizes[pop] % n), pop)
    )
    for pop in pops_by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[pop] += 1
    return test_counts


def train_sizes(
    pop_sizes: Mapping[str, int], test_counts: Mapping[str, int]
) -> dict[str, int]:
    """Return the number of training samples per population, omitting populations that have none."""
    return {
        pop: size - test_counts[pop]
        for pop, size in pop_sizes.items()
        if size > test_counts[pop]
    }


def compute_class_weights(pop_sizes: Mapping[str, int]) -> dict[str, float]:
    """Compute balanced class weights: every population has the same total weight and the mean sample weight is 1."""
    n = sum(pop_sizes.values())
    return {pop: n / (len(pop_sizes) * size) for pop, size in pop_sizes.items()}


@dataclass(frozen=True)
class TrainTestSplit:
    """Labelled samples (sample_id, pop, split, pop_test_size) and population sizes, sorted by population code."""

    samples: DataFrame
    sizes: dict[str, int]
    train_sizes: dict[str, int]


def stratified_split(
    samples: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Mark exactly `allocate_test_counts` samples per population as 'test' and the rest as 'train'.

    Samples are selected by a seeded hash of their id, so the split is independent of row order and
    partitioning. To avoid sorting a whole population, counts per hash bucket locate its cutoff bucket,
    and samples are ranked only within buckets.
    """
    sample_hash = F.xxhash64(F.lit(seed), "sample_id")
    bucketed_df = samples.withColumn(
        "bucket", F.pmod(sample_hash, F.lit(SPLIT_BUCKETS))
    )
    bucket_counts = collect_bounded(
        bucketed_df.groupBy("pop", "bucket").count(),
        MAX_POPULATIONS * SPLIT_BUCKETS,
        "population buckets",
    )
    histograms = defaultdict(lambda: np.zeros(SPLIT_BUCKETS, np.int64))
    for row in bucket_counts.to_pylist():
        histograms[row["pop"]][row["bucket"]] = row["count"]
    pop_sizes = {pop: int(histograms[pop].sum()) for pop in sorted(histograms)}
    test_counts = allocate_test_counts(pop_sizes, test_fraction)

    cutoffs = {}
    for pop, histogram in histograms.items():
        cutoff_bucket = int(histogram.cumsum().searchsorted(test_counts[pop]))
        cutoffs[pop] = {
            "bucket": cutoff_bucket,
            "rank": test_counts[pop] - int(histogram[:cutoff_bucket].sum()),
            "places": test_counts[pop],
        }
    cutoff = nested_literal(
        cutoffs, "map<string, struct<bucket: bigint, rank: bigint, places: bigint>>"
    )[F.col("pop")]
    rank = F.row_number().over(
        Window.partitionBy("pop", "bucket").orderBy(sample_hash, "sample_id")
    )
    bucket = F.col("bucket")
    is_test = (bucket < cutoff["bucket"]) | (
        (bucket == cutoff["bucket"]) & (F.col("rank") <= cutoff["rank"])
    )
    split_df = bucketed_df.withColumn("rank", rank).select(
        "sample_id",
        "pop",
        F.when(is_test, "test").otherwise("train").alias("split"),
        cutoff["places"].alias("pop_test_size"),
    )
    return TrainTestSplit(split_df, pop_sizes, train_sizes(pop_sizes, test_counts))
