"""Query plan and session tuning helpers that preserve parallelism and avoid redundant per-row computation."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Unlike the core count, it is known before executors start."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def by_default(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.unset(setting)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to `BATCH_BYTES`, unless the session already sets a limit.

    By default, a batch of wide rows can reach 64 MB. Its temporary arrays take several times that, and each Python
    worker retains the memory. The limit stays set because DataFrames are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def union_for_arrow(*dfs: DataFrame) -> DataFrame:
    """Union by name for Arrow transfer, filling missing array columns with empty arrays and other columns with null.

    Writing consecutive null arrays to an Arrow batch takes quadratic time.
    """
    array_types = {
        name: dtype
        for df in dfs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    }
    padded_dfs = (
        df.withColumns(
            {
                name: F.array().cast(dtype)
                for name, dtype in array_types.items()
                if name not in df.columns
            }
        )
        for df in dfs
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        padded_dfs,
    )


def repartition_if_needed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file scan by `partition_cols` only if it has too few splits to use the available cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def build_range_filter(
    keys_df: DataFrame, key_col: str, max_ranges: int = 32
) -> Column:
    """Build a pushdown predicate of at most `max_ranges` ranges that covers every integer key in `keys_df`.

    Keys are grouped into a bounded number of buckets, and the ranges exclude the widest gaps between buckets.
    """
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key_col, max(0, (max_key - min_key).bit_length() - 12)).alias(
        "cell"
    )
    bucket_ranges = sorted(
        row[1:]
        for row in keys_df.dropna(subset=key_col)
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    gaps = [
        (left[1], right[0])
        for left, right in zip(bucket_ranges, bucket_ranges[1:])
        if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [min_key, *(bound for gap in widest_gaps for bound in gap), max_key]
    return reduce(
        operator.or_,
        (
            F.col(key_col).between(low, high)
            for low, high in zip(bounds[::2], bounds[1::2])
        ),
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    When Spark pushes down a filter on a derived column, it duplicates the column's expression for every
    reference. The filter cannot be pushed below a generator, so an expensive split or match runs once per row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
