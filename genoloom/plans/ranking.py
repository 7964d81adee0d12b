"""Distributed ranking and row indexing that avoid large single-task sorts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.plans.joins import lookup_join
from genoloom.plans.staging import create_local_dataframe, materialize

PARTIAL_RANK_BUCKETS = 128


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Each input partition emits its top `n` rows per group. These are partially ranked in `PARTIAL_RANK_BUCKETS`
    buckets, so the final ranking processes at most `PARTIAL_RANK_BUCKETS * n` rows per group regardless of
    group size. Spark applies the per-partition limit only if `n` is within the session's
    `spark.sql.optimizer.windowGroupLimitThreshold`, which `build_session` increases. Partial ranking is skipped
    if `max_group_size` is given and is at most `PARTIAL_RANK_BUCKETS * n`.
    """

    def filter_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if max_group_size is not None and max_group_size <= PARTIAL_RANK_BUCKETS * n:
        return filter_top_n(df, group_col)
    partial_top_n = filter_top_n(
        df.withColumn("_heat", F.spark_partition_id() % PARTIAL_RANK_BUCKETS),
        group_col,
        "_heat",
    )
    return filter_top_n(partial_top_n.drop("_heat", rank_col), group_col)


def add_row_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str
) -> DataFrame:
    """Add a global 0-based row index ordered by (`group_col`, `order_col`), for a few groups such as chromosomes.

    Each group is indexed independently and offset by the row count of the preceding groups. `df` is read a
    second time for those counts, so materialize it if it is expensive to compute.
    """

    def compute_offset(current_group: Column) -> Column:
        preceding_groups = F.filter(
            "sizes", lambda group: group[group_col] < current_group[group_col]
        )
        return F.aggregate(
            preceding_groups["count"],
            F.lit(0).cast("bigint"),
            lambda total, count: total + count,
        )

    group_sizes = (
        df.groupBy(group_col)
        .count()
        .agg(F.collect_list(F.struct(group_col, "count")).alias("sizes"))
    )
    offsets = group_sizes.select(
        F.map_from_arrays(
            F.col("sizes")[group_col], F.transform("sizes", compute_offset)
        )
    ).scalar()
    local_index = (
        F.row_number().over(Window.partitionBy(group_col).orderBy(order_col)) - 1
    )
    return df.withColumn(index_col, local_index).withColumn(
        index_col, offsets[F.col(group_col)] + F.col(index_col)
    )


def add_group_row_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str
) -> tuple[DataFrame, dict[int, int]]:
    """Add a 0-based row index per group, ordered by the unique `order_col`, and also return the group sizes.

    `group_col` must be a low-cardinality integer column. Range partitioning spreads even a single group over many
    tasks. Rows are indexed within each partition, then offset by their group's row count in earlier partitions.
    The number of offsets collected is roughly the number of partitions plus the number of groups.
    """
    sorted_df = df.repartitionByRange(group_col, order_col).sortWithinPartitions(
        group_col, order_col
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_task": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    group_sizes, offsets = Counter(), []
    for key, partition_id, min_index, count in sorted(
        indexed_df.groupBy(group_col, "_task")
        .agg(F.min(index_col), F.count("*"))
        .collect()
    ):
        offsets.append(
            {
                group_col: key,
                "_task": partition_id,
                "_shift": group_sizes[key] - min_index,
            }
        )
        group_sizes[key] += count
    offset_lookup = create_local_dataframe(
        df.sparkSession, offsets, f"{group_col} int, _task int, _shift bigint"
    )
    with_offsets = lookup_join(
        indexed_df, offset_lookup, [group_col, "_task"], lookup_bytes=64 * len(offsets)
    )
    return with_offsets.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
        "_task", "_shift"
    ), dict(group_sizes)
