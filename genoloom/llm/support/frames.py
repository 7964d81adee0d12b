"""DataFrame helpers for row keys, materialization, shard sizing and skew-tolerant group aggregates."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.plans.staging import new_staging_path, get_checkpoint_dir
from genoloom.sources.storage import store

NUM_SALTS = 64
_MIN_TASK_BYTES = 2**20
# Spark's default batch sizes suit small rows. With an array of token ids per row they use hundreds of MB per task.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of `spark` plus `SMALL_BATCH_CONF`, leaving the caller's session unchanged.

    A reused session may list application-level settings, which cannot be modified per session and are skipped.
    The checkpoint directory is one of them, so it is set on the application first.
    """
    get_checkpoint_dir(spark)
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | SMALL_BATCH_CONF).items():
        is_spark_conf = key.startswith("spark.") and not key.startswith(
            "spark.genoloom."
        )
        if inherited_conf.get(key) != value and (
            new_session.conf.isModifiable(key) or not is_spark_conf
        ):
            new_session.conf.set(key, value)
    return new_session


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Return a non-null row key that sorts by id (nulls last), then by content hash."""
    row_id = F.col(id_column).cast("bigint")
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(content_column).alias("variant"),
    )


def alias_passthrough_columns(df: DataFrame) -> tuple[list[Column], list[Column]]:
    """Return projections that alias all columns to avoid name collisions, and restore them. Pruning still applies."""
    quoted = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    aliased = [column.alias(f"carried_{index}") for index, column in enumerate(quoted)]
    return aliased, [
        F.col(f"carried_{index}").alias(name) for index, name in enumerate(df.columns)
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` with `value` evaluated once, however often the lambdas in `body` reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once into a compressed staging table on shared storage, so that it survives executor loss."""
    return store(df, new_staging_path(df.sparkSession, label), compression="zstd")


def count_shards(
    docs: DataFrame, shard_bytes: int, row_bytes: Column | None = None
) -> int:
    """Return a shard count for `docs` that limits each shard to about `shard_bytes` and keeps all cores busy.

    Row size defaults to the byte length of `text`; pass `row_bytes` to override it.
    """
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length("text") if row_bytes is None else row_bytes)
        ).first()[0]
        or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        1, -(-total_bytes // shard_bytes), min(n_cores, total_bytes // _MIN_TASK_BYTES)
    )


class _PickleByValueWrapper:
    """A wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("int")


def aggregate_with_salts(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key`, adding the `salts` bitmask that `salted_join_summary` requires."""
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(spread_by))
    return rows.groupBy(key).agg(*aggregates, F.bit_or(salt_bit).alias("salts"))


def salted_join_summary(
    rows: DataFrame, summary: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their key's summary, salting by `spread_by` to distribute hot keys across tasks.

    A summary row is replicated only for the salts that occur with its key, so rare keys add no overhead. Both join
    inputs use plain shuffles, which lets adaptive query execution split any partitions that are still skewed.
    """
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    salted_summary = summary.withColumn("salt", F.explode(salts)).drop("salts")
    return (
        rows.withColumn("salt", _salt(spread_by))
        .join(salted_summary.hint("merge"), [key, "salt"], how)
        .drop("salt")
    )


def with_summary(
    rows: DataFrame,
    key: str,
    spread_by: str,
    *aggregates: Column,
    having: Column | str = "true",
) -> DataFrame:
    """Add per-key aggregates to rows, keeping keys that satisfy `having`. A skew-tolerant alternative to a window."""
    return salted_join_summary(
        rows,
        aggregate_with_salts(rows, key, spread_by, *aggregates).filter(having),
        key,
        spread_by,
    )
