"""Append-only tables with one `batch_id=N` partition per batch, stored as plain Parquet that any tool can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.plans.staging import create_local_dataframe
from genoloom.sources.storage import exists, literal_path, publishing


def batch_path(path: str, batch_id: int) -> str:
    """Return a batch's partition path in the table at `path`. If the partition exists, the batch is complete."""
    return f"{path}/batch_id={batch_id}"


def add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a new batch atomically, without listing or modifying earlier batches."""
    with publishing(rows.sparkSession, batch_path(path, batch_id)) as temp_path:
        rows.write.parquet(temp_path)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(literal_path(path))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Read one batch, or return an empty DataFrame if it does not exist."""
    return _read_parquet(spark, batch_path(path, batch_id), schema)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches, including the batch_id partition column."""
    return _read_parquet(spark, path, f"{schema}, batch_id bigint")
