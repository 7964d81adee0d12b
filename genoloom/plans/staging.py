"""Helpers for staging intermediate results, bounded collects and broadcasts, and concurrent Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 6
MAX_BROADCAST_BYTES = 512 * 2**20
# Multiplier for the size limits on collects and broadcast variables. Increase it on machines with spare memory.
HEADROOM_SETTING = "spark.genoloom.headroom"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="genoloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_stable_staging_path(spark: SparkSession, prefix: str, source: str) -> str:
    """Return a deterministic path under the checkpoint directory for the given `prefix` and `source`."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def apply_headroom(spark: SparkSession, limit: int) -> int:
    """Scale `limit` by the session's `spark.genoloom.headroom` multiplier."""
    return int(limit * float(spark.conf.get(HEADROOM_SETTING, "1")))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a table that does not grow with samples or uploads, such as a header, to the driver.

    Raises ValueError if the row count exceeds `max_rows` times the headroom, instead of truncating or exhausting memory.
    """
    max_rows = min(apply_headroom(df.sparkSession, max_rows), 2**31 - 2)
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"Found more than {max_rows:,} {description}. Raise {HEADROOM_SETTING} to allow more."
        )
    return table


def _size_in_bytes(value: Any) -> int:
    if isinstance(value, (dict, list, tuple)):
        return sum(
            map(_size_in_bytes, value.values() if isinstance(value, dict) else value)
        )
    return len(value) if isinstance(value, str) else value.nbytes


def broadcast_bounded(spark: SparkSession, value: Any, description: str) -> Broadcast:
    """Broadcast arrays, strings or nested collections of them, raising ValueError if they exceed the size limit."""
    if (size := _size_in_bytes(value)) > apply_headroom(spark, MAX_BROADCAST_BYTES):
        raise ValueError(
            f"Every executor would get {size:,} bytes of {description}. Raise {HEADROOM_SETTING} to allow it."
        )
    return spark.sparkContext.broadcast(value)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]] | pa.Table, schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if isinstance(rows, pa.Table) and len(rows):
        return spark.createDataFrame(rows.combine_chunks(), struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows or [], to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
