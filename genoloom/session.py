"""SparkSession builder with defaults tuned for this library."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; every job also runs in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Genotypes compress to under two bits per cell, so even small partitions are expensive to process.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let each task keep only the top N rows per chromosome before the shuffle; the default threshold is 1000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Keep one writer open per chromosome in each task, so partitioned writes avoid sorting all rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # A training run compiles a few hundred small plans, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let Python workers reuse memory for temporary numpy arrays instead of allocating new pages for each.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    # Use RocksDB because the per-upload aggregation state eventually exceeds the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Saves about 50 ms per Python task. Local only: a cluster's temp directories may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("genoloom").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
