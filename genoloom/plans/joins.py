"""Fact-to-lookup joins that choose a strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_SETTING = "spark.genoloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
SALT_BUCKETS = 32
_BYTES_PER_FIELD = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, configured by `spark.genoloom.broadcastBytes`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of `df` by scanning its rows instead of using optimizer statistics."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str] = (),
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join that tolerates skew in `facts`.

    A lookup within the broadcast threshold is broadcast, which avoids shuffling `facts`. A larger one uses a
    sort-merge join, salted into `SALT_BUCKETS` buckets by a hash of the `salt_by` columns. Omit `salt_by` only
    if the join key cannot be skewed. Pass `lookup_bytes` if the size is already known.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_bytes(lookup)
    if lookup_bytes <= get_broadcast_limit(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(on), how)
    if not salt_by:
        return facts.join(lookup.hint("merge"), list(on), how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*salt_by), F.lit(SALT_BUCKETS))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
