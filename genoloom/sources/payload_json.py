"""Read and write result payloads as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.sources.storage import literal_path

PAYLOAD_SCHEMA = (
    "upload_id {id_type}, sample_id string, labels array<string>, percentages array<double>, "
    "display_predictions array<struct<category: string, percentage_str: string>>, "
    "dominant_ancestry string, dominant_percentage_str string"
)


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Write payloads as UTF-8 JSON Lines, one line per upload."""
    payloads.write.json(path, encoding="UTF-8")


def read_payloads(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read payloads, failing on any record that does not match the schema."""
    return spark.read.json(
        literal_path(path), PAYLOAD_SCHEMA.format(id_type=id_type), mode="FAILFAST"
    )
