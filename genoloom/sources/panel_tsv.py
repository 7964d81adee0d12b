"""Read and write the label panel, a TSV file that maps each sample to its population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.sources.delimited import (
    CSV_OPTIONS,
    read_fields,
    split_header,
    require_no_line_breaks,
)
from genoloom.sources.storage import exists, read_first_line, literal_path

# Required source columns, mapped to their output names.
PANEL_COLUMNS = {"sample": "sample_id", "pop": "pop"}


def read_panel_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the panel as sample_id and pop. Other columns are ignored, and empty fields become null."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    header = split_header(read_first_line(spark, path) or "", "\t")
    if missing_columns := [name for name in PANEL_COLUMNS if name not in header]:
        raise ValueError(
            f"The panel {path} lacks the columns {missing_columns}; it has {header}."
        )
    return read_fields(spark, [literal_path(path)], header, "\t").select(
        *(
            F.nullif(f"field_{header.index(source_name)}", F.lit("")).alias(output_name)
            for source_name, output_name in PANEL_COLUMNS.items()
        )
    )


def write_panel_tsv(panel: DataFrame, path: str) -> None:
    """Write the panel as TSV with a header. Nulls are written as empty fields."""
    require_no_line_breaks(panel).withColumnRenamed("sample_id", "sample").write.csv(
        path, sep="\t", **CSV_OPTIONS
    )
