"""Per-chromosome CSV files of association p-values."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.plans.staging import create_local_dataframe
from genoloom.sources.delimited import (
    CSV_OPTIONS,
    ChromosomeFiles,
    read_fields,
    split_header,
    require_no_line_breaks,
)

log = logging.getLogger(__name__)


def _resolve_column_index(header: list[str], column: str | int) -> int:
    if isinstance(column, bool) or not isinstance(column, (str, int)):
        raise TypeError(
            f"Choose a column by name or by 0-based position, not by {column!r}."
        )
    if column in header:
        return header.index(column)
    if column in range(len(header)):
        return column
    raise ValueError(f"There is no column {column!r} among {header}.")


@dataclass(frozen=True)
class PValueColumns:
    """Source columns for the variant id and p-value, each given by name or 0-based index."""

    snp_id: str | int = 2
    p_value: str | int = "P_Value"


def _read_with_shared_header(
    spark: SparkSession,
    files: ChromosomeFiles,
    chroms: list[int],
    columns: PValueColumns,
) -> DataFrame:
    """Read the files of chromosomes that share the same header."""
    header = split_header(files.header_lines[chroms[0]])
    snp_id, p_value = (
        F.col(f"field_{_resolve_column_index(header, c)}")
        for c in (columns.snp_id, columns.p_value)
    )
    return read_fields(spark, [files.paths[chrom] for chrom in chroms], header).select(
        files.chrom.alias("chrom"),
        F.nullif(snp_id, F.lit("")).alias("snp_id"),
        p_value.alias("p_value"),
    )


def read_pvalue_csv(
    spark: SparkSession, path: str, chrom: int, columns: PValueColumns = PValueColumns()
) -> DataFrame:
    """Read one file as chrom, snp_id and p_value, leaving p_value as a string."""
    return _read_with_shared_header(
        spark, ChromosomeFiles.single(spark, path, chrom), [chrom], columns
    )


def read_pvalue_csvs(
    spark: SparkSession,
    template: str,
    chroms: Iterable[int] | None = None,
    columns: PValueColumns = PValueColumns(),
    skip_unfit: bool = False,
) -> DataFrame:
    """Read the files at `template` (`{}` is the chromosome) as chrom, snp_id and a string p_value.

    Columns are resolved against each file's own header, and a missing column raises an error. With
    `skip_unfit`, that chromosome is skipped with a warning instead, unless no file has the required columns.
    """
    files = ChromosomeFiles.from_template(spark, template, chroms)
    chroms_by_header = defaultdict(list)
    for chrom, line in files.header_lines.items():
        chroms_by_header[line].append(chrom)
    scans, errors = [], []
    for chrom_group in chroms_by_header.values():
        try:
            scans.append(_read_with_shared_header(spark, files, chrom_group, columns))
        except ValueError as error:
            if not skip_unfit:
                raise ValueError(
                    f"In the p-values of chromosomes {chrom_group}: {error}"
                ) from error
            log.warning(
                "Skipping the p-values of chromosomes %s: %s", chrom_group, error
            )
            errors.append(error)
    if scans:
        return reduce(DataFrame.unionByName, scans)
    if errors:
        raise errors[0]
    return create_local_dataframe(spark, [], "chrom int, snp_id string, p_value string")


def write_pvalue_csvs(pvalues: DataFrame, folder: str) -> str:
    """Write chrom, pos, snp_id and p_value in the filter job's input format, and return the path template."""
    fields = require_no_line_breaks(pvalues).select(
        F.col("chrom").alias("chromosome"),
        F.col("chrom").alias("CHROM"),
        F.col("pos").alias("POS"),
        F.col("snp_id").alias("SNP"),
        F.col("p_value").alias("P_Value"),
    )
    fields.hint("rebalance", "chromosome").write.partitionBy("chromosome").csv(
        folder, **CSV_OPTIONS
    )
    return f"{folder}/chromosome={{}}"
