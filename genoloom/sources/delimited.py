"""Shared CSV and TSV reader utilities: quoting, header parsing and per-chromosome file discovery."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from genoloom.functions.text import require_single_line
from genoloom.sources.storage import (
    absolute_uri,
    exists,
    glob_paths,
    read_first_line,
    literal_path,
)

# Standard CSV quoting, with no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark stores the raw line in this column when its field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_ragged_line"


def split_header(line: str, separator: str = ",") -> list[str]:
    """Split a header line into fields, unquoted but otherwise unchanged."""
    fields = next(csv.reader([f"{line}\n"], delimiter=separator))
    if fields and fields[-1].endswith("\n"):
        raise ValueError(
            f"The header field {fields[-1][:80]!r} has a line break or an unclosed quote."
        )
    return fields


def require_no_line_breaks(df: DataFrame) -> DataFrame:
    """Add a check that fails on any string containing a line break, which would be read back as two records."""
    return df.withColumns(
        {
            name: require_single_line(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


@dataclass(frozen=True)
class ChromosomeFiles:
    """One delimited text file, or folder of part files, per chromosome.

    `chrom` evaluates to each row's chromosome when applied to a scan of `paths`.
    """

    paths: dict[int, str]
    header_lines: dict[int, str]
    chrom: Column

    @classmethod
    def single(cls, spark: SparkSession, path: str, chrom: int) -> ChromosomeFiles:
        """Create an instance from a single file, which must exist and have a header."""
        if not exists(spark, path):
            raise FileNotFoundError(path)
        header = read_first_line(spark, path)
        if header is None:
            raise ValueError(f"{path} has no header line.")
        return cls({chrom: literal_path(path)}, {chrom: header}, F.lit(chrom))

    @classmethod
    def from_template(
        cls, spark: SparkSession, template: str, chroms: Iterable[int] | None
    ) -> ChromosomeFiles:
        """Find non-empty files matching `template`, where `{}` is one of `chroms`, or any number if that is None."""
        if "{}" not in template:
            raise ValueError(
                f"The path template {template!r} has no {{}} for the chromosome."
            )
        template_parts = re.sub(r"^[^/]*/+", "/", absolute_uri(spark, template)).split(
            quote("{}")
        )
        pattern = "(-?[0-9]+)".join(map(re.escape, template_parts))
        if chroms is None:
            matches = (
                re.search(pattern, absolute_uri(spark, path))
                for path in glob_paths(spark, template)
            )
            chroms = sorted({int(match[1]) for match in matches if match})
        paths = {chrom: template.replace("{}", str(chrom)) for chrom in chroms}
        header_lines = {
            chrom: read_first_line(spark, path)
            for chrom, path in paths.items()
            if exists(spark, path)
        }
        header_lines = {
            chrom: line for chrom, line in header_lines.items() if line is not None
        }
        chrom_col = F.regexp_extract("_metadata.file_path", pattern, 1).cast("int")
        return cls(
            {chrom: literal_path(paths[chrom]) for chrom in header_lines},
            header_lines,
            chrom_col,
        )


def read_fields(
    spark: SparkSession, paths: list[str], header: list[str], separator: str = ","
) -> DataFrame:
    """Read the data rows of delimited files with the given `header` as string columns field_0, field_1, etc.

    Each line is one record, which keeps the files splittable. A line break inside quotes produces a line with the wrong
    field count and an unbalanced quote. Reading any field of such a line raises an error.
    """
    positional_names = [f"field_{index}" for index in range(len(header))]
    # Using the header's names lets Spark validate each part file against them, but it rejects duplicate names.
    has_unique_names = all(header) and len(
        {name.lower() for name in header} - {_CORRUPT_RECORD_COLUMN}
    ) == len(header)
    names = [
        *(header if has_unique_names else positional_names),
        _CORRUPT_RECORD_COLUMN,
    ]
    schema = StructType([StructField(name, StringType()) for name in names])
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "columnPruning": False,
    }
    lines = spark.read.options(**options).csv(
        paths, schema, sep=separator, enforceSchema=not has_unique_names, **CSV_OPTIONS
    )
    line = F.col(_CORRUPT_RECORD_COLUMN)
    sep_pattern = re.escape(separator)
    has_unbalanced_quote = (F.regexp_count(line, F.lit('"')) % 2 == 1) & line.rlike(
        f'(^|{sep_pattern})"|"({sep_pattern}|$)'
    )
    error = F.raise_error(
        F.concat(F.lit("A field has a line break or an unclosed quote: "), line)
    )
    fields = (
        F.when(has_unbalanced_quote, error).otherwise(F.col(name)).alias(name)
        for name in positional_names
    )
    return lines.toDF(*positional_names, _CORRUPT_RECORD_COLUMN).select(*fields)
