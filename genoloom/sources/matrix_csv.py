"""Wide genotype CSV: a header of variant ids followed by one line per sample.

These files have far more fields than a DataFrame can have columns, and may contain duplicate ids, so they are
read and written as text lines. A matrix is written as a folder of part files, each with its own header so that it
is a valid standalone CSV, or optionally as a single file. Dosages are read as text or as packed vectors, which only
hold integers. If `call_within` is set, estimated dosages are converted with `vectors.to_hard_calls` and then packed.
A field containing a line break, or a line with more cells than its header, raises an error. Each sample must have at
most one line per chromosome.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.datasets import SCHEMAS, GenotypeMatrix
from genoloom.functions import vectors
from genoloom.functions.text import (
    FIRST_FIELD_PATTERN,
    count_cells,
    first_csv_field,
    quote_csv,
    unquote_csv,
    strip_prefix_bytes,
)
from genoloom.operators.reshaping import has_text_dosages
from genoloom.plans.shaping import (
    nested_literal,
    limit_arrow_batch_size,
    repartition_if_needed,
)
from genoloom.plans.staging import create_local_dataframe, broadcast_bounded
from genoloom.sources.delimited import ChromosomeFiles, split_header
from genoloom.sources.storage import literal_path, write_text_file

# Block number for a file that is not specific to one chromosome.
ALL_CHROMOSOMES = 0
# Target size of a chromosome's CSV part files. The minimum line count amortizes the cost of repeating the header.
PART_CELLS = 64 * 2**20
MIN_PART_LINES = 256
_IDS_PER_SEGMENT = 4096


def _format_header_line(snp_ids: list[str]) -> str:
    if invalid_ids := [
        snp_id for snp_id in snp_ids if snp_id and ("\n" in snp_id or "\r" in snp_id)
    ]:
        raise ValueError(
            f"A field of a delimited file must not hold a line break: {invalid_ids[0]!r}"
        )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(["", *snp_ids])
    return buffer.getvalue()


def _format_data_line(rows: DataFrame) -> Column:
    fields = (
        F.col("dosages")
        if has_text_dosages(rows)
        else vectors.map_batches(vectors.to_fields, "dosages", "string")
    )
    return F.concat(quote_csv(F.col("sample_id")), fields).alias("line")


def write_matrix_csv(
    sample_vectors: DataFrame, snp_ids: list[str], path: str, single_file: bool = False
) -> None:
    """Write one CSV line per (sample_id, dosages) row, with `snp_ids` as the header.

    See `write_text_file` for how `single_file` output is written.
    """
    limit_arrow_batch_size(sample_vectors.sparkSession)
    header = broadcast_bounded(
        sample_vectors.sparkSession, _format_header_line(snp_ids), "header text"
    )

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first := list(islice(batches, 1)):
            yield from chain(
                [pa.record_batch({"line": [header.value]})], first, batches
            )

    def format_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in vectors.split_into_slices(batch)
        ):
            cells = (
                chunk["dosages"]
                if pa.types.is_string(chunk["dosages"].type)
                else vectors.to_fields(chunk["dosages"])
            )
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(chunk["field"], cells, "")}
            )

    rows = sample_vectors.select(
        quote_csv(F.col("sample_id")).alias("field"), "dosages"
    )
    if single_file:
        write_text_file(
            header.value, rows.mapInArrow(format_lines, "line string"), path
        )
    else:
        lines = rows.mapInArrow(
            lambda batches: prepend_header(format_lines(batches)), "line string"
        )
        lines.write.option("maxRecordsPerFile", 0).text(path)


def _build_header_lines(columns: DataFrame) -> DataFrame:
    """Build one header `line` per chromosome, first concatenating short segments in parallel."""

    def concat_ordered(order_by: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_by, "line")))["line"], ""
        ).alias("line")

    fields = columns.withColumn(
        "line", F.concat(F.lit(","), quote_csv(F.coalesce("snp_id", F.lit(""))))
    )
    segments = fields.groupBy(
        "chrom", F.expr(f"col_no div {_IDS_PER_SEGMENT}").alias("segment")
    ).agg(concat_ordered("col_no"))
    return segments.groupBy("chrom").agg(concat_ordered("segment"))


def write_chromosome_csvs(matrix: GenotypeMatrix, folder: str) -> str:
    """Write a separate CSV for each chromosome that has columns, and return the path template.

    Headers are built on the executors and replicated to each partition in the same shuffle as the data lines.
    """
    limit_arrow_batch_size(matrix.rows.sparkSession)
    tagged = matrix.columns.selectExpr("chrom", "true AS is_column").union(
        matrix.rows.selectExpr("chrom", "false")
    )
    shapes = tagged.groupBy("chrom").agg(
        F.count_if("is_column").alias("width"), F.count_if(~F.col("is_column"))
    )
    part_ranges, n_parts = {}, 0
    for chrom, width, n_rows in sorted(shapes.filter("width > 0").collect()):
        part_ranges[chrom] = {
            "first": n_parts,
            "count": n_rows // max(MIN_PART_LINES, PART_CELLS // width) + 1,
        }
        n_parts += part_ranges[chrom]["count"]
    part_range = nested_literal(
        part_ranges, "map<string, struct<first: int, count: int>>"
    )[F.col("chrom").cast("string")]

    part_ids = F.explode(
        F.sequence(part_range["first"], part_range["first"] + part_range["count"] - 1)
    ).alias("part")
    headers = _build_header_lines(matrix.columns).select(
        "chrom", part_ids, F.lit(False).alias("is_data"), "line"
    )
    rows = repartition_if_needed(
        matrix.rows.filter(F.col("chrom").isin(*part_ranges)), "chrom", "sample_id"
    )
    data = rows.select(
        "chrom",
        part_range["first"] + F.pmod(F.hash("sample_id"), part_range["count"]),
        F.lit(True),
        _format_data_line(rows),
    )
    lines = (
        headers.union(data)
        .repartitionById(max(1, n_parts), "part")
        .sortWithinPartitions("chrom", "is_data")
    )
    lines.select("chrom", "line").write.option("maxRecordsPerFile", 0).partitionBy(
        "chrom"
    ).text(folder)
    return f"{folder}/chrom={{}}"


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_data_lines`, but for `write_chromosome_csvs` output, where only headers start with a comma."""
    line = F.col("value")
    lines = spark.read.text(literal_path(folder), recursiveFileLookup=True).filter(
        ~line.startswith(",")
    )
    chrom = (
        F.regexp_extract("_metadata.file_path", "chrom=(-?[0-9]+)/[^/]*$", 1)
        .cast("int")
        .alias("chrom")
    )
    fields = strip_prefix_bytes(line, F.octet_length(first_csv_field(line))).alias(
        "fields"
    )
    return lines.select(
        unquote_csv(first_csv_field(line)).alias("sample_id"), chrom, fields
    )


def read_data_lines(spark: SparkSession, files: ChromosomeFiles) -> DataFrame:
    """Read the data lines as sample_id, chrom and `fields` (the unparsed cells, each prefixed with a comma).

    A line that starts like a header must match one of the known headers. A mismatch means the part files
    have inconsistent columns, and fails the read.
    """
    if not files.paths:
        return create_local_dataframe(
            spark, [], "sample_id string, chrom int, fields string"
        )
    line = F.col("value")
    first_field = first_csv_field(line)
    index_names = [
        re.match(FIRST_FIELD_PATTERN, header)[1]
        for header in files.header_lines.values()
    ]
    header_hashes = [
        hashlib.sha256(header.encode()).hexdigest()
        for header in files.header_lines.values()
    ]
    header_error = F.raise_error(
        F.concat(F.lit("Unexpected header line in "), "_metadata.file_path")
    )
    is_header = F.when(~first_field.isin(*index_names), False).when(
        F.sha2(line, 256).isin(*header_hashes), True
    )
    has_unclosed_quote = first_field.startswith('"') & ~first_field.rlike(
        '^"(?:[^"]++|"")*+"'
    )
    quote_error = F.raise_error(
        F.concat(
            F.lit("A sample id has a line break or an unclosed quote: "), first_field
        )
    )
    return (
        spark.read.text(list(files.paths.values()))
        .filter(F.when(line == "", False).otherwise(~is_header.otherwise(header_error)))
        .select(
            F.when(has_unclosed_quote, quote_error)
            .otherwise(unquote_csv(first_field))
            .alias("sample_id"),
            files.chrom.alias("chrom"),
            strip_prefix_bytes(line, F.octet_length(first_field)).alias("fields"),
        )
    )


def _parse_dosages(call_within: float | None) -> Column:
    if call_within is not None and not 0 <= call_within <= 0.5:
        raise ValueError(
            f"call_within must lie between 0 and 0.5, not at {call_within}."
        )

    def parse_fields(fields: pa.Array) -> pa.Array:
        return vectors.from_fields(fields, call_within)

    return vectors.map_batches(parse_fields, "fields", "binary")


def _parse_header_columns(
    spark: SparkSession, header_lines: dict[int, str]
) -> DataFrame:
    blocks = [
        pa.schema(
            {"chrom": pa.int32(), "col_no": pa.int32(), "snp_id": pa.string()}
        ).empty_table()
    ]
    for chrom, line in header_lines.items():
        snp_ids = split_header(line)[1:]
        blocks.append(
            pa.table(
                [np.full(len(snp_ids), chrom), np.arange(len(snp_ids)), snp_ids],
                schema=blocks[0].schema,
            )
        )
    return create_local_dataframe(
        spark, pa.concat_tables(blocks), SCHEMAS["matrix_columns"]
    )


def _read_matrix(
    spark: SparkSession,
    files: ChromosomeFiles,
    as_text: bool,
    call_within: float | None,
) -> GenotypeMatrix:
    limit_arrow_batch_size(spark)
    cells = F.col("fields") if as_text else _parse_dosages(call_within)
    n_cells = count_cells(F.col("dosages")) if as_text else F.octet_length("dosages")
    parsed = read_data_lines(spark, files).withColumn("dosages", cells)
    widths = {
        str(chrom): len(split_header(line)) - 1
        for chrom, line in files.header_lines.items()
    }
    has_valid_width = (
        n_cells
        <= nested_literal(widths, "map<string, int>")[F.col("chrom").cast("string")]
    )
    error_template = "Sample %s has more cells than the header has ids. Does the header lack a field for the sample ids?"
    dosages = F.when(has_valid_width, F.col("dosages")).otherwise(
        F.raise_error(F.format_string(error_template, "sample_id"))
    )
    rows = parsed.select("sample_id", "chrom", dosages.alias("dosages"))
    return GenotypeMatrix(_parse_header_columns(spark, files.header_lines), rows)


def read_matrix_csv(
    spark: SparkSession,
    path: str,
    chrom: int = ALL_CHROMOSOMES,
    as_text: bool = False,
    call_within: float | None = None,
) -> GenotypeMatrix:
    """Read a wide CSV file, or a folder of part files, as a matrix with the single block `chrom`."""
    return _read_matrix(
        spark, ChromosomeFiles.single(spark, path, chrom), as_text, call_within
    )


def read_chromosome_csvs(
    spark: SparkSession,
    template: str,
    chroms: Iterable[int] | None = None,
    as_text: bool = False,
    call_within: float | None = None,
) -> GenotypeMatrix:
    """Read the wide CSVs at `template` (`{}` is the chromosome) as one matrix. Defaults to all chromosomes."""
    return _read_matrix(
        spark,
        ChromosomeFiles.from_template(spark, template, chroms),
        as_text,
        call_within,
    )
