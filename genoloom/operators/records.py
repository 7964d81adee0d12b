"""Parse call-file lines into records.

All operators take a DataFrame of upload_id, line_no and line_text. They work row by row or use partial
aggregation, so a whole-genome upload is processed by as many tasks as it has input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.genotypes import (
    genotype_code,
    extract_genotype,
    unphased_dosage,
)
from genoloom.functions.variant_ids import normalize_chrom
from genoloom.plans.joins import lookup_join
from genoloom.plans.shaping import with_columns_no_pushdown
from genoloom.plans.staging import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"
# 0-based indices of the parsed fields. A record has at least one sample field.
CHROM = 0
POS = 1
REF = 3
ALT = 4
FORMAT = 8
FIRST_SAMPLE = 9
# 2**14 buckets give a standard error of about 0.8%.
SKETCH_BITS = 14


def is_header() -> Column:
    """Check whether the untrimmed line starts with '#'."""
    return F.col("line_text").startswith("#")


def strip_whitespace(line_col: str = "line_text") -> Column:
    """Strip whitespace from both ends. Trimming scans the whole line, so check its first and last bytes beforehand."""
    first_byte, last_byte = (
        F.substring(F.col(line_col).cast("binary"), pos, 1) for pos in (1, -1)
    )
    is_trimmed = F.least(first_byte, last_byte) > F.lit(b" ")
    return F.when(is_trimmed, F.col(line_col)).otherwise(
        F.btrim(line_col, F.lit(ASCII_WHITESPACE))
    )


def has_sample_field(text: Column) -> Column:
    """Check whether a stripped line has the ten fields required for a record, without splitting it."""
    return F.substring_index(text, "\t", FIRST_SAMPLE) != text


def split_fields(text: Column, all_samples: bool = False) -> Column:
    """Split a stripped line into fields. Sample fields after the first are left unsplit unless `all_samples` is set."""
    return F.split(text, "\t", -1 if all_samples else FIRST_SAMPLE + 2)


def allele_columns() -> dict[str, Column]:
    """Return expressions for ref, the unsplit alt and the first sample's gt, read from the `fields` column."""
    ref, alt, format_field, sample = (
        F.get("fields", idx) for idx in (REF, ALT, FORMAT, FIRST_SAMPLE)
    )
    return {"ref": ref, "alt": alt, "gt": extract_genotype(format_field, sample)}


def _with_named_fields(split_df: DataFrame) -> DataFrame:
    fields = F.col("fields")
    parsed_df = split_df.withColumns(
        {
            "chrom": normalize_chrom(fields[CHROM]),
            "pos": fields[POS],
            **allele_columns(),
        }
    )
    return parsed_df.drop("line_text")


def parse_records(lines: DataFrame, all_samples: bool = False) -> DataFrame:
    """Filter lines to records, replacing line_text with fields, chrom, pos, ref, alt and gt."""
    split_df = with_columns_no_pushdown(
        lines.filter(~is_header()), fields=split_fields(strip_whitespace(), all_samples)
    )
    return _with_named_fields(split_df.filter(F.size("fields") > FIRST_SAMPLE))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_records`, but keep non-record lines with null in all parsed columns."""
    split_df = with_columns_no_pushdown(
        lines, fields=F.when(~is_header(), split_fields(strip_whitespace()))
    )
    return _with_named_fields(
        split_df.withColumn(
            "fields", F.when(F.size("fields") > FIRST_SAMPLE, F.col("fields"))
        )
    )


def explode_alleles(lines: DataFrame) -> DataFrame:
    """Explode records to one row per alternate allele, each with its own variant id."""
    records = parse_records(lines).withColumn("alleles", F.split("alt", ","))
    return records.select(
        "*", F.posexplode_outer("alleles").alias("place", "allele")
    ).select(
        "upload_id",
        "line_no",
        (F.col("place") + 1).alias("allele_no"),
        F.size("alleles").alias("n_alleles"),
        F.concat_ws(":", "chrom", "pos", "ref", "allele").alias("snp_id"),
    )


def count_genotype_formats(lines: DataFrame) -> DataFrame:
    """Count records by upload and raw GT string, and add each string's genotype code."""
    gt_counts = (
        parse_records(lines)
        .groupBy("upload_id", "gt")
        .agg(F.count("gt").alias("n_records"))
    )
    code = genotype_code(F.col("gt")).alias("code")
    return gt_counts.filter(F.col("n_records") > 0).select(
        "upload_id", "gt", code, "n_records"
    )


def explode_sample_genotypes(lines: DataFrame) -> DataFrame:
    """Explode records to one row per sample column, taking sample names from the upload's first #CHROM line."""
    header_lines = lines.filter(F.col("line_text").startswith("#CHROM"))
    first_headers = header_lines.groupBy("upload_id").agg(
        F.min_by("line_text", "line_no").alias("header")
    )
    headers = first_headers.select(
        "upload_id",
        split_fields(strip_whitespace("header"), all_samples=True).alias("names"),
    )
    joined_df = lookup_join(
        lines, materialize(headers), ["upload_id"], "left", salt_by=["line_no"]
    )

    sample_fields = F.slice("fields", FIRST_SAMPLE + 1, F.size("fields"))
    samples = (
        parse_records(joined_df, all_samples=True)
        .withColumns(
            {
                "snp_id": F.concat_ws(":", "chrom", "pos", "ref", "alt"),
                "format": F.col("fields")[FORMAT],
            }
        )
        .select("*", F.posexplode(sample_fields).alias("place", "sample_field"))
        .withColumn("gt", extract_genotype(F.col("format"), F.col("sample_field")))
    )
    return samples.select(
        "upload_id",
        "line_no",
        (F.col("place") + 1).alias("sample_no"),
        F.get("names", F.col("place") + FIRST_SAMPLE).alias("sample_name"),
        "chrom",
        "snp_id",
        unphased_dosage(F.col("gt")).alias("dosage"),
    )


def estimate_matrix_shape(lines: DataFrame) -> DataFrame:
    """Count records per chromosome, and estimate its distinct sites and uploads with mergeable HyperLogLog sketches."""

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))

    alleles = parse_records(lines).select(
        "*", F.posexplode(F.split("alt", ",")).alias("place", "allele")
    )
    return alleles.groupBy("chrom").agg(
        F.count_if(F.col("place") == 0).alias("n_records"),
        estimate_distinct(F.xxhash64("pos", "ref", "allele")).alias("approx_sites"),
        estimate_distinct(F.col("upload_id")).alias("approx_uploads"),
    )
