"""Column expressions for upload names, file types and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_kind(file_name: Column) -> Column:
    """Classify a file name as 'vcf', 'vcf_gz', 'no_file' or 'other' by its case-sensitive extension."""
    return (
        F.when(file_name.isNull() | (file_name == ""), "no_file")
        .when(file_name.endswith(".vcf"), "vcf")
        .when(file_name.endswith(".vcf.gz"), "vcf_gz")
        .otherwise("other")
    )


def is_call_file(file_name: Column) -> Column:
    """Whether the name ends in .vcf or .vcf.gz; never null."""
    return file_kind(file_name).isin("vcf", "vcf_gz")


def derive_sample_id(job_id: Column) -> Column:
    """Derive the display id of an upload's sample. It truncates the job id, so it may not be unique."""
    return F.concat(F.lit("user_"), F.substring(job_id, 1, 8))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def percent_text(percentage: Column) -> Column:
    """Format a percentage with exactly two decimals, e.g. '7.50%'."""
    return F.concat(F.format_number(percentage, 2), F.lit("%"))
