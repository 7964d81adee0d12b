"""Parsing and encoding the GT entry of a VCF sample field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for any genotype other than 0/0, 0/1, 1/0 and 1/1.
INVALID_DOSAGE = -1


def extract_genotype(format_field: Column, sample_field: Column) -> Column:
    """Return the sample field's value for the first GT key in FORMAT, or null if there is none."""
    gt_position = F.array_position(F.split(format_field, ":"), "GT").cast("int")
    is_gt_first = F.substring_index(format_field, ":", 1) == "GT"
    return F.when(is_gt_first, F.substring_index(sample_field, ":", 1)).otherwise(
        F.get(F.split(sample_field, ":"), gt_position - 1)
    )


def _genotype_to_dosage(gt: Column) -> Column:
    return F.when(gt == "0/0", 0).when(gt.isin("0/1", "1/0"), 1).when(gt == "1/1", 2)


def genotype_code(gt: Column) -> Column:
    """Return the alternate allele count, or -1 for unsupported genotypes (phased, missing, haploid, 1/2)."""
    return _genotype_to_dosage(gt).otherwise(INVALID_DOSAGE)


def unphased_dosage(gt: Column) -> Column:
    """Return the alternate allele count, treating '|' as '/', or null for unsupported genotypes."""
    return _genotype_to_dosage(F.replace(gt, F.lit("|"), F.lit("/")))
