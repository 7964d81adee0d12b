"""Cleaning and parsing variant ids of the form chrom:pos:ref:alt."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that CSV exports leave around an id.
ID_PADDING = "'\" "


def clean_id(snp_id: Column | str) -> Column:
    """Strip leading and trailing quotes and spaces from the id."""
    return F.btrim(snp_id, F.lit(ID_PADDING))


def normalize_chrom(chrom: Column | str) -> Column:
    """Remove every lower-case 'chr' from the chromosome name, so that chr1 matches 1."""
    return F.replace(chrom, F.lit("chr"), F.lit(""))


def site_of(clean: Column | str) -> Column:
    """Parse a cleaned id into a struct of chrom, pos, ref and alt strings, or null unless it has exactly four parts."""
    parts = F.split(clean, ":")
    site = F.struct(
        normalize_chrom(parts[0]).alias("chrom"),
        parts[1].alias("pos"),
        parts[2].alias("ref"),
        parts[3].alias("alt"),
    )
    return F.when(F.size(parts) == 4, site)
