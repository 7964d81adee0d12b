"""Match call-file lines to the sites of a model's variants.

A *call* is a record with a GT and an allele that matches a model site. Only the first matching allele
is used, and it resolves to the variant with the lowest snp_idx at that site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.genotypes import genotype_code, unphased_dosage
from genoloom.functions.variant_ids import normalize_chrom, clean_id, site_of
from genoloom.operators.records import (
    ASCII_WHITESPACE,
    FIRST_SAMPLE,
    allele_columns,
    has_sample_field,
    is_header,
    split_fields,
    strip_whitespace,
)
from genoloom.plans.joins import lookup_join, measure_bytes
from genoloom.plans.shaping import with_columns_no_pushdown

OUTCOME_COLUMNS = [
    "n_header",
    "n_short",
    "n_other_position",
    "n_other_alleles",
    "n_no_gt",
    "n_matched",
]
# Length of the position prefix used as the join key for substring match candidates.
_POSITION_KEY_LENGTH = 12


def get_model_sites(variants: DataFrame) -> DataFrame:
    """Return snp_idx, clean_id, chrom, pos and the 'ref:alt' pair for each model variant that has a site."""
    sites = with_columns_no_pushdown(
        variants.withColumn("clean_id", clean_id("snp_id")), site=site_of("clean_id")
    )
    pair = F.concat_ws(":", "site.ref", "site.alt").alias("pair")
    return sites.filter(F.col("site").isNotNull()).select(
        "snp_idx", "clean_id", "site.chrom", "site.pos", pair
    )


def build_position_lookup(variants: DataFrame) -> DataFrame:
    """Build a lookup table with one row per model position, listing its allele pairs."""
    return (
        get_model_sites(variants)
        .groupBy("chrom", "pos")
        .agg(
            F.sort_array(F.collect_set("pair")).alias("allele_pairs"),
            F.count("*").alias("n_variants"),
            F.min("snp_idx").alias("first_idx"),
        )
    )


def _allele_pairs(prefix: Column, suffix: Column) -> Column:
    """Wrap each ALT allele in `prefix` and `suffix`. Tab is a safe delimiter because fields cannot contain one."""
    separator = F.concat(suffix, F.lit("\t"), prefix)
    return F.split(
        F.concat(prefix, F.replace("alt", F.lit(","), separator), suffix), "\t"
    )


class SiteMatcher:
    """Joins lines to a model's variants, measuring the lookup size only once."""

    def __init__(self, variants: DataFrame):
        self.variants = variants
        # Each lookup table below stores an id at most twice: in full, and split into components.
        self.lookup_bytes = 2 * measure_bytes(variants.select("snp_idx", "snp_id"))

    def _join(
        self, lines: DataFrame, lookup: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        return lookup_join(
            lines,
            lookup,
            on,
            how,
            salt_by=["upload_id", "line_no"],
            lookup_bytes=self.lookup_bytes,
        )

    def _match(self, lines: DataFrame, how: str) -> DataFrame:
        """Add the model variants at each line's position as `known`, and the matching one, if any, as `hit`.

        Only the first two fields are extracted before the join. Nearly all lines of a whole genome are at
        positions outside the model and are never split.
        """
        known_variants = F.sort_array(
            F.collect_list(F.struct("snp_idx", "clean_id", "pair"))
        )
        positions = (
            get_model_sites(self.variants)
            .groupBy("chrom", "pos")
            .agg(known_variants.alias("known"))
        )
        positions = positions.select(
            "chrom", "pos", "known", F.col("known.pair").alias("known_pairs")
        )

        trimmed_line = F.expr(f"trim(leading '{ASCII_WHITESPACE}' from line_text)")
        key_fields = F.substring_index(F.when(~is_header(), trimmed_line), "\t", 2)
        chrom = normalize_chrom(F.substring_index(key_fields, "\t", 1))
        pos = F.substring_index(key_fields, "\t", -1)
        joined_df = self._join(
            with_columns_no_pushdown(lines, chrom=chrom, pos=pos),
            positions,
            ["chrom", "pos"],
            how,
        )

        fields = F.when(
            F.col("known_pairs").isNotNull(), split_fields(strip_whitespace())
        )
        record_pairs = _allele_pairs(F.concat("ref", F.lit(":")), F.lit(""))
        pair = F.when(
            F.col("alt").contains(","),
            F.get(F.array_intersect(record_pairs, "known_pairs"), 0),
        ).otherwise(F.concat("ref", F.lit(":"), "alt"))
        hit = F.get("known", F.array_position("known_pairs", pair).cast("int") - 1)
        allele_no = F.when(
            F.col("alt").contains(","),
            F.array_position(record_pairs, F.col("hit.pair")),
        ).otherwise(1)
        parsed_df = with_columns_no_pushdown(
            with_columns_no_pushdown(joined_df, fields=fields), **allele_columns()
        )
        return with_columns_no_pushdown(parsed_df, hit=hit).withColumn(
            "allele_no", allele_no.cast("int")
        )

    def calls(self, lines: DataFrame) -> DataFrame:
        """Return one row per call with upload_id, line_no, allele_no, snp_idx, clean_id, gt and its code.

        Rows flagged as `damaged` by a file reader are passed through as calls with a null variant.
        """
        is_call = "hit is not null and gt is not null"
        if "damaged" in lines.columns:
            matched_df = (
                self._match(lines, "left")
                .filter("known is not null or damaged")
                .filter(f"{is_call} or damaged")
            )
        else:
            matched_df = self._match(lines, "inner").filter(is_call)
        code = genotype_code(F.col("gt")).alias("code")
        return matched_df.select(
            "upload_id",
            "line_no",
            "allele_no",
            "hit.snp_idx",
            "hit.clean_id",
            "gt",
            code,
        )

    def audit(self, lines: DataFrame) -> DataFrame:
        """Count each upload's lines in total (n_lines) and by `OUTCOME_COLUMNS`. Supports streaming DataFrames."""
        outcome = (
            F.when(is_header(), "n_header")
            .when(F.expr("hit is not null and gt is not null"), "n_matched")
            .when(~has_sample_field(strip_whitespace()), "n_short")
            .when(F.isnull("known_pairs"), "n_other_position")
            .when(F.isnull("hit"), "n_other_alleles")
            .otherwise("n_no_gt")
        )
        outcome_counts = [
            F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOME_COLUMNS
        ]
        classified_df = self._match(lines, "left").select(
            "upload_id", outcome.alias("outcome")
        )
        return classified_df.groupBy("upload_id").agg(
            F.count("*").alias("n_lines"), *outcome_counts
        )

    def mismatches(self, lines: DataFrame) -> DataFrame:
        """Return sites that match a model position but not its alleles, and whether a REF/ALT swap would match."""
        unmatched_df = self._match(lines, "inner").filter(
            (F.size("fields") > FIRST_SAMPLE) & F.isnull("hit")
        )
        is_swapped = F.arrays_overlap(
            _allele_pairs(F.lit(""), F.concat(F.lit(":"), "ref")), "known_pairs"
        )
        site_cols = ["chrom", "pos", "ref", "alt"]
        upload_counts = unmatched_df.groupBy(
            *site_cols, is_swapped.alias("swapped"), "upload_id"
        ).count()
        return upload_counts.groupBy(*site_cols).agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_uploads"),
            F.max("swapped").alias("swapped"),
        )

    def named_by_substring(self, calls: DataFrame) -> DataFrame:
        """Add named_idx and named_id for the first variant whose id matches the call's site by substring.

        Under this looser rule, 1:100:A:G can match 11:1000:A:GT. The match depends only on the model, so it
        is computed once per site rather than per call. An id can only contain 'chrom:pos' if the text after
        one of its colons starts with pos, which turns the search into an equi-join.
        """
        sites = (
            get_model_sites(self.variants)
            .groupBy("chrom", "pos", "pair")
            .agg(F.min("snp_idx").alias("snp_idx"))
        )
        sites = sites.withColumn("start", F.left("pos", F.lit(_POSITION_KEY_LENGTH)))
        ids = self.variants.groupBy(clean_id("snp_id").alias("named_id")).agg(
            F.min("snp_idx").alias("named_idx")
        )
        id_parts = F.split("named_id", ":")
        prefix_lengths = F.sequence(
            F.lit(0), F.least(F.length("piece"), F.lit(_POSITION_KEY_LENGTH))
        )
        prefixes = (
            ids.withColumn("piece", F.explode(F.slice(id_parts, 2, F.size(id_parts))))
            .withColumn("length", F.explode(prefix_lengths))
            .withColumn("start", F.left("piece", "length"))
        )
        contains_site = F.contains(
            "named_id", F.concat_ws(":", "chrom", "pos")
        ) & F.contains("named_id", "pair")
        first_match = F.min(F.struct("named_idx", "named_id")).alias("first")
        matches = (
            sites.join(prefixes, "start")
            .filter(contains_site)
            .groupBy("snp_idx")
            .agg(first_match)
        )
        joined_df = self._join(
            calls, matches.select("snp_idx", "first.*"), ["snp_idx"], "left"
        )
        return joined_df.filter("named_idx is not null or snp_idx is null")


def get_last_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by upload and variant, keeping the highest line_no and adding a count and conflict flag.

    `dosage` is the retained call parsed with phasing ignored, or null if it still cannot be parsed.
    """
    dosage_df = calls.withColumn("dosage", unphased_dosage(F.col("gt")))
    return dosage_df.groupBy("upload_id", "snp_idx").agg(
        F.max("line_no").alias("line_no"),
        F.max_by("code", "line_no").alias("code"),
        F.count("*").alias("n_calls"),
        (F.min("code") != F.max("code")).alias("conflicting"),
        F.max_by("dosage", "line_no").alias("dosage"),
    )
