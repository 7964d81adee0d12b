"""Association between variant dosage and population: chi-square scores and analysis of variance (ANOVA).

All statistics are computed row by row from the per-variant output of `count_genotypes_by_population`, so their
cost is independent of the number of samples.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.datasets import AUTOSOMES
from genoloom.functions.pvalues import (
    f_upper_tail,
    round_to_significant_digits,
    clamp_to_zero_below,
)
from genoloom.operators.counting import (
    VARIANT_KEYS,
    dosage_sum,
    mode_dosage,
    n_called,
    squared_deviations,
)
from genoloom.plans.ranking import top_n_per_group
from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import create_local_dataframe

NUM_SELECTED_VARIANTS = 5000
# Statistics below these floors are clamped to 0. Comparisons round to COMPARISON_DIGITS digits.
CHI2_FLOOR = 1e-6
F_STAT_FLOOR = 1e-9
P_VALUE_FLOOR = 1e-300
COMPARISON_DIGITS = 6


def _ordered_sum(terms: Column) -> Column:
    """Sum in array order, so that identical variants get bitwise identical statistics."""
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _impute_population_dosages(
    counts: DataFrame, pop_sizes: Mapping[str, int]
) -> DataFrame:
    """Return each variant with a map from every population in `pop_sizes` to its dosage after mode imputation."""
    n_samples = sum(pop_sizes.values())
    mode = F.col("mode_dosage")

    def build_pop_stats(_: Column, size: Column, pop_counts: Column) -> Column:
        n_pop_called = F.zeroifnull(n_called(pop_counts))
        return F.struct(
            size.alias("n_samples"),
            n_pop_called.alias("n_called"),
            (F.zeroifnull(dosage_sum(pop_counts)) + mode * (size - n_pop_called)).alias(
                "observed"
            ),
            (F.col("total_dosage").cast("double") * size / n_samples).alias("expected"),
        )

    by_pop = F.map_zip_with(
        nested_literal(pop_sizes, "map<string, bigint>"), "by_pop", build_pop_stats
    )
    return (
        counts.withColumn("mode_dosage", mode_dosage())
        .withColumn("total_dosage", dosage_sum() + mode * (n_samples - n_called()))
        .select(*VARIANT_KEYS, "mode_dosage", "total_dosage", by_pop.alias("by_pop"))
    )


def compute_population_dosages(
    counts: DataFrame, pop_sizes: Mapping[str, int]
) -> DataFrame:
    """Compute observed and expected dosage for each variant with a called genotype and each population in `pop_sizes`."""
    exploded_df = _impute_population_dosages(counts, pop_sizes).select(
        *VARIANT_KEYS, F.explode_outer("by_pop").alias("pop", "figures")
    )
    return exploded_df.select(*VARIANT_KEYS, "pop", "figures.*")


def compute_chi2_scores(counts: DataFrame, pop_sizes: Mapping[str, int]) -> DataFrame:
    """Compute each variant's chi-square score from its dosage sums by population; null if it has no alternate allele.

    This treats dosages as counts distributed across populations. It is not the genotype contingency test used by
    MLlib's chi-square selector, and ranks variants differently.
    """

    def chi2_term(pop_stats: Column) -> Column:
        residual = pop_stats["observed"] - pop_stats["expected"]
        return residual * residual / pop_stats["expected"]

    chi2 = F.when(
        F.col("total_dosage") > 0,
        _ordered_sum(F.transform(F.map_values("by_pop"), chi2_term)),
    )
    scored_df = (
        _impute_population_dosages(counts, pop_sizes)
        .withColumn("chi2", chi2)
        .drop("by_pop")
    )
    return scored_df.withColumn("chi2", clamp_to_zero_below(F.col("chi2"), CHI2_FLOOR))


def select_top_variants(scores: DataFrame, k: int = NUM_SELECTED_VARIANTS) -> DataFrame:
    """Return the top `k` variants by chi2. Nulls sort last, and ties are broken by descending (chrom, col_no)."""
    score_order = F.round("chi2", COMPARISON_DIGITS).desc_nulls_last()
    return scores.orderBy(score_order, F.desc("chrom"), F.desc("col_no")).limit(k)


def diff_variant_selections(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two variant lists (snp_idx, clean_id) and mark each id as kept, added or dropped."""
    old_ids = old_df.groupBy("clean_id").agg(F.min("snp_idx").alias("old_idx"))
    new_ids = new_df.groupBy("clean_id").agg(F.min("snp_idx").alias("new_idx"))
    status = (
        F.when(F.isnull("old_idx"), "added")
        .when(F.isnull("new_idx"), "dropped")
        .otherwise("kept")
    )
    joined_df = old_ids.join(new_ids, "clean_id", "full")
    return joined_df.select("clean_id", status.alias("status"), "old_idx", "new_idx")


def anova(columns: DataFrame, counts: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of called dosages by population for every matrix column.

    f_stat and p_value are null if fewer than two populations have a call or the within-group variance is zero.
    """

    def between_group_term(pop_counts: Column) -> Column:
        return (
            n_called(pop_counts)
            * (
                dosage_sum(pop_counts) / n_called(pop_counts)
                - dosage_sum() / n_called()
            )
            ** 2
        )

    counts_by_pop = F.map_values("by_pop")
    sums_of_squares = counts.select(
        *VARIANT_KEYS,
        n_called().alias("n_called"),
        F.size("by_pop").alias("n_pops"),
        _ordered_sum(F.transform(counts_by_pop, between_group_term)).alias("between"),
        _ordered_sum(F.transform(counts_by_pop, squared_deviations)).alias("within"),
    )
    between_dof = F.col("n_pops") - 1
    within_dof = F.col("n_called") - F.col("n_pops")
    f_ratio = (F.col("between") / between_dof) / (F.col("within") / within_dof)
    f_stat = F.when(
        (between_dof > 0) & (F.col("within") > 0),
        clamp_to_zero_below(f_ratio, F_STAT_FLOOR),
    )
    return (
        columns.join(sums_of_squares, VARIANT_KEYS, "left")
        .fillna(0, ["n_called", "n_pops"])
        .withColumn("f_stat", f_stat)
        .withColumn("p_value", f_upper_tail(F.col("f_stat"), between_dof, within_dof))
        .withColumn("p_value", clamp_to_zero_below(F.col("p_value"), P_VALUE_FLOOR))
        .drop("between", "within")
    )


def top_associations(
    results: DataFrame, n: int, chroms: Sequence[int] = AUTOSOMES
) -> DataFrame:
    """Return the top `n` `anova` results per chromosome by ascending p_value, breaking ties by descending f_stat."""
    p_value, f_stat = (
        round_to_significant_digits(F.col(name), COMPARISON_DIGITS)
        for name in ("p_value", "f_stat")
    )
    tested_df = results.filter(
        F.col("chrom").isin(*chroms) & F.col("p_value").isNotNull()
    )
    ranked_df = top_n_per_group(
        tested_df, "chrom", [p_value, f_stat.desc(), F.col("col_no")], n, "p_rank"
    )
    return ranked_df.select("chrom", "p_rank", "col_no", "snp_id", "f_stat", "p_value")


def mean_dosage_by_population(
    counts: DataFrame,
    variants_per_chrom: Mapping[int, int],
    pop_sizes: Mapping[str, int],
) -> DataFrame:
    """Compute the mean called dosage for each population in `pop_sizes` and each chromosome in `variants_per_chrom`."""
    exploded_df = counts.select("chrom", F.explode("by_pop").alias("pop", "own"))
    pop_counts = F.col("own")
    totals = exploded_df.groupBy("pop", "chrom").agg(
        F.sum(n_called(pop_counts)).alias("n_called"),
        F.sum(dosage_sum(pop_counts)).alias("dosage_sum"),
    )
    rows = [
        {"pop": pop, "chrom": chrom, "n_samples": size, "n_variants": n_variants}
        for pop, size in pop_sizes.items()
        for chrom, n_variants in variants_per_chrom.items()
    ]
    grid_df = create_local_dataframe(
        counts.sparkSession,
        rows,
        "pop string, chrom int, n_samples bigint, n_variants bigint",
    )
    filled_df = grid_df.join(totals, ["pop", "chrom"], "left").fillna(
        0, ["n_called", "dosage_sum"]
    )
    return filled_df.withColumn("mean_dosage", F.try_divide("dosage_sum", "n_called"))
