"""Parsing, computing and comparing p-values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches decimal and scientific notation, and infinity. A plain cast would also accept 'NaN', '1d' and '0.1f'.
NUMBER_PATTERN = (
    r"(?i)\A *[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf|infinity) *\z"
)


def parse_p_value(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is not numeric. The range is not validated."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def f_upper_tail(f_stat: Column, between_df: Column, within_df: Column) -> Column:
    """Return the upper-tail probability of `f_stat` under the F distribution, or null if `f_stat` is null.

    Uses the regularized incomplete beta function from Commons Math, which ships with Spark.
    """
    tail_prob = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        within_df / (within_df + between_df * f_stat),
        within_df / 2,
        between_df / 2,
    )
    return F.when(f_stat.isNotNull(), tail_prob.cast("double"))


def clamp_to_zero_below(value: Column, threshold: float) -> Column:
    """Replace values below `threshold` with 0 to suppress floating-point noise."""
    return F.when(value < threshold, 0.0).otherwise(value)


def round_to_significant_digits(value: Column, digits: int) -> Column:
    """Round `value` to `digits` significant digits, so that near-equal statistics compare as ties."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")
