"""Format class probabilities as dominant populations, ranked tables and result payloads.

The operators take scored uploads with a `probabilities` array of (pop, probability), sorted by population code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.uploads import file_kind, percent_text
from genoloom.operators.cohort import MAX_POPULATIONS
from genoloom.plans.shaping import nested_literal
from genoloom.plans.staging import collect_bounded, create_local_dataframe

# Probabilities are rounded to this many decimals for ranking. Ties are broken by ascending population code.
TIE_DECIMALS = 9
# A population is shown only above this percentage.
MIN_SHOWN_PERCENT = 0.01
GENOME_BUILD = "GRCh37"
OUTCOME_SCHEMA = (
    "upload_id {id_type}, sample_id string, status string, matched_lines bigint, dominant_pop string, "
    "dominant_name string, dominant_pct double, probabilities array<struct<pop: string, probability: double>>, "
    "message string"
)
# Columns of `outcomes` that are persisted but excluded from summaries.
DETAIL_COLUMNS = ("probabilities", "message")


def collect_display_names(populations: DataFrame) -> dict[str, str]:
    """Collect the populations table into a mapping from population code to display name."""
    table = collect_bounded(populations, MAX_POPULATIONS, "population names")
    return dict(zip(table["pop"].to_pylist(), table["display_name"].to_pylist()))


def _lookup_display_name(pop: Column, display_names: Mapping[str, str]) -> Column:
    return nested_literal(display_names, "map<string, string>")[pop]


def rank_classes(probabilities_col: str = "probabilities") -> Column:
    """Return an array of class structs with pop and percentage, sorted by descending probability."""

    def to_sortable_struct(item: Column) -> Column:
        sort_key = -F.round(item["probability"], TIE_DECIMALS)
        return F.struct(
            sort_key.alias("order"),
            item["pop"].alias("pop"),
            (100 * item["probability"]).alias("percentage"),
        )

    return F.sort_array(F.transform(probabilities_col, to_sortable_struct))


def top_class(probabilities_col: str = "probabilities") -> Column:
    """Return the most probable class as a struct with pop and percentage."""
    return F.get(rank_classes(probabilities_col), 0)


def _displayed_classes() -> Column:
    return F.filter(rank_classes(), lambda item: item["percentage"] > MIN_SHOWN_PERCENT)


def _rejection_reason() -> Column:
    return F.when(file_kind(F.col("file_name")) == "no_file", "no_file").otherwise(
        F.col("status")
    )


def _rejection_message(n_model_variants: int) -> Column:
    """Return the user-facing rejection message for an upload, or null if it was accepted."""
    too_few_calls_template = (
        f"Only %d lines of the file match the model's {n_model_variants} variants, which is too few for an estimate. "
        f"Please check that its genome build is {GENOME_BUILD}."
    )
    return (
        F.when(
            _rejection_reason() == "no_file",
            "No file arrived. Please choose a file and send it again.",
        )
        .when(
            _rejection_reason() == "bad_file_type",
            "Please send a file whose name ends in .vcf or .vcf.gz.",
        )
        .when(
            _rejection_reason() == "damaged_file",
            "The file could not be unpacked to its end. Please send it again.",
        )
        .when(
            _rejection_reason() == "too_few_calls",
            F.format_string(too_few_calls_template, "matched_lines"),
        )
        .alias("message")
    )


def build_rejections(gated_uploads: DataFrame, n_model_variants: int) -> DataFrame:
    """Return one row per rejected upload with its reason, supporting counts and user-facing message."""
    n_variants = (
        F.when(F.col("status") == "too_few_calls", n_model_variants)
        .cast("bigint")
        .alias("n_model_variants")
    )
    rejected = gated_uploads.filter(F.col("status") != "accepted")
    message = _rejection_message(n_model_variants)
    return rejected.select(
        "upload_id",
        _rejection_reason().alias("reason"),
        "matched_lines",
        n_variants,
        message,
    )


def outcomes(
    classified: DataFrame, display_names: Mapping[str, str], n_model_variants: int
) -> DataFrame:
    """Return one row per upload with its dominant population if scored, or its rejection message otherwise."""
    return classified.withColumn("top", top_class()).select(
        "upload_id",
        "sample_id",
        F.when(F.col("status") == "accepted", "scored")
        .otherwise(F.col("status"))
        .alias("status"),
        "matched_lines",
        F.col("top.pop").alias("dominant_pop"),
        _lookup_display_name(F.col("top.pop"), display_names).alias("dominant_name"),
        F.col("top.percentage").alias("dominant_pct"),
        "probabilities",
        _rejection_message(n_model_variants),
    )


def explode_class_percentages(
    scored: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Return one row per upload and class, including classes with a percentage of 0."""
    return scored.select("upload_id", F.inline_outer("probabilities")).select(
        "upload_id",
        "pop",
        _lookup_display_name(F.col("pop"), display_names).alias("category"),
        (100 * F.col("probability")).alias("percentage"),
    )


def build_ranked_breakdown(
    scored: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Build each upload's display table: populations above `MIN_SHOWN_PERCENT`, by descending probability."""
    return scored.select(
        "upload_id",
        "sample_id",
        F.posexplode(_displayed_classes()).alias("place", "item"),
    ).select(
        "upload_id",
        (F.col("place") + 1).alias("display_rank"),
        "sample_id",
        "item.pop",
        _lookup_display_name(F.col("item.pop"), display_names).alias("category"),
        percent_text(F.col("item.percentage")).alias("percentage_str"),
    )


def build_payloads(scored: DataFrame, display_names: Mapping[str, str]) -> DataFrame:
    """Build the results page payload for each upload: chart data, ranked table and dominant ancestry."""

    def to_display_row(item: Column) -> Column:
        return F.struct(
            _lookup_display_name(item["pop"], display_names).alias("category"),
            percent_text(item["percentage"]).alias("percentage_str"),
        )

    return scored.withColumn("top", top_class()).select(
        "upload_id",
        "sample_id",
        F.transform(
            "probabilities",
            lambda item: _lookup_display_name(item["pop"], display_names),
        ).alias("labels"),
        F.transform("probabilities", lambda item: 100 * item["probability"]).alias(
            "percentages"
        ),
        F.transform(_displayed_classes(), to_display_row).alias("display_predictions"),
        _lookup_display_name(F.col("top.pop"), display_names).alias(
            "dominant_ancestry"
        ),
        percent_text(F.col("top.percentage")).alias("dominant_percentage_str"),
    )


def summarize_populations(
    scored: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Aggregate by class: how often it is dominant, and its mean percentage when dominant and over all scored uploads."""
    class_probabilities = scored.withColumn("top_pop", top_class()["pop"]).select(
        "top_pop", F.inline_outer("probabilities")
    )
    percentage = 100 * F.col("probability")
    dominant_percentage = F.when(F.col("pop") == F.col("top_pop"), percentage)
    class_stats = class_probabilities.groupBy("pop").agg(
        F.count(dominant_percentage).alias("n_dominant"),
        F.avg(dominant_percentage).alias("mean_dominant_pct"),
        F.avg(percentage).alias("mean_pct"),
    )
    rows = [{"pop": pop, "category": name} for pop, name in display_names.items()]
    classes = create_local_dataframe(
        scored.sparkSession, rows, "pop string, category string"
    )
    return classes.join(class_stats, "pop", "left").fillna(0, ["n_dominant"])
