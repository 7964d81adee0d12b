"""Curriculum data mixing with time-varying source weights, using only built-in DataFrame functions.

Each source's weight schedule is integrated to get its share of the mix. Its documents are put in a seeded random
order, repeated once per epoch, and each is scheduled at the time the source's cumulative demand reaches its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.llm.support.frames import alias_passthrough_columns, let, materialize
from genoloom.plans.joins import lookup_join

MIX_COLUMNS = ("size", "source_size", "target", "copies", "epoch", "position")


def count_words(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training mix, with one row per sampled copy of a document, range-sorted by `position`.

    `schedule` has one row per `source`, with `weights` at evenly spaced points from the start to the end of
    training, linearly interpolated. All lists must have the same length, except that a single weight is a constant.

    The token budget is `budget_share` times the corpus size, allocated to sources by mean weight. Each target is
    capped at `max_epochs` times the source's size, and the excess is redistributed. A copy is included if its
    midpoint is below the target, so a source misses its target by at most half a document, however long that is.

    Adds `size` (word count, unless the argument supplies another token count), `source_size`, `target`, `copies`
    (times the document is sampled), `epoch` (0-based copy index) and `position` (cumulative token demand of all
    sources at this copy's midpoint). With `keep_unused`, unsampled documents come last, with null epoch and position.

    A null source is treated as a separate source, and a source without a schedule has target 0. Null and empty
    texts have size 0 and are never sampled. Duplicate rows are separate documents. Ties in position are broken by
    source. The result depends on `seed` but not on partitioning. Other columns pass through, and empty input
    produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1."
        )
    # Bucket by hash range, so a large source is sorted in many window partitions that concatenate in order.
    bucket_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    aliased_cols, restored_cols = alias_passthrough_columns(docs.drop(*MIX_COLUMNS))
    rows = docs.select(
        *aliased_cols,
        "doc_id",
        F.struct("source").alias("origin"),
        F.coalesce(
            count_words() if size is None else size.cast("bigint"), F.lit(0)
        ).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))

    buckets = materialize(
        rows.groupBy("origin", "bucket").agg(F.sum("size").alias("bucket_size")),
        "mix-buckets",
    )
    sources, total_rates = _compute_source_demands(
        buckets, schedule, budget_share, max_epochs
    )
    bucket_end = F.sum("bucket_size").over(
        Window.partitionBy("origin").orderBy("bucket")
    )
    bucket_plan = buckets.withColumn(
        "bucket_start", bucket_end - F.col("bucket_size")
    ).join(sources, "origin")
    rows = lookup_join(rows, materialize(bucket_plan, "mix-plan"), ["origin", "bucket"])

    bucket_window = Window.partitionBy("origin", "bucket").orderBy(
        "draw", "doc_id", "size"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn(
        "middle", F.col("bucket_start") + running_size - F.col("size") / 2
    )
    n_copies = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    rows = rows.withColumn(
        "copies", F.when(F.col("size") > 0, n_copies).otherwise(0).cast("int")
    )
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    rows = rows.withColumn("epoch", F.explode_outer(epochs))

    token_offset = F.col("middle") + F.col("epoch") * F.col("source_size")
    position = let(
        _invert_cumulative_demand(F.col("rates"), token_offset),
        lambda time: _cumulative_demand_at(F.lit(total_rates), time),
    )
    rows = rows.withColumn("position", F.when(F.col("copies") > 0, position))
    rows = rows if keep_unused else rows.filter("copies > 0")
    return rows.orderBy(F.asc_nulls_last("position"), "origin", "draw").select(
        *restored_cols, *MIX_COLUMNS
    )


def _compute_source_demands(
    buckets: DataFrame, schedule: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, list[float]]:
    """Return each source's size, target and `rates`, and the total rate across sources at each knot.

    Rates are tokens per unit of time at each knot, with knots one unit apart; they integrate to the target.
    """
    schedule, n_knots = _validate_schedule(schedule)
    sources = (
        buckets.groupBy("origin")
        .agg(F.sum("bucket_size").alias("source_size"))
        .join(schedule, "origin", "left")
    )
    weight = F.coalesce(
        _cumulative_demand_at(F.col("weights"), F.lit(n_knots - 1.0)), F.lit(0.0)
    )
    sources = materialize(sources.withColumn("weight", weight), "mix-sources")
    sources = sources.withColumn(
        "target", _compute_capped_targets(sources, budget_share, max_epochs)
    )
    rates = F.transform(
        "weights", lambda value: F.try_divide(value * F.col("target"), "weight")
    )
    sources = sources.select("origin", "source_size", "target", rates.alias("rates"))
    total_rates = sources.agg(
        *(F.sum(F.col("rates")[knot]) for knot in range(n_knots))
    ).first()
    return sources, [total or 0.0 for total in total_rates]


def _validate_schedule(schedule: DataFrame) -> tuple[DataFrame, int]:
    """Validate the schedule and return it with constant weights expanded, along with the number of knots."""
    weights = F.col("weights").cast("array<double>")
    schedule = materialize(
        schedule.select(F.struct("source").alias("origin"), weights.alias("weights")),
        "mix-schedule",
    )
    is_valid = F.forall(
        weights, lambda value: value.isNotNull() & (value >= 0) & (value < float("inf"))
    )
    lengths, n_invalid, n_duplicates = schedule.agg(
        F.collect_set(F.size(weights)),
        F.count_if(weights.isNull() | ~is_valid),
        F.count("origin") - F.count_distinct("origin"),
    ).first()
    n_knots = max([2, *lengths])
    if n_invalid or n_duplicates or not set(lengths) <= {1, n_knots}:
        raise ValueError(
            "A schedule has one row per source, with equally many finite weights that are not negative."
        )
    expanded_weights = F.when(
        F.size(weights) == 1, F.array_repeat(weights[0], n_knots)
    ).otherwise(weights)
    return schedule.withColumn("weights", expanded_weights), n_knots


def _compute_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Allocate the budget by weight, redistributing the excess of capped sources until no more reach their cap."""
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_epochs
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, total_size, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, allocation)
        allocation = (
            weight
            * (budget_share * total_size - (capped_tokens or 0.0))
            / uncapped_weight
        )
        prev_n_capped = n_capped


def _cumulative_integrals(rates: Column) -> Column:
    """Return the integral of a piecewise linear curve up to each of its knots."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(rates) - 1),
        F.array(F.lit(0.0)),
        lambda areas, knot: F.array_append(
            areas, areas[knot - 1] + (rates[knot - 1] + rates[knot]) / 2
        ),
    )


def _cumulative_demand_at(rates: Column, time: Column) -> Column:
    """Return the integral of the rate curve from 0 to `time`."""
    knot = F.least(F.floor(time).cast("int"), F.size(rates) - 2)
    elapsed = time - knot
    return _cumulative_integrals(rates)[knot] + elapsed * (
        rates[knot] + elapsed * (rates[knot + 1] - rates[knot]) / 2
    )


def _invert_cumulative_demand(rates: Column, demand: Column) -> Column:
    """Invert `_cumulative_demand_at`: return the earliest time at which the integral reaches a positive `demand`."""

    def solve_in_segment(areas: Column, knot: Column) -> Column:
        remaining = demand - areas[knot]
        rate = rates[knot]
        slope = rates[knot + 1] - rates[knot]
        # Solve rate * x + slope * x^2 / 2 = remaining, in a form that also holds when the slope is zero.
        return knot + F.least(
            F.lit(1.0),
            F.try_divide(
                2 * remaining, rate + F.sqrt(rate * rate + 2 * slope * remaining)
            ),
        )

    def find_segment(areas: Column) -> Column:
        return F.least(
            F.size(F.filter(areas, lambda area: area < demand)) - 1, F.size(rates) - 2
        )

    return let(
        _cumulative_integrals(rates),
        lambda areas: let(
            find_segment(areas), lambda knot: solve_in_segment(areas, knot)
        ),
    )
