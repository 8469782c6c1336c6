"""Mix sources to target weights along a curriculum, using only DataFrame operations.

Training time runs from 0 to 1. A source's weight is linearly interpolated between evenly spaced knots.
Its integral, scaled to the source's target, is the source's cumulative demand in words. Each source
cycles through its documents in a fixed random order. A copy of a document is scheduled when cumulative
demand reaches its midpoint, and its position is the cumulative demand across all sources at that time.

Only a few aggregates are collected to the driver, so there can be any number of sources, and a single
source can hold most of the corpus.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.texts import WORD_PATTERN
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle
from wardlight.operators.timeline import group_total, with_preceding_aggregates, total

_BUCKET = "_wardlight_bucket"
_PLAN = "_wardlight_plan"
_BEFORE = "_wardlight_before"


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add `size`, the word count, and `draw`, a deterministic pseudorandom sort key for a source's documents."""
    return documents.withColumns(
        {
            "size": F.coalesce(
                F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
            ).cast("long"),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )


def source_sizes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources in code point order, nulls last."""
    flagged = materialize_and_clean_shuffle(
        sources.withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_preceding_aggregates(
        flagged, [], ["unnamed", "source"], rank=total(F.lit(1))
    )
    weight = F.get(F.lit(weights), (F.col("rank") % len(weights)).cast("int")).cast(
        "double"
    )
    return ranked.withColumn("weight", weight).drop("unnamed", "rank")


def set_targets(
    sources: DataFrame, budget: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Add `target` by allocating `budget` times the total word count by `weight`, capped at `max_epochs` per source.

    A capped source's excess is redistributed by weight (water-filling). The water level is found by sorting
    the sources by when they reach their cap, treating each prefix as capped, and taking the highest level.
    If all sources are capped, the mix is smaller than the budget. A null or non-positive weight gets a
    target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize_and_clean_shuffle(
        sources.withColumn("full_at", F.try_divide(cap, weight))
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_preceding_aggregates(
        sources.filter("full_at IS NOT NULL"),
        [],
        ["full_at", "source"],
        spent=total(cap),
        full_weight=total(weight),
        all_weight=group_total(weight),
    )
    candidate_levels = F.try_divide(
        word_budget - F.col("spent"), F.col("all_weight") - F.col("full_weight")
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", F.least(cap, weight * level)).drop("full_at")


def assign_positions(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `positions`, the word offset into training of each sampled copy.

    `plan` has one row per source, with `source_size`, `target` and `schedule`. The schedule holds the
    source's relative weight at two or more knots, and its scale is ignored. All schedules must have the
    same length. Documents are never split, so a source misses its target by at most half a document, and
    no document is repeated until its source has completed an epoch.

    A null source is treated as a separate source, and sources missing from the plan are not sampled. Null
    and empty texts have size 0 and are never sampled. Duplicate rows are separate, adjacent documents, and
    null ids are allowed. An empty input returns no rows. Existing columns with the same names as the
    output columns are overwritten.
    """
    plan = materialize_and_clean_shuffle(
        plan.select("source", "source_size", "target", _sampling_rates().alias("rates"))
    )
    knot_totals = (
        plan.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(F.sum("col"), F.count("*"))
        .collect()
    )
    if len({n_sources for _, _, n_sources in knot_totals}) > 1:
        raise ValueError("All schedules must have the same number of knots.")
    # Round to remove floating-point differences caused by summation order.
    total_rates = F.lit(
        [float(f"{rate:.12g}") for _, rate, _ in sorted(knot_totals)] or [0.0, 0.0]
    )
    n_epochs = ceil(
        plan.agg(F.max(F.try_divide("target", "source_size"))).first()[0] or 1
    )

    source_plan = F.col(_PLAN)
    midpoints = F.array(
        *(
            source_plan["source_size"] * epoch + F.col(_BEFORE) + F.col("size") / 2
            for epoch in range(n_epochs)
        )
    )
    sampled_midpoints = F.filter(
        midpoints,
        lambda midpoint: (midpoint < source_plan["target"]) & (F.col("size") > 0),
    )
    times = F.transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(
            source_plan["rates"], source_plan["demands"], midpoint
        ),
    )
    demand_curves = plan.withColumn("demands", _cumulative_demand(F.col("rates")))
    return (
        _with_cumulative_words(documents, demand_curves)
        .withColumns(
            {
                "source_size": source_plan["source_size"],
                "target": source_plan["target"],
                "positions": F.transform(
                    times, lambda time: _cumulative_demand_at(total_rates, time)
                ),
            }
        )
        .drop(_BUCKET, _PLAN, _BEFORE)
    )


def training_order(scheduled: DataFrame) -> DataFrame:
    """Explode the output of `assign_positions` to one row per copy, globally sorted by `position`, then `draw`."""
    exploded = scheduled.withColumn("position", F.explode("positions")).drop(
        "positions"
    )
    return exploded.orderBy("position", "draw", "source")


def _with_cumulative_words(documents: DataFrame, demand_curves: DataFrame) -> DataFrame:
    """Add the source's demand curve and the total word count of the preceding documents in that source.

    Each source is bucketed by the leading bits of `draw`. Offsets are computed from per-bucket totals, so
    documents are only sorted within a bucket. The number of buckets does not affect the results.
    """
    bucket_bits = max(
        8,
        (
            4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ).bit_length(),
    )
    bucketed = documents.withColumn(_BUCKET, F.shiftright("draw", 64 - bucket_bits))

    def sum_preceding_words(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("size").over(window), F.lit(0))

    bucket_totals = bucketed.groupBy("source", _BUCKET).agg(F.sum("size").alias("size"))
    bucket_totals = bucket_totals.withColumn(
        "offset", sum_preceding_words(_BUCKET, "source")
    )
    offsets = skew_safe_join(bucket_totals, demand_curves, ["source"], nulls_match=True)
    offsets = materialize_and_clean_shuffle(
        offsets.select(
            "source",
            _BUCKET,
            F.struct("offset", *demand_curves.drop("source").columns).alias(_PLAN),
        )
    )
    joined = skew_safe_join(bucketed, offsets, ["source", _BUCKET], nulls_match=True)
    return joined.withColumn(
        _BEFORE, F.col(_PLAN)["offset"] + sum_preceding_words("draw", "source", _BUCKET)
    )


def _sampling_rates() -> Column:
    """Convert the schedule to words per unit of time by scaling it so that it integrates to the target."""
    schedule = F.col("schedule").cast("array<double>")
    area = F.element_at(_cumulative_demand(schedule), -1)
    is_valid = F.forall(schedule, lambda weight: weight.between(0, 1e300)) & (
        F.array_max(schedule) > 0
    )
    scaled = F.transform(schedule, lambda weight: weight * F.col("target") / area)
    validation_error = F.raise_error(
        "A schedule needs two or more weights, none negative and not all zero."
    )
    return F.when((F.size(schedule) >= 2) & is_valid, scaled).otherwise(
        validation_error
    )


def _cumulative_demand(rates: Column) -> Column:
    """Return the integral of `rates` up to each knot."""
    n_segments = F.size(rates) - 1

    def add_trapezoid(acc: Column, knot: Column) -> Column:
        return F.array_append(
            acc,
            F.element_at(acc, -1) + (rates[knot - 1] + rates[knot]) / (2 * n_segments),
        )

    return F.aggregate(
        F.sequence(F.lit(1), n_segments),
        F.lit([0.0]).cast("array<double>"),
        add_trapezoid,
    )


def _cumulative_demand_at(rates: Column, time: Column) -> Column:
    n_segments = F.size(rates) - 1
    knot = F.least(F.floor(time * n_segments).cast("int"), n_segments - 1)
    fraction = time * n_segments - knot
    return (
        _cumulative_demand(rates)[knot]
        + (rates[knot] + (rates[knot + 1] - rates[knot]) * fraction / 2)
        * fraction
        / n_segments
    )


def _invert_cumulative_demand(
    rates: Column, demands: Column, n_words: Column
) -> Column:
    """Return the time at which cumulative demand reaches `n_words`.

    The integral is quadratic within a segment, and is solved in a form that is numerically stable at zero slope.
    """
    n_segments = F.size(rates) - 1
    knot = (
        F.least(F.size(F.filter(demands, lambda demand: demand < n_words)), n_segments)
        - 1
    )
    rate = rates[knot]
    slope = rates[knot + 1] - rates[knot]
    remaining = (n_words - demands[knot]) * n_segments
    fraction = F.try_divide(
        2 * remaining,
        rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))),
    )
    return (knot + F.least(fraction, F.lit(1.0))) / n_segments
