"""Interval joins whose cost scales with input and output size, rather than quadratically with rows per key.

Both operators sweep each key's events once to convert times to ranks. An interval then becomes a
range of consecutive ranks, which can be matched with equi-joins. Intervals have `start` and `end` columns.
For `like`, see `with_preceding_aggregates`; it needs the key columns and a time column named `at`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join, union_by_name
from wardlight.operators.lineage import materialize
from wardlight.operators.summaries import explode_records
from wardlight.operators.timeline import group_total, with_preceding_aggregates, total

_RANK_BLOCK_BITS = 6


def find_overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    id_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Find each unique pair of intervals with the same key that overlap for a positive duration.

    Returns the keys, `earlier_id` and `later_id` (by start time) and the overlap as `start` and `end`.
    Each interval is paired with exactly those later intervals that start before it ends.
    """
    endpoints = explode_records(
        [{"at": F.col("end"), "opens": 0}, {"at": F.col("start"), "opens": 1}]
    )
    events = intervals.filter(F.col("start") < F.col("end")).select(
        *keys, id_column, endpoints
    )
    ranked = (
        with_preceding_aggregates(
            events, keys, ["at", "opens", id_column], like, opened=total(F.col("opens"))
        )
        .groupBy(*keys, id_column)
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.min("opened").alias("rank"),
            (F.max("opened") - 1).alias("last_partner"),
        )
    )
    blocks = F.sequence(
        *(F.shiftright(bound, _RANK_BLOCK_BITS) for bound in ("rank", "last_partner"))
    )
    earlier = ranked.filter(F.col("last_partner") > F.col("rank")).select(
        *keys,
        F.explode(blocks).alias("block"),
        F.struct(F.col(id_column).alias("id"), "end", "rank", "last_partner").alias(
            "earlier"
        ),
    )
    return (
        ranked.withColumn("block", F.shiftright("rank", _RANK_BLOCK_BITS))
        .join(earlier, [*keys, "block"])
        .filter(
            F.col("rank").between(
                F.col("earlier.rank") + 1, F.col("earlier.last_partner")
            )
        )
        .select(
            *keys,
            F.col("earlier.id").alias("earlier_id"),
            F.col(id_column).alias("later_id"),
            "start",
            F.least("end", "earlier.end").alias("end"),
        )
    )


def match_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_column: str,
    priority: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Match each distinct point to the same-key intervals containing it (bounds inclusive), dropping unmatched points.

    `priority` is an expression on `intervals` that must be unique within a key. Returns the keys,
    `time_column`, the match count as `covering` and the highest `priority` as `best`.

    Each interval's range of point ranks is split into aligned blocks of 1, 8, 64, ... ranks, as in a
    segment tree. Blocks are aggregated, and each point looks up its enclosing block at every level.
    """
    endpoints = explode_records(
        [{"at": F.col("start"), "kind": -1}, {"at": F.col("end"), "kind": 1}]
    )
    events = union_by_name(
        [
            intervals.select(*keys, priority.alias("best"), endpoints),
            points.select(*keys, F.col(time_column).alias("at"))
            .distinct()
            .withColumn("kind", F.lit(0)),
        ]
    )
    is_point = F.col("kind") == 0
    point_indicator = is_point.cast("long")
    ranked = with_preceding_aggregates(
        events,
        keys,
        ["at", "kind"],
        like,
        rank=total(point_indicator),
        ranks=group_total(point_indicator),
    )
    # Both the rank ranges and the probes read this result. Materialize it to avoid scanning and sorting twice.
    ranked = materialize(ranked)

    rank_ranges = (
        ranked.filter(~is_point)
        .groupBy(*keys, "best")
        .agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
        .filter(F.col("low") < F.col("high"))
    )
    blocks = (
        _split_into_dyadic_blocks(rank_ranges)
        .groupBy(*keys, "level", "block")
        .agg(F.count("*").alias("covering"), F.max("best").alias("best"))
    )
    probes = (
        ranked.filter(is_point)
        .select(
            *keys,
            F.col("at").alias(time_column),
            "rank",
            _levels(F.col("ranks")).alias("level"),
        )
        .withColumn("block", F.expr("shiftright(rank, level)"))
    )
    return (
        skew_safe_join(probes, blocks, [*keys, "level", "block"], "inner")
        .groupBy(*keys, time_column)
        .agg(F.sum("covering").alias("covering"), F.max("best").alias("best"))
    )


def _levels(rank_count: Column) -> Column:
    """Generate one row per level whose block size (2 ** level) fits within `rank_count` ranks."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(rank_count)) - 1, F.lit(3)))


def _split_into_dyadic_blocks(rank_ranges: DataFrame) -> DataFrame:
    """Split each range [`low`, `high`) into the fewest aligned blocks: those that fit while their parent does not."""
    block_bounds = {
        "first": F.expr("shiftright(low - 1, level) + 1"),
        "past": F.expr("shiftright(high, level)"),
    }
    # Full groups of eight belong to the next level, so at most seven blocks remain at either end.
    aligned_start = F.expr("(first + 7) & -8")
    aligned_end = F.expr("past & -8")
    step, block = F.col("step"), F.col("block")
    at_low_end = block < F.least("past", aligned_start)
    at_high_end = block >= F.greatest(aligned_start, aligned_end)
    return (
        rank_ranges.withColumn("level", _levels(F.col("high") - F.col("low")))
        .withColumns(block_bounds)
        .withColumn("step", F.explode(F.sequence(F.lit(-7), F.lit(6))))
        .withColumn(
            "block", F.when(step >= 0, F.col("first")).otherwise(F.col("past")) + step
        )
        .filter(F.when(step >= 0, at_low_end).otherwise(at_high_end))
    )
