"""Running aggregates over the ordered rows of each key, without sorting a whole key in one task.

A window partitioned by key alone sends a hot key to a single task. This module splits the rows of
a hot key into contiguous slices in sort order. Each slice is its own window partition and gets the
contribution of the other slices from one partial aggregate row per slice. Slice boundaries come from
a sample, as in range partitioning; they do not affect the result, and every row is processed.
When there are no hot keys, the plan is a single regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import checkpoint

MIN_SLICE_ROWS_SETTING = "spark.wardlight.minSliceRows"
MIN_SLICE_ROWS = 250_000

MAX_SLICES = 65_536
"""Limits the number of slice boundaries across all keys, and therefore the size of the two broadcast tables."""

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_SLICE = "_slice"
_CUTS = "_cuts"
_POSITION = "_position"
_EVERY_ROW = "_every_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows that precede the current row in the sort direction."""

    value: Column
    over_rows: Callable[[Column, WindowSpec], Column]
    over_slice: Callable[[Column, Callable[[Column], Column]], Column]
    """Aggregates a whole slice. Its second argument returns a column's value on the last row of the slice."""
    combine: Callable[[Column, Column], Column]
    """Merges the aggregate within the current slice with the one carried over from other slices."""


def adjacent_value(value: Column) -> RunningAggregate:
    """Return `value` from the adjacent row (lag or lead), or null if there is none. `value` must never be null."""
    return RunningAggregate(
        value,
        lambda v, window: F.lag(v).over(window),
        lambda v, last: last(v),
        F.coalesce,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of `value`, or null if there are no non-null values yet."""
    return RunningAggregate(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of `value`, or null if there are no non-null values yet."""
    return RunningAggregate(
        value,
        lambda v, window: F.min(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.min(v),
        F.least,
    )


def total(value: Column) -> RunningAggregate:
    """Return the running sum of `value`, starting from 0."""
    return RunningAggregate(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local, carryover: local + F.coalesce(carryover, F.lit(0)),
    )


def group_total(value: Column) -> RunningAggregate:
    """Return the sum of `value` over all rows of the key, regardless of position."""
    return RunningAggregate(
        value,
        lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda v, _: F.sum(v),
        lambda local, carryover: F.coalesce(carryover, local),
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure as a column, computed over the preceding rows of the same key, excluding the current row.

    Choosing slice boundaries scans the input once or twice when the plan is built. If `rows` is expensive
    to compute, pass `like`: a cheaper proxy, such as the table before deduplication, with roughly the
    same distribution in the key columns and in one or more leading `order` columns.
    """
    return _with_running_aggregates(
        rows,
        list(keys),
        list(order),
        rows if like is None else like,
        measures,
        F.asc,
        F.max_by,
    )


def with_following_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure as in `with_preceding_aggregates`, but over the following rows of the same key."""
    return _with_running_aggregates(
        rows,
        list(keys),
        list(order),
        rows if like is None else like,
        measures,
        F.desc,
        F.min_by,
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    like: DataFrame,
    measures: dict[str, RunningAggregate],
    direction: Callable[[str], Column],
    last_by: Callable[[Column, Column], Column],
) -> DataFrame:
    if not keys:
        # Add a constant key, derived from a column so that joins on it remain equi-joins.
        rows, like = (
            df.withColumn(_EVERY_ROW, F.hash(order[0]) * 0) for df in (rows, like)
        )
        return _with_running_aggregates(
            rows, [_EVERY_ROW], order, like, measures, direction, last_by
        ).drop(_EVERY_ROW)

    def with_window_aggregates(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*map(direction, order))
        return df.withColumns(
            {name: m.over_rows(m.value, window) for name, m in measures.items()}
        )

    sort_key = F.struct(*takewhile(set(like.columns).__contains__, order))
    boundaries, max_boundaries = _compute_slice_boundaries(
        like.select(*keys, sort_key.alias(_POSITION)), keys
    )
    if not max_boundaries:
        return with_window_aggregates(rows, *keys)

    sliced = _with_slice_id(
        skew_safe_join(rows, F.broadcast(boundaries), keys, nulls_match=True),
        sort_key,
        max_boundaries,
    )
    partial_aggregates = (
        sliced.filter(F.col(_CUTS).isNotNull())
        .groupBy(*keys, _SLICE)
        .agg(
            *(
                m.over_slice(m.value, lambda v: last_by(v, F.struct(*order))).alias(n)
                for n, m in measures.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(direction(_SLICE))
    carryover = partial_aggregates.select(
        *keys,
        _SLICE,
        *(
            m.over_rows(F.col(name), cross_slice_window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ),
    )
    local_aggregates = with_window_aggregates(sliced.drop(_CUTS), *keys, _SLICE)
    return skew_safe_join(
        local_aggregates, F.broadcast(carryover), [*keys, _SLICE], nulls_match=True
    ).select(
        *rows.columns,
        *(
            m.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, m in measures.items()
        ),
    )


def _compute_slice_boundaries(
    positions: DataFrame, keys: list[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each hot key and the maximum number of boundaries per key."""
    conf = positions.sparkSession.conf
    row_count = positions.count()
    # With a constant key, no other keys keep the remaining cores busy, so use a lower slicing threshold.
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))) / (
        10 if keys == [_EVERY_ROW] else 1
    )
    num_slices = min(
        row_count / min_rows,
        _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    if num_slices <= _SLICES_PER_PARTITION:
        return None, 0
    sample = positions.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    boundaries = checkpoint(
        sample.withColumn(
            "mark", F.row_number().over(Window.partitionBy(*keys).orderBy(_POSITION))
        )
        .filter(F.col("mark") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(_POSITION)).alias(_CUTS))
    )
    return boundaries, boundaries.agg(F.max(F.size(_CUTS))).first()[0] or 0


def _with_slice_id(rows: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Add each row's slice id: the number of its key's boundaries at or before it, found by binary search."""
    rows = rows.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(_SLICE) + (1 << bit)
        rows = rows.withColumn(
            _SLICE,
            F.when(F.get(_CUTS, candidate - 1) <= sort_key, candidate).otherwise(
                F.col(_SLICE)
            ),
        )
    # Each step references the previous one three times. The explode stops Spark from expanding the
    # expression exponentially when it traces this join key back to the scan.
    return rows.withColumn(_SLICE, F.explode(F.array(_SLICE)))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
