"""Joins with explicit null-key semantics that let Spark split skewed partitions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null

COPIES = "copies"

MAX_BROADCAST_ROWS = 1_000_000


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `left`, which may be skewed, to `right` on identically named join keys.

    The comparison is always null-safe, which gives the join its own shuffle. Adaptive query execution can
    only split a skewed partition if the join does not share its partitioning with an upstream or downstream
    aggregation. Unless `nulls_match` is set, null keys that cannot reach the result are dropped before the
    shuffle. No broadcast is forced: Spark broadcasts `right` when its runtime size allows.
    """
    if not nulls_match:
        right = right.filter(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*keys))
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def orphans(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of `children` with no matching key in `parents`.

    Uses an outer join because Spark may push an anti join below an aggregation of `children` and
    then shuffle the unaggregated rows.
    """
    parent_keys = parents.select(*keys, F.lit(True).alias("_known")).distinct()
    return (
        skew_safe_join(children, parent_keys, keys, nulls_match=nulls_match)
        .filter("_known IS NULL")
        .drop("_known")
    )


def semi_join(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of `children` with a matching key in `parents`."""
    return skew_safe_join(
        children,
        parents.select(*keys).distinct(),
        keys,
        "left_semi",
        nulls_match=nulls_match,
    )


def left_join_with_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Left join to the deduplicated rows of `right`, with each row's occurrence count in `copies`.

    Weighting downstream sums by `copies` gives the same totals as a regular join, without the duplicate rows.
    """
    right_counts = right.groupBy(*right.columns).agg(F.count("*").alias(COPIES))
    return skew_safe_join(left, right_counts, keys, nulls_match=nulls_match).fillna(
        1, COPIES
    )


def explode_copies(df: DataFrame, chunk: int = 4096) -> DataFrame:
    """Repeat each `left_join_with_counts` row `copies` times, as in a regular join. Chunking keeps arrays small."""
    chunk_starts = df.withColumn(
        "_copy", F.expr(f"explode(sequence(1, {COPIES}, {chunk}))")
    )
    exploded = chunk_starts.withColumn(
        "_copy",
        F.expr(f"explode(sequence(_copy, least(_copy + {chunk - 1}, {COPIES})))"),
    )
    return exploded.drop("_copy", COPIES)


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: `copies` for the output of `left_join_with_counts`, otherwise 1."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame within the row limit, and a sort-merge join otherwise.

    Use this where Spark's size estimates are unreliable, such as for checkpoints and exploded rows.
    """
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_ROWS else "merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have one row per key and different measures. Null keys match each other.

    A single aggregation replaces a chain of full outer joins, or of cross joins when there are no keys.
    """
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )
