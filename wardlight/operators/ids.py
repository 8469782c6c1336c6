"""Exact counting that shuffles blocks of consecutive integer ids instead of individual ids.

Sequentially assigned ids cluster, so one row can represent many of them. Sparse ids give the
same results, but without the reduction in shuffle size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.nulls import all_not_null
from wardlight.operators import joins


def id_block(id_column: str) -> Column:
    """Return the index of the 64-id block that contains the id."""
    return F.shiftright(id_column, 6)


def id_bit(id_column: str) -> Column:
    """Return the bitmask for the id within its 64-id block."""
    return F.expr(f"shiftleft(1L, CAST(`{id_column}` & 63 AS INT))")


def count_distinct_ids_per_block(
    df: DataFrame, keys: Sequence[str | Column], id_column: str
) -> DataFrame:
    """Count distinct ids per group and id block, as `ids`. Sum `ids` to get a group's distinct count."""
    blocks = df.filter(all_not_null(id_column)).groupBy(
        *keys, id_block(id_column).alias("_block")
    )
    return blocks.agg(F.bit_count(F.bit_or(id_bit(id_column))).alias("ids")).drop(
        "_block"
    )


def count_distinct_per_id(
    df: DataFrame, id_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Count distinct non-null values per id, including the null id. Ids with only null values are omitted."""
    return (
        df.filter(all_not_null(value_column))
        .groupBy(value_column, id_block(id_column).alias("block"))
        .agg(F.coalesce(F.bit_or(id_bit(id_column)), F.lit(1)).alias("mask"))
        .selectExpr("block", "mask", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask, bit) = 1")
        .groupBy(F.expr("shiftleft(block, 6) + bit").alias(id_column))
        .agg(F.count("*").alias(output_column))
    )


def find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return duplicate ids, including null, with their row count in `copies`. Counts are shuffled in blocks of 16."""
    count_exprs = ", ".join(
        f"count_if(nvl(`{id_column}`, 0) & 15 = {offset})" for offset in range(16)
    )
    return (
        df.groupBy(F.shiftright(id_column, 4).alias("block"))
        .agg(F.expr(f"array({count_exprs})").alias("counts"))
        .select("block", F.posexplode("counts").alias("place", "copies"))
        .filter(F.col("copies") > 1)
        .selectExpr(f"shiftleft(block, 4) + place AS `{id_column}`", "copies")
    )


def has_flood_of_copies(df: DataFrame, id_column: str, copies: int = 200_000) -> bool:
    """Check for a hot id with roughly `copies` rows or more. This is a sample-based estimate for choosing a plan."""
    sample_counts = (
        df.select(id_column)
        .sample(min(1.0, 16 / copies), seed=0)
        .groupBy(id_column)
        .count()
    )
    return not sample_counts.filter(F.col("count") >= 16).isEmpty()


def build_bloom_filter(ids: DataFrame, id_column: str) -> DataFrame:
    """Hash the ids into a fixed-size Bloom filter that can be broadcast regardless of the number of ids."""
    blocks = ids.select(_slot(id_column).alias("_slot")).groupBy(
        id_block("_slot").alias("_block")
    )
    return blocks.agg(F.bit_or(id_bit("_slot")).alias("_mask"))


def flag_bloom_matches(
    df: DataFrame, id_column: str, ids: DataFrame, output_column: str
) -> DataFrame:
    """Flag rows whose non-null id is in `ids`, without shuffling `df`. A few false positives are possible.

    If the flag is read several times, pass a materialized `build_bloom_filter` result as `ids`.
    """
    bloom_filter = F.broadcast(
        ids if "_mask" in ids.columns else build_bloom_filter(ids, id_column)
    )
    joined = df.withColumn("_slot", _slot(id_column)).join(
        bloom_filter, id_block("_slot") == F.col("_block"), "left"
    )
    is_set = F.zeroifnull("_mask").bitwiseAND(id_bit("_slot")) != 0
    return joined.select(
        *df.columns, (all_not_null(id_column) & is_set).alias(output_column)
    )


def build_id_range_filter(
    df: DataFrame, id_column: str, num_ranges: int = 128
) -> Column:
    """Build a Parquet pushdown predicate of about `num_ranges` ranges that covers every non-null id in `df`."""
    ids = df.select(id_column).dropna()
    bounds = (F.min(id_column), F.max(id_column))
    min_id, max_id = ids.agg(*bounds).first()
    if min_id is None:
        return F.lit(False)
    id_ranges = (
        ids.groupBy(
            F.shiftright(id_column, ((max_id - min_id) // num_ranges).bit_length())
        )
        .agg(*bounds)
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"(`{id_column}` >= {low} AND `{id_column}` <= {high})"
            for _, low, high in id_ranges
        )
    )


def _slot(id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(64 * max(joins.MAX_BROADCAST_ROWS, 1)))
