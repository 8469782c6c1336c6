"""Item co-occurrence counts and frequent itemset mining over baskets.

To avoid self-joins, each basket is encoded as a sorted array of item IDs, bounded by the vocabulary
size regardless of its row count. Combinations from regular-sized baskets feed directly into a
partial aggregation, so only counts are shuffled. Large baskets use separate strategies that are
also exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import broadcast_if_small, skew_safe_join, union_by_name
from wardlight.operators.lineage import materialize, repartition_if_small

LARGE_BASKET_THRESHOLD = 128
"""Maximum number of items that a task expands into pairs at a time."""

_MAX_DEFERRED_BASKETS = 63


def encode_baskets(
    basket_items: DataFrame, min_support: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Encode (`basket`, `item`) rows as baskets with sorted IDs in `items`, plus an `item` to `number` vocabulary.

    IDs are assigned in ascending order of frequency. Items with fewer than `min_support` rows cannot
    appear in that many baskets and are dropped. All baskets are kept, even if they end up empty.
    """
    item_counts = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .orderBy("count", "item")
    )
    vocabulary = materialize(
        item_counts.select("item", F.monotonically_increasing_id().alias("number"))
    )
    encoded = skew_safe_join(basket_items, vocabulary, ["item"])
    return (
        materialize(
            encoded.groupBy("basket").agg(
                F.sort_array(F.collect_set("number")).alias("items")
            )
        ),
        vocabulary,
    )


def count_pairs(
    baskets: DataFrame, tile_size: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Count the `baskets` containing each item pair `first` < `second`. Large baskets are split into tiles."""
    size = F.size("items")
    untiled = (
        repartition_if_small(baskets)
        .filter(size <= tile_size)
        .select(F.col("items").alias("firsts"), F.col("items").alias("seconds"))
    )
    tiles = (
        baskets.filter(size > tile_size)
        .select(
            "items",
            F.explode(F.sequence(F.lit(1), size, F.lit(tile_size))).alias("row"),
        )
        .select(
            "items",
            "row",
            F.explode(F.sequence("row", size, F.lit(tile_size))).alias("column"),
        )
        .select(
            F.slice("items", "row", tile_size).alias("firsts"),
            F.slice("items", "column", tile_size).alias("seconds"),
        )
        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        .repartition(
            int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "firsts",
            "seconds",
        )
    )
    return (
        untiled.unionByName(tiles)
        .select(F.explode("firsts").alias("first"), "seconds")
        .select("first", F.explode("seconds").alias("second"))
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("baskets"))
    )


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the `count_pairs` rows with at least `min_support` baskets, without expanding the largest baskets.

    As long as fewer than `min_support` baskets are deferred, every frequent pair occurs in a remaining one.
    Its count is then completed using per-item bitmasks of membership in the deferred baskets.
    """
    large_baskets = baskets.select("basket", F.size("items").alias("size")).filter(
        F.col("size") > size_threshold
    )
    deferred_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("size")).take(
            min(min_support - 1, _MAX_DEFERRED_BASKETS)
        )
    ]
    pairs = count_pairs(
        baskets.filter(~F.col("basket").isin(deferred_ids)), size_threshold
    )
    if deferred_ids:
        basket_bits = F.create_map(
            *(
                F.lit(value)
                for index, basket in enumerate(deferred_ids)
                for value in (basket, 1 << index)
            )
        )
        deferred_items = baskets.filter(F.col("basket").isin(deferred_ids)).select(
            "basket", F.explode("items").alias("item")
        )
        masks = deferred_items.groupBy("item").agg(
            F.bit_or(basket_bits[F.col("basket")])
        )
        for item_col in ("first", "second"):
            pairs = skew_safe_join(
                pairs, masks.toDF(item_col, f"{item_col}_mask"), [item_col]
            )
        pairs = pairs.selectExpr(
            "first",
            "second",
            "baskets + nvl(bit_count(first_mask & second_mask), 0) AS baskets",
        )
    return pairs.filter(F.col("baskets") >= min_support)


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items found in at least `min_support` baskets, as `items` and `baskets`.

    Itemsets are extended one item at a time, using only items that are frequent with their prefix (the
    pruning from Zaki's Eclat). IDs ascend by frequency, so there are few candidates. Spark's FP-growth has
    no itemset size limit, so a few identical large baskets would make it enumerate all of their subsets.
    """
    prefix = ["item_1"]
    projected = repartition_if_small(baskets).select(F.col("items").alias("rest"))
    levels = [
        materialize(
            find_frequent_pairs(baskets, min_support).toDF(*prefix, "last", "baskets")
        )
    ]
    for size in range(2, max_size):
        extensions = (
            levels[-1]
            .groupBy(*prefix)
            .agg(F.collect_list("last").alias("allowed"))
            .filter("size(allowed) > 1")
        )
        exploded = projected.select("*", F.explode("rest").alias(prefix[-1]))
        projected = skew_safe_join(
            exploded,
            broadcast_if_small(extensions, levels[-1].count()),
            prefix,
            "inner",
        ).select(*prefix, F.array_intersect("rest", "allowed").alias("rest"))
        prefix = [*prefix, f"item_{size}"]
        levels.append(
            materialize(
                projected.select("*", F.explode("rest").alias(prefix[-1]))
                .select(*prefix, F.explode("rest").alias("last"))
                .filter(F.col(prefix[-1]) < F.col("last"))
                .groupBy(*prefix, "last")
                .agg(F.count("*").alias("baskets"))
                .filter(F.col("baskets") >= min_support)
            )
        )
    return union_by_name(
        level.select(F.array(*level.columns[:-1]).alias("items"), "baskets")
        for level in levels
    )
