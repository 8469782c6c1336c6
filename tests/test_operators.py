"""Test the generic operators against brute-force results, with and without skew handling."""

import random
import statistics
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardlight.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from wardlight.operators.centrality import page_rank
from wardlight.operators.components import connected_components
from wardlight.operators.ids import (
    count_distinct_per_id,
    count_distinct_ids_per_block,
    has_flood_of_copies,
    flag_bloom_matches,
    build_id_range_filter,
    find_duplicate_ids,
)
from wardlight.operators.intervals import (
    match_points_to_intervals,
    find_overlapping_pairs,
)
from wardlight.operators.joins import (
    skew_safe_join,
    left_join_with_counts,
    orphans,
    explode_copies,
    merge_on_keys,
)
from wardlight.operators.quantiles import (
    median,
    quantile,
    with_cumulative_counts,
    value_counts,
)
from wardlight.operators.timeline import (
    group_total,
    running_max,
    running_min,
    with_following_aggregates,
    with_preceding_aggregates,
    adjacent_value,
    total,
)
from wardlight.sources.literals import create_small_dataframe


@pytest.fixture(params=["whole", "sliced"])
def chance(request) -> random.Random:
    if request.param == "sliced":
        request.getfixturevalue("sliced")
    return random.Random(request.param)


def test_null_join_keys_match_only_in_null_safe_mode(spark):
    left = create_small_dataframe(spark, [(1,), (2,), (None,)], "key int")
    right = create_small_dataframe(
        spark, [(1, "a"), (1, "a"), (None, "n")], "key int, text string"
    )
    assert_same_rows(
        skew_safe_join(left, right, ["key"]),
        [(1, "a"), (1, "a"), (2, None), (None, None)],
    )
    joined = left_join_with_counts(left, right, ["key"], nulls_match=True)
    assert_same_rows(joined, [(1, "a", 2), (2, None, 1), (None, "n", 1)])
    assert_same_rows(orphans(left, right, ["key"]), [(2,), (None,)])
    assert_same_rows(orphans(left, right, ["key"], nulls_match=True), [(2,)])


def test_explode_copies_replicates_rows_across_chunks(spark):
    df = spark.range(1, 8).selectExpr("id", "id AS copies")
    assert_same_rows(
        explode_copies(df, chunk=3),
        [(copies,) for copies in range(8) for _ in range(copies)],
    )


def test_merge_on_keys_is_full_outer_join(spark):
    left = create_small_dataframe(spark, [(1, 10), (None, 11)], "key int, a int")
    right = create_small_dataframe(spark, [(2, 20), (None, 21)], "key int, b int")
    assert_same_rows(
        merge_on_keys([left, right], ["key"]),
        [(1, 10, None), (2, None, 20), (None, 11, 21)],
    )


@pytest.mark.parametrize(
    "travel", [with_preceding_aggregates, with_following_aggregates]
)
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, chance, travel, keys):
    rows = [
        (
            chance.choice([None, None, 1, 1, 1, chance.randrange(40)]),
            chance.choice([7, chance.randrange(20)]),
            row_id,
            chance.choice([None, chance.randrange(-50, 50)]),
        )
        for row_id in range(600)
    ]
    value = F.col("value")
    result = travel(
        create_small_dataframe(spark, rows, "key int, at int, id int, value int"),
        keys,
        ["at", "id"],
        neighbour=adjacent_value(F.col("id")),
        most=running_max(value),
        fewest=running_min(value),
        sum=total(value),
        size=group_total(F.lit(1)),
    )

    def build_expected_row(row):
        group = [other for other in rows if not keys or other[0] == row[0]]
        group.sort(
            key=lambda other: other[1:3], reverse=travel is with_following_aggregates
        )
        window_frame = group[: group.index(row)]
        values = [other[3] for other in window_frame if other[3] is not None]
        adjacent_id = window_frame[-1][2] if window_frame else None
        return (
            *row,
            adjacent_id,
            max(values, default=None),
            min(values, default=None),
            sum(values),
            len(group),
        )

    assert_same_rows(result, map(build_expected_row, rows))


def test_hot_key_is_split_across_partitions_with_tied_timestamps(
    spark, sliced, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(100_000).selectExpr(
        "id div 1000000 AS key", "id div 1000000 AS at", "id"
    )
    ranked = with_preceding_aggregates(df, ["key"], ["at", "id"], rank=total(F.lit(1)))
    partition_stats = (
        ranked.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("rank") != F.col("id")))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 30_000
    assert not any(mismatches for _, _, mismatches in partition_stats)


def test_planning_is_fast_with_thousands_of_range_boundaries(spark, sliced, configure):
    configure("spark.sql.shuffle.partitions", 5000)
    df = spark.range(400_000).selectExpr("id div 1000000 AS key", "id")
    ranked = with_preceding_aggregates(df, ["key"], ["id"], rank=total(F.lit(1)))
    start_time = time.monotonic()
    ranked.explain()
    assert time.monotonic() - start_time < 20


def test_exact_quantiles(spark, chance):
    groups = {
        size: [chance.choice([1.5, chance.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 400, 401)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    counts = value_counts(
        create_small_dataframe(spark, rows, "key int, value double"), ["key"], "value"
    )
    result = (
        with_cumulative_counts(counts, ["key"], "value")
        .groupBy("key")
        .agg(median("value"), quantile("value", 0.25))
    )
    expected = [
        (key, statistics.median(values), sorted(values)[(key + 3) // 4 - 1])
        for key, values in groups.items()
    ]
    assert_same_rows(result, [*expected, (0, None, None)])


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_distinct_counts_and_duplicate_detection_across_id_blocks(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("wardlight.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    ids = [
        0,
        0,
        0,
        1,
        15,
        16,
        63,
        64,
        127,
        -1,
        -1,
        -64,
        -65,
        2**63 - 1,
        2**63 - 1,
        -(2**63),
        -(2**63),
        None,
        None,
    ]
    df = create_small_dataframe(spark, enumerate(ids), "place int, id bigint")
    assert count_distinct_ids_per_block(df, [], "id").agg(F.sum("ids")).first()[
        0
    ] == len(set(ids) - {None})
    assert_same_rows(
        count_distinct_per_id(df.union(df), "id", "place", "places"),
        Counter(ids).items(),
    )
    assert_same_rows(
        find_duplicate_ids(df, "id"),
        [(key, count) for key, count in Counter(ids).items() if count > 1],
    )
    candidate_ids = {
        row.id
        for row in flag_bloom_matches(df, "id", find_duplicate_ids(df, "id"), "again")
        .filter("again")
        .collect()
    }
    duplicate_ids = {0, -1, 2**63 - 1, -(2**63)}
    assert (
        candidate_ids == duplicate_ids
        if broadcast_limit
        else duplicate_ids <= candidate_ids <= set(ids) - {None}
    )
    assert_same_rows(df.filter(build_id_range_filter(df, "id")), df.dropna())


def test_detects_heavily_duplicated_id(spark):
    assert has_flood_of_copies(
        spark.range(300_000).selectExpr("greatest(id, 100000) AS id"),
        "id",
        copies=20_000,
    )
    assert not has_flood_of_copies(
        spark.range(300_000).selectExpr("id div 100 AS id"), "id", copies=20_000
    )


def _random_intervals(rng):
    starts = [rng.randrange(200) for _ in range(400)]
    return [
        (
            rng.choice([1, 1, 1, 2, interval_id]),
            interval_id,
            start,
            start + rng.choice([0, 1, 3, 10, rng.randrange(200)]),
        )
        for interval_id, start in enumerate(starts)
    ]


def test_overlapping_pairs(spark, chance):
    intervals = sorted(_random_intervals(chance), key=lambda row: (row[2], row[1]))
    result = find_overlapping_pairs(
        create_small_dataframe(spark, intervals, "key int, id int, start int, end int"),
        ["key"],
        "id",
    )
    assert_same_rows(
        result,
        [
            (a[0], a[1], b[1], b[2], min(a[3], b[3]))
            for a, b in combinations(intervals, 2)
            if a[0] == b[0] and b[2] < min(a[3], b[3])
        ],
    )


def test_match_points_to_intervals(spark, chance):
    intervals = _random_intervals(chance)
    points = [
        (chance.choice([1, 2, chance.randrange(400)]), chance.randrange(-5, 420))
        for _ in range(900)
    ]
    result = match_points_to_intervals(
        create_small_dataframe(spark, points, "key int, time int"),
        create_small_dataframe(spark, intervals, "key int, id int, start int, end int"),
        ["key"],
        "time",
        F.col("id"),
    )
    matches = {
        (key, ts): [i[1] for i in intervals if i[0] == key and i[2] <= ts <= i[3]]
        for key, ts in points
    }
    assert_same_rows(
        result, [(*point, len(ids), max(ids)) for point, ids in matches.items() if ids]
    )


@pytest.fixture
def baskets():
    rng = random.Random(3)
    return [
        sorted(rng.sample(range(55, 73), rng.choice([0, 1, 2, 3, 5, 8, 8, 18])))
        for _ in range(80)
    ]


def make_baskets_df(spark, baskets):
    return create_small_dataframe(
        spark, enumerate(baskets), "basket bigint, items array<bigint>"
    )


@pytest.mark.parametrize("needed, ordinary_size", [(1, 4), (14, 4), (14, 128)])
def test_pair_counts_are_independent_of_large_basket_threshold(
    spark, baskets, needed, ordinary_size
):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= needed]
    assert expected
    assert_same_rows(
        find_frequent_pairs(make_baskets_df(spark, baskets), needed, ordinary_size),
        expected,
    )


def test_frequent_itemsets(spark, baskets):
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    min_support = sum(len(basket) == 18 for basket in baskets) + 2
    expected = [
        (list(items), count) for items, count in counts.items() if count >= min_support
    ]
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert_same_rows(
        find_frequent_itemsets(make_baskets_df(spark, baskets), min_support, 4),
        expected,
    )


def test_basket_with_billions_of_pairs_counts_toward_support(spark):
    baskets = make_baskets_df(spark, [list(range(100_000)), *[[1, 2, 3]] * 4])
    assert_same_rows(
        find_frequent_itemsets(baskets, 5, 4),
        [([1, 2], 5), ([1, 3], 5), ([2, 3], 5), ([1, 2, 3], 5)],
    )


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(4).sample(range(-10_000, 10_000), 1400)
    chain = nodes[:1000]
    star = nodes[1000:1390]
    ring = nodes[1390:]
    self_loop = (20_000, 20_000)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        self_loop,
    ]
    result = connected_components(
        create_small_dataframe(spark, edges * 2, "first bigint, second bigint")
    )
    assert_same_rows(
        result,
        [
            (node, min(group), len(group))
            for group in (chain, star, ring)
            for node in group
        ],
    )


@pytest.mark.parametrize("broadcast_limit, ordinary_size", [(0, 128), (1000, 4)])
def test_page_rank_matches_exact_solution(
    spark, monkeypatch, baskets, broadcast_limit, ordinary_size
):
    monkeypatch.setattr("wardlight.operators.joins.MAX_BROADCAST_ROWS", broadcast_limit)
    baskets = [*baskets, [72, 73], [73, 74], [0, 1], [2], [3, 63, 64, 127, 128]]
    weights = np.zeros((129, 129))
    for basket in filter(None, baskets):
        weights[np.ix_(basket, basket)] += 1 - np.eye(len(basket))
    nodes = np.flatnonzero(weights.any(axis=0))
    weights = weights[np.ix_(nodes, nodes)]
    num_nodes = len(nodes)
    solution = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranks = sorted(
        page_rank(
            make_baskets_df(spark, baskets), ordinary_size=ordinary_size
        ).collect()
    )
    assert [row.score for row in ranks] == pytest.approx(solution, rel=1e-4)
    assert [row[:3] for row in ranks] == list(
        zip(nodes, (weights > 0).sum(axis=0), weights.sum(axis=0))
    )
