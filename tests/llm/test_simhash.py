import random
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.corpora import (
    collect_checked,
    lowercase_ascii,
    with_conflicting_columns,
    extract_words,
)
from wardlight.llm.queries import near_duplicate_groups
from wardlight.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from wardlight.sources.literals import create_small_dataframe


def fingerprint(text: str | None) -> int:
    words = extract_words(lowercase_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(
    fingerprints: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    docs_with_ids = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            simhash,
            min(
                (
                    doc_id
                    for doc_id, value in docs_with_ids
                    if value in components[simhash]
                ),
                default=None,
            ),
            components[simhash],
        )
        for row, simhash in zip(rows, fingerprints)
    ]


def test_edge_case_documents_match_brute_force_after_executor_loss(
    spark, odd_folder, expected
):
    assert any(len(component) > 2 for *_, component in expected)
    expected_hex = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id, _ in expected
    ]
    groups_df = near_duplicate_groups(spark, odd_folder)
    simulate_executor_loss(spark)
    assert_same_rows(groups_df, expected_hex)


def test_preserves_extra_columns(documents, expected):
    groups_df = group_near_duplicates(
        with_conflicting_columns(documents, "fingerprint", "component_id")
    )
    assert_same_rows(
        collect_checked(groups_df, "doc_id", "component_id"),
        [(doc_id, component_id) for doc_id, _, component_id, _ in expected],
    )


def test_keeps_exactly_one_row_per_group(documents, expected):
    component_ids = {
        component: (component_id,) for _, _, component_id, component in expected
    }
    assert_same_rows(
        collect_checked(
            drop_near_duplicates(with_conflicting_columns(documents)), "doc_id"
        ),
        component_ids.values(),
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_spanning_edges_match_brute_force_components_with_skewed_buckets(
    spark, distance
):
    rng, fingerprints = random.Random(distance), set()
    for flippable_bits in (range(64), range(10), range(26, 38), range(52, 64)):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 7)))
            for _ in range(120)
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = find_spanning_edges(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
        distance,
        tile_size=7,
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
