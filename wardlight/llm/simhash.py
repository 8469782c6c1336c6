"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into m segments, each indexed in its own hash table. Fingerprints within Hamming
distance d differ by at most d // m bits in at least one segment. Each non-empty bucket therefore probes
the buckets within that radius of its value, and candidate pairs are verified on the full fingerprint.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split into bounded-size
tiles, and each task emits only a spanning forest of its verified edges.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlight.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    slices_by_budget,
    concat_ranges,
)
from wardlight.llm.blocks import Columns, add_columns, map_batches
from wardlight.llm.texts import join_words, lower_ascii, split_words
from wardlight.operators.components import connected_components
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle

_SEED = 42
_KEY = "_wardlight_key"
_MAX_PAIRS_PER_BATCH = 2**20


def add_fingerprints(
    documents: DataFrame, shingle_words: int = 3, *, keep_text: bool = True
) -> DataFrame:
    """Add `fingerprint`, a long in which each bit is set if more than half of the text's shingle hashes set it.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased, joined by spaces and hashed with
    XXH64. Repeated shingles count each time. A shorter text forms a single shingle, and a text with no
    words has fingerprint zero.
    """
    return add_columns(
        documents,
        lambda block: [_compute_fingerprints(block["text"], shingle_words)],
        "fingerprint long",
        drop=[] if keep_text else ["text"],
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest `doc_id` in the row's connected component.

    Rows are linked if their fingerprints are within Hamming distance `max_distance`. Null, empty and
    whitespace-only texts have fingerprint zero and are linked like any other; long texts are not truncated.
    Edges connect rows rather than ids, and duplicate rows get the same result. Rows with a null id are
    linked too, but `component_id` is null only if every id in the component is null. Empty input returns
    no rows. Existing columns with the output names are overwritten.
    """
    fingerprinted = materialize_and_clean_shuffle(
        add_fingerprints(
            documents.drop("component_id"), shingle_words, keep_text=keep_text
        )
    )
    roots = _with_roots(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        max_distance,
    )
    component_ids = skew_safe_join(
        roots,
        roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return skew_safe_join(
        fingerprinted,
        component_ids.select("fingerprint", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each group defined by `group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smallest text hash.
    """
    keyed_documents = documents.withColumn(
        _KEY, F.struct(F.isnull("doc_id"), F.zeroifnull("doc_id"), F.xxhash64("text"))
    )
    fingerprinted = add_fingerprints(
        keyed_documents.select(_KEY, "text"), shingle_words, keep_text=False
    )
    roots = _with_roots(
        fingerprinted.groupBy("fingerprint").agg(F.min(_KEY).alias(_KEY)), max_distance
    )
    canonical_keys = materialize_and_clean_shuffle(
        roots.groupBy("root").agg(F.min(_KEY).alias(_KEY)).drop("root")
    )
    return keyed_documents.dropDuplicates([_KEY]).join(canonical_keys, _KEY).drop(_KEY)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return spanning edges (`first`, `second`) between distinct fingerprints.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    `tile_size` is the number of fingerprints from one bucket that are shuffled together. It does not
    affect the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    n_segments = max(2, max_distance // 2 + 1)
    width = -(-64 // n_segments)
    radius = max_distance // n_segments
    bit_ranges = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    segment_values = (
        F.shiftright("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        for low, high in bit_ranges
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*segment_values)).alias("segment", "value")
    )
    oversized_buckets = (
        entries.groupBy("segment", "value")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).alias(
        "tile"
    )
    buckets = materialize_and_clean_shuffle(
        skew_safe_join(entries, oversized_buckets, ["segment", "value"])
        .groupBy("segment", "value", tile)
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    probe_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(width), n_flips)
    ]
    # Probe only from the bucket with the larger value, so each pair of buckets is compared once.
    probes = (
        buckets.withColumn("sought", F.explode(F.lit(probe_masks).cast("array<long>")))
        .withColumn("sought", F.expr("sought ^ value"))
        .filter("sought <= value")
        .selectExpr(
            "segment",
            "sought AS value",
            "if(sought = value, tile, -1) AS from_tile",
            "members AS seekers",
        )
    )
    candidates = probes.join(buckets.hint("shuffle_hash"), ["segment", "value"]).filter(
        "from_tile < tile OR (from_tile = tile AND size(members) > 1)"
    )
    return map_batches(
        candidates.select("seekers", "members"),
        partial(_verify_candidate_pairs, max_distance),
        "first long, second long",
    )


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each distinct fingerprint's connected component."""
    fingerprints = materialize_and_clean_shuffle(fingerprints)
    components = connected_components(
        materialize_and_clean_shuffle(find_spanning_edges(fingerprints, max_distance))
    )
    roots = fingerprints.join(
        components.selectExpr("node AS fingerprint", "component AS root"),
        "fingerprint",
        "left",
    )
    return materialize_and_clean_shuffle(
        roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(lower_ascii(texts))
    joined_text = join_words(words.values, words.bounds[[0, -1]])[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    n_words = np.diff(words.bounds)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = n_words - shingle_sizes + (n_words > 0)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    text_idx = parent_indices(n_shingles)
    byte_ranges = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + shingle_sizes[text_idx]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined_text[start:end], _SEED) for start, end in byte_ranges],
        "<u8",
    )

    # Building a histogram of byte values first takes an eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    bit_counts = np.hstack(
        [
            np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        (probes, probe_offsets), (members, member_offsets) = map(
            flatten_lists, batch.columns
        )
        fingerprints, nodes = np.unique(
            np.concatenate([probes.to_numpy(), members.to_numpy()]), return_inverse=True
        )
        row_idx = parent_indices(np.diff(probe_offsets))
        candidate_counts = np.diff(member_offsets)[row_idx]
        candidate_starts = member_offsets[row_idx] + len(probes)
        parent = np.arange(len(fingerprints))
        for chunk in slices_by_budget(candidate_counts, _MAX_PAIRS_PER_BATCH):
            left = nodes[chunk].repeat(candidate_counts[chunk])
            right = nodes[
                concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
            ]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            parent = _union_components(parent, left[is_match], right[is_match])
        has_parent = parent != np.arange(len(fingerprints))
        yield fingerprints[parent[has_parent]], fingerprints[has_parent]


def _union_components(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair in a union-find forest with full path compression."""
    while (disjoint := parent[left] != parent[right]).any():
        left = parent[left[disjoint]]
        right = parent[right[disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
