import random
import re

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.failures import simulate_executor_loss
from tests.llm.corpora import (
    collect_checked,
    make_corpus,
    digest,
    generate_text,
    with_conflicting_columns,
)
from wardlight.llm.inputs import read_corpus_table
from wardlight.llm.queries import repeated_bytes
from wardlight.llm.segments import Windows, group_segments, find_shared_locations
from wardlight.llm.suffix_array import suffix_arrays
from wardlight.llm.suffix_dedup import remove_repeated_bytes
from wardlight.llm.texts import flatten_bytes


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, removed spans and retained bytes after substring deduplication."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, mask) if not removed),
        )
    return [results[row[:2]] for row in rows]


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))], ids=len
)
def test_suffix_arrays_are_sorted(alphabet):
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 60))) * rng.randint(1, 4)
        for _ in range(300)
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert suffix_arrays(data, offsets).tolist() == expected


def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor():
    rng = random.Random(0)
    windows = Windows(12, 4, of_words=False)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 70_000, 13, 500)
    ] + [b"a" * 40_000]
    anchors = {}
    for text, segments in zip(texts, windows.locate(pa.array(texts)).to_pylist()):
        all_starts = []
        for segment in segments:
            starts = range(segment["start"], segment["start"] + segment["length"] - 11)
            assert all(
                anchors.setdefault(text[i : i + 12], segment["anchor"])
                == segment["anchor"]
                for i in starts
            )
            assert len(starts) <= 12 and (
                segment["periodic"]
                or len({text[i : i + 12] for i in starts}) == len(starts)
            )
            all_starts += starts
        assert all_starts == list(range(len(text) - 11))


@pytest.mark.parametrize("folder", ["odd_folder", "typical"])
def test_dedup_matches_brute_force_after_executor_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_corpus_table(spark, data_dir).collect()
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), digest(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_dedup(rows, 100)
    ]
    actual_df = repeated_bytes(spark, data_dir)
    simulate_executor_loss(spark)
    assert_same_rows(actual_df, expected)


def test_splitting_skewed_anchors_preserves_results(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab\0", [9, 9, 1], k=rng.randint(0, 150)))
        for _ in range(60)
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(make_corpus(spark, texts), "kept", "removed_spans"),
        14,
        max_variants=2,
    )
    actual = collect_checked(deduped_df, "doc_id", "n_bytes", "removed_spans", "kept")
    assert_same_rows(actual, brute_force_dedup(list(enumerate(texts)), 14))


def test_boilerplate_in_distinct_contexts_respects_max_variants(spark):
    rng = random.Random(3)
    windows = Windows(100, 32, of_words=False)
    boilerplate = generate_text(rng, 40)[:95]
    documents = make_corpus(
        spark,
        [
            generate_text(rng, 20) + boilerplate + generate_text(rng, 20)
            for _ in range(400)
        ],
    )
    segments = group_segments(
        documents, find_shared_locations(documents, windows), windows, max_variants=20
    )
    assert (
        segments.select("anchor", "content")
        .distinct()
        .groupBy("anchor")
        .count()
        .filter("count > 20")
        .isEmpty()
    )


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    # The first and last characters differ by only one byte, so the duplicate span starts and ends mid-character.
    deduped_df = remove_repeated_bytes(
        make_corpus(spark, ["é-middle-é", "x©-middle-èy"]), 8, whole_characters=True
    )
    assert_same_rows(
        deduped_df.select("doc_id", "kept"), [(0, "é-middle-é".encode()), (1, b"xy")]
    )
