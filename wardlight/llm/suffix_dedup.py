"""Deduplicate long byte strings using suffix arrays, keeping the first occurrence (based on Lee et al., 2022).

A suffix array over the whole corpus would not fit on one machine. Instead, segments that share an anchor
are concatenated into a small text (see `segments`). Equal windows are adjacent in its suffix array, which
identifies the first occurrence of each. Every other window in those segments is a duplicate.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slices_by_budget,
    concat_ranges,
    find_runs,
    segmented_sum,
)
from wardlight.llm.blocks import Columns, add_columns, map_batches, rebatch_by_key
from wardlight.llm.segments import (
    DOCUMENT_KEY,
    Windows,
    deduplicate_segments,
    group_segments,
    merge_overlapping_segments,
    find_shared_locations,
    with_spans,
)
from wardlight.llm.suffix_array import suffix_arrays
from wardlight.llm.texts import flatten_bytes

_BYTES_HELD, _BYTES_SORTED_AT_ONCE = 2**24, 2**19


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 100,
    *,
    whole_characters: bool = False,
    max_variants: int = 256,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur earlier in the corpus.

    An occurrence is earlier if it has a smaller `doc_id`, or a smaller start offset in the same text.
    Matches are found in the original input and may overlap, but never cross documents. `text` is replaced
    by `n_bytes`, `removed_spans` (maximal half-open byte ranges) and `kept` (the remaining bytes). With
    `whole_characters`, spans are expanded to character boundaries so that `kept` is valid UTF-8.
    `max_variants` limits the amount of text per suffix array and does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows with the
    same id and text count as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash. Empty input returns no rows. Existing columns with the output
    names are overwritten.
    """
    windows = Windows(min_length, min(32, (min_length + 1) // 2), of_words=False)
    locations = find_shared_locations(documents, windows)
    segments = group_segments(
        documents, locations, windows, max_variants, deduplicate_segments
    )
    first_occurrences = map_batches(
        segments.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_find_first_occurrences, windows),
        "id long, digest long, start int, end int",
    )
    return add_columns(
        with_spans(
            documents, _find_repeated_spans(locations, first_occurrences, min_length)
        ),
        partial(_remove_byte_spans, whole_characters=whole_characters),
        "n_bytes long, removed_spans array<struct<start: int, end: int>>, kept binary",
        drop=["text"],
    )


def _find_first_occurrences(
    windows: Windows, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the ranges of start offsets at which windows first occur. Segments must be sorted by anchor."""
    for block in rebatch_by_key(batches, "anchor", _BYTES_HELD):
        # If an anchor has a single, non-periodic segment, its windows are unique and need no comparison.
        group_starts, variant_counts = find_runs(block["anchor"].to_numpy())
        singletons = group_starts[variant_counts == 1]
        singletons = singletons[
            ~windows.locate(block["content"].take(singletons))
            .flatten()
            .field("periodic")
            .to_numpy(False)
        ]
        *document_key, start, content = (
            block.take(singletons).select([*DOCUMENT_KEY, "start", "content"]).columns
        )
        yield *document_key, start, start.to_numpy() + pc.binary_length(
            content
        ).to_numpy() - (windows.size - 1)

        passages = merge_overlapping_segments(
            block.take(np.delete(np.arange(len(block)), singletons)), windows.size - 1
        )
        group_starts, passage_counts = find_runs(passages["anchor"].to_numpy())
        group_bytes = segmented_sum(
            pc.binary_length(passages["content"]).to_numpy(),
            lengths_to_offsets(passage_counts),
        )
        # Batch texts of similar size together, since their suffix sorts take about the same number of steps.
        size_order = group_bytes.argsort()
        for chunk in slices_by_budget(group_bytes[size_order], _BYTES_SORTED_AT_ONCE):
            row_idx = concat_ranges(
                group_starts[size_order[chunk]], passage_counts[size_order[chunk]]
            )
            yield _find_first_occurrences_by_suffix_array(
                passages.take(row_idx), windows.size
            )


def _find_first_occurrences_by_suffix_array(
    segments: pa.RecordBatch, window_size: int
) -> Columns:
    data, offsets = flatten_bytes(segments["content"])
    segment_idx = parent_indices(np.diff(offsets))
    anchor_group_starts, _ = find_runs(segments["anchor"].to_numpy())
    suffixes = suffix_arrays(data, np.append(offsets[anchor_group_starts], len(data)))
    suffixes = suffixes[suffixes + window_size <= offsets[segment_idx[suffixes] + 1]]
    window_group_starts, _ = find_runs(
        sliding_window_view(data, window_size)[suffixes].view(f"S{window_size}").ravel()
    )
    first_positions = np.sort(np.minimum.reduceat(suffixes, window_group_starts))

    run_starts, run_lengths = find_runs(
        first_positions - np.arange(len(first_positions)) + segment_idx[first_positions]
    )
    row_idx = segment_idx[first_positions[run_starts]]
    start = (
        segments["start"].to_numpy()[row_idx]
        + first_positions[run_starts]
        - offsets[row_idx]
    )
    return (
        segments["id"].take(row_idx),
        segments["digest"].take(row_idx),
        start,
        start + run_lengths,
    )


def _find_repeated_spans(
    locations: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's byte spans covered by windows at `locations` that are not first occurrences.

    Both inputs describe disjoint ranges of window starts, and `first_occurrences` is contained in
    `locations`. Their difference is therefore bounded by the endpoints that appear an odd number of times.
    """
    starts = "places.start"
    stops = (
        f"transform(places, place -> place.start + place.length - {window_size - 1})"
    )
    boundaries_expr = (
        f"concat(array_except({starts}, {stops}), array_except({stops}, {starts}))"
    )
    endpoints = locations.selectExpr(
        *DOCUMENT_KEY, f"explode({boundaries_expr}) AS point"
    ).union(first_occurrences.selectExpr(*DOCUMENT_KEY, "explode(array(start, end))"))
    span_endpoints = (
        endpoints.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "point")
        .count()
        .filter("count % 2 = 1")
    )
    sorted_endpoints = span_endpoints.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("point")).alias("points")
    )
    span_expr = (
        f"i -> struct(points[i] AS start, points[i + 1] + {window_size - 1} AS end)"
    )
    return sorted_endpoints.selectExpr(
        *DOCUMENT_KEY,
        f"transform(sequence(0, size(points) - 2, 2), {span_expr}) AS removed_spans",
    )


def _remove_byte_spans(block: pa.RecordBatch, whole_characters: bool) -> Columns:
    byte_counts = []
    removed_spans = []
    deduplicated_texts = []
    texts = block["text"].cast(pa.large_binary()).fill_null(b"")
    for text, spans in zip(texts.to_pylist(), block["removed_spans"].to_pylist()):
        endpoints = []
        for span in spans or ():
            start, end = (
                _expand_to_char_boundaries(text, **span)
                if whole_characters
                else (span["start"], span["end"])
            )
            if endpoints and start <= endpoints[-1]:
                endpoints[-1] = end
            else:
                endpoints += start, end
        byte_counts.append(len(text))
        removed_spans.append(list(zip(endpoints[::2], endpoints[1::2])))
        deduplicated_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *endpoints[1::2]], [*endpoints[::2], len(text)]
                )
            )
        )
    return byte_counts, removed_spans, deduplicated_texts


def _expand_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    while start and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end
