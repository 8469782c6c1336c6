"""Partition a corpus's sliding windows into bounded-size groups that co-locate equal windows.

A window's *anchor* is the minimum hash of its n-grams (a minimizer; Roberts et al., 2004), so equal
windows have equal anchors. Adjacent windows usually share an anchor and are shuffled together as a
*segment*. A window whose anchor occurs only once cannot be a duplicate, so its text is never extracted.
Each shared anchor is then re-keyed to one of the *zones* of text it occurs in, so the segments of a
repeated passage stay together and can be merged again. Hashes are used only for partitioning; the
operators compare the actual text.

Documents are keyed by `id` (`doc_id`, or the maximum long if null) and `digest` (a hash of the text).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    to_struct_list_array,
    lengths_to_offsets,
    ngram_hashes,
    parent_indices,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from wardlight.llm.blocks import add_columns
from wardlight.llm.texts import (
    to_binary_array,
    flatten_bytes,
    dictionary_encode,
    split_words,
)
from wardlight.operators.joins import skew_safe_join, union_by_name
from wardlight.operators.lineage import materialize_and_clean_shuffle, temporary_table

DOCUMENT_KEY = ("id", "digest")

ZONE_BITS = 11
"""A zone is an aligned range of 2 ** ZONE_BITS bytes within one document."""

_LOCATIONS_SCHEMA = (
    "places array<struct<start: int, length: int, anchor: long, periodic: boolean>>"
)
_MAX_SYMBOLS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `size` bytes or words, anchored by n-grams of length `gram`."""

    size: int
    gram: int
    of_words: bool

    def __post_init__(self):
        if not 1 <= self.gram <= self.size:
            raise ValueError("A window needs at least one symbol.")

    def finer(self) -> Iterator["Windows"]:
        """Yield the same windows with progressively longer n-grams, up to the window size."""
        slack = self.size - self.gram
        while slack:
            slack //= 9
            yield Windows(self.size, self.size - slack, self.of_words)

    def locate(self, texts: pa.Array) -> pa.ListArray:
        """Return the byte range and anchor of each text's segments. Every window belongs to exactly one segment."""
        if self.of_words:
            words = split_words(texts)
            word_ids, vocabulary = dictionary_encode(words.values)
            symbols = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)), np.uint64
            )[word_ids]
            offsets = words.bounds
            byte_offsets = words.byte_bounds
        else:
            symbols, offsets = flatten_bytes(texts)
            byte_offsets = offsets
        text_idx, start, n_windows, anchor, periodic = self._anchor_runs(
            symbols, offsets
        )
        end = start + n_windows + self.size - 1
        if self.of_words:
            start = words.starts[start]
            end = words.ends[end - 1]
        return to_struct_list_array(
            text_idx.searchsorted(np.arange(len(offsets))),
            start=start - byte_offsets[text_idx],
            length=end - start,
            anchor=anchor.view(np.int64),
            periodic=periodic,
        )

    def _anchor_runs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, first window, window count, anchor and whether it may be periodic."""
        run_starts, anchors, periodic = self._anchor_changes(symbols)
        eligible_texts = np.flatnonzero(np.diff(offsets) >= self.size)
        low = offsets[eligible_texts]
        high = offsets[eligible_texts + 1] - self.size + 1
        first_run = run_starts.searchsorted(low, "right") - 1
        run_counts = run_starts.searchsorted(high) - first_run
        run_idx = concat_ranges(first_run, run_counts)
        text_idx = parent_indices(run_counts)
        start = np.maximum(run_starts[run_idx], low[text_idx])
        stop = np.minimum(
            np.append(run_starts[1:], len(symbols))[run_idx], high[text_idx]
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs into fixed-size chunks.
        n_chunks = -((start - stop) // self.size)
        parent_idx = parent_indices(n_chunks)
        start = start[parent_idx] + concat_ranges(0, n_chunks) * self.size
        run_idx = run_idx[parent_idx]
        return (
            eligible_texts[text_idx[parent_idx]],
            start,
            np.minimum(stop[parent_idx] - start, self.size),
            anchors[run_idx],
            periodic[run_idx],
        )

    def _anchor_changes(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor run's start, its anchor, and whether the anchor's n-gram recurs within the run."""
        ngrams_per_window = self.size - self.gram + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        recurrences = [np.empty(0, np.int64)]
        for offset in range(0, len(symbols) - self.size + 1, _MAX_SYMBOLS_PER_BATCH):
            hashes = ngram_hashes(
                symbols[offset : offset + _MAX_SYMBOLS_PER_BATCH + self.size], self.gram
            )
            minimizers = sliding_reduce(hashes, ngrams_per_window, np.minimum)
            change_idx, _ = find_runs(minimizers)
            starts.append(offset + change_idx)
            anchors.append(minimizers[change_idx])
            # A run can contain duplicate windows only if an incoming n-gram matches the current anchor.
            recurrence_idx = np.flatnonzero(
                hashes[ngrams_per_window:] == minimizers[:-1]
            )
            recurrences.append(offset + recurrence_idx)
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        change_idx, _ = find_runs(anchors)
        periodic = np.zeros(len(change_idx), bool)
        periodic[
            starts[change_idx].searchsorted(np.concatenate(recurrences), "right") - 1
        ] = True
        return starts[change_idx], anchors[change_idx], periodic


def find_shared_locations(documents: DataFrame, windows: Windows) -> DataFrame:
    """Return the locations (`places`) of segments whose anchor repeats, for each document that has any."""
    all_locations = _with_segment_locations(
        _select_contents(documents), windows, drop=["content"]
    ).select(*DOCUMENT_KEY, F.inline("places"))
    with temporary_table(all_locations) as locations:
        zone = F.xxhash64(*DOCUMENT_KEY, F.shiftright("start", ZONE_BITS))
        anchor_counts = locations.groupBy("anchor").agg(
            F.expr("sum(int(periodic) + 1) AS seen"), F.min(zone).alias("zone")
        )
        repeated_anchors = (
            anchor_counts.filter("seen > 1").drop("seen").hint("shuffle_hash")
        )
        shared_locations = skew_safe_join(
            locations, repeated_anchors, ["anchor"], "inner"
        )
        location = F.struct("start", "length", F.col("zone").alias("anchor"))
        return materialize_and_clean_shuffle(
            shared_locations.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(location).alias("places")
            )
        )


def group_segments(
    documents: DataFrame,
    locations: DataFrame,
    windows: Windows,
    max_variants: int,
    merge: Callable[[DataFrame], DataFrame] = lambda segments: segments,
) -> DataFrame:
    """Extract the segments at `locations` as (`id`, `digest`, `start`, `anchor`, `content`) and apply `merge`.

    Each anchor is limited to `max_variants` distinct segments. Segments of a skewed anchor, such as a
    common phrase in many different contexts, are split again using longer n-grams that distinguish those
    contexts. Every window is preserved, and equal windows still share an anchor. If the n-gram had to span
    the whole window, `finest` is true and the variants differ only in whitespace or periodic repetition.
    """
    finished = []
    segments = materialize_and_clean_shuffle(
        merge(
            _explode_segments(
                _select_contents(documents).join(locations, list(DOCUMENT_KEY))
            )
        )
    )
    segments = segments.withColumn("finest", F.lit(windows.gram == windows.size))
    for finer_windows in windows.finer():
        variant_counts = segments.groupBy("anchor").agg(
            F.count_distinct(F.xxhash64("content")).alias("variants")
        )
        skewed_anchors = materialize_and_clean_shuffle(
            variant_counts.filter(F.col("variants") > max_variants).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        finished.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        segments = materialize_and_clean_shuffle(
            merge(
                _explode_segments(
                    _with_segment_locations(
                        segments.join(skewed_anchors, "anchor", "left_semi"),
                        finer_windows,
                    )
                )
            )
        )
        segments = segments.withColumn(
            "finest", F.lit(finer_windows.gram == finer_windows.size)
        )
    return union_by_name([*finished, segments])


def deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, since only it can contain a first occurrence.

    Duplicates are partially aggregated before the shuffle.
    """
    earliest = segments.groupBy("anchor", "content").agg(
        F.min(F.struct(*DOCUMENT_KEY, "start")).alias("origin")
    )
    return earliest.select("origin.*", "anchor", "content")


def merge_overlapping_segments(
    segments: pa.RecordBatch, min_overlap: int
) -> pa.RecordBatch:
    """Merge segments with the same anchor and zone that overlap by at least `min_overlap` bytes.

    The result is sorted by anchor and location.
    """
    sort_keys = ("anchor", *DOCUMENT_KEY, "start")
    segments = segments.sort_by([(name, "ascending") for name in sort_keys])
    *group_keys, start = (segments[name].to_numpy() for name in sort_keys)
    data, offsets = flatten_bytes(segments["content"])
    lengths = np.diff(offsets)
    overlap = np.roll(start + lengths, 1) - start
    overlap[overlap < min_overlap] = 0
    for values in (*group_keys, start >> ZONE_BITS):
        overlap[find_runs(values)[0]] = 0
    keep_mask = np.tile([False, True], len(lengths)).repeat(
        np.column_stack([overlap, lengths - overlap]).ravel()
    )
    group_starts = np.flatnonzero(overlap == 0)
    content = to_binary_array(
        data[keep_mask],
        lengths_to_offsets(lengths - overlap)[np.append(group_starts, len(lengths))],
    )
    return (
        segments.select(sort_keys).take(group_starts).append_column("content", content)
    )


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join `removed_spans` onto the documents by `id` and `digest`. Unmatched documents get null."""
    documents, spans = documents.drop("removed_spans"), materialize_and_clean_shuffle(
        spans
    )
    join_condition = [
        column == spans[name]
        for name, column in _document_key_columns(documents).items()
    ]
    return documents.join(spans, join_condition, "left").drop(
        *(spans[name] for name in DOCUMENT_KEY)
    )


def _document_key_columns(documents: DataFrame) -> dict[str, Column]:
    doc_id = documents["doc_id"].cast("long")
    text = documents["text"]
    return {"id": F.coalesce(doc_id, F.lit(2**63 - 1)), "digest": F.xxhash64(text)}


def _select_contents(documents: DataFrame) -> DataFrame:
    key_columns = (
        column.alias(name) for name, column in _document_key_columns(documents).items()
    )
    return documents.select(
        *key_columns,
        F.lit(0).alias("start"),
        documents["text"].cast("binary").alias("content"),
    )


def _with_segment_locations(
    contents: DataFrame, windows: Windows, drop: list[str] | None = None
) -> DataFrame:
    return add_columns(
        contents,
        lambda block: [windows.locate(block["content"])],
        _LOCATIONS_SCHEMA,
        drop=drop or [],
        sized_by="content",
    )


def _explode_segments(contents: DataFrame) -> DataFrame:
    return contents.select(
        *DOCUMENT_KEY, "start", "content", F.explode("places").alias("place")
    ).selectExpr(
        *DOCUMENT_KEY,
        "start + place.start AS start",
        "place.anchor",
        "substring(content, place.start + 1, place.length) AS content",
    )
