"""Remove long word sequences that appear in an earlier document, using sharded suffix automata.

The reference set holds one copy of every passage that may be duplicated. It is sharded by anchor (see
`segments`), so each document segment is matched only against the automaton that can contain its windows.
The work therefore scales with corpus size rather than with shards times documents.

Automata are built on the executors and broadcast up to a byte budget, hottest shards first, so
boilerplate is matched without a shuffle. Segments of the remaining shards are shuffled by shard.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.arrays import (
    to_list_array,
    to_struct_list_array,
    lengths_to_offsets,
    flatten_lists,
    parent_indices,
    find_runs,
)
from wardlight.llm.blocks import (
    Columns,
    add_columns,
    to_record_batch,
    blocks,
    map_batches,
)
from wardlight.llm.segments import (
    DOCUMENT_KEY,
    ZONE_BITS,
    Windows,
    deduplicate_segments,
    group_segments,
    merge_overlapping_segments,
    find_shared_locations,
    with_spans,
)
from wardlight.llm.suffix_automaton import (
    AUTOMATON_SCHEMA,
    MAX_BYTES_PER_WORD,
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from wardlight.llm.texts import WHITESPACE_PATTERN, join_words, split_words
from wardlight.operators.joins import skew_safe_join
from wardlight.operators.lineage import materialize_and_clean_shuffle

_SPANS_SCHEMA = "id long, digest long, start long, end long"
_STRETCHES_PER_TASK = 10_000
_MAX_BROADCAST_SHARDS = 1024


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    shard_passages: int = 1024,
    broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Remove sequences of at least `min_words` words that also appear in a document with a smaller `doc_id`.

    Words are matched exactly against the original input, ignoring the whitespace between them. `text` is
    replaced by `n_words`, `removed_spans` (maximal half-open word ranges) and `kept` (the remaining words
    joined by single spaces). `shard_passages` controls the size of each automaton and `broadcast_bytes`
    caps the total broadcast size; neither affects the result.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows with the
    same id are never matched against each other, so duplicate rows get the same result. Null ids sort last.
    Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    windows = Windows(min_words, min(8, (min_words + 1) // 2), of_words=True)
    # Re-splitting a zone multiplies its segments, so allow it several shards' worth of passages first.
    segments = group_segments(
        documents,
        find_shared_locations(documents, windows),
        windows,
        8 * shard_passages,
    )
    reference = materialize_and_clean_shuffle(
        deduplicate_segments(_normalize_whitespace(segments))
    )

    shard = F.pmod(
        F.xxhash64("anchor"), F.lit(max(1, ceil(reference.count() / shard_passages)))
    )
    segments, reference = (
        df.withColumn("shard", shard) for df in (segments, reference)
    )
    max_bytes = F.sum(F.length("content") + 2 * min_words * MAX_BYTES_PER_WORD).alias(
        "max_bytes"
    )
    shard_stats = materialize_and_clean_shuffle(
        segments.groupBy("shard")
        .count()
        .join(reference.groupBy("shard").agg(max_bytes), "shard")
    )
    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )

    automata = _broadcast_automata(reference.where(is_broadcast))
    broadcast_matches = map_batches(
        segments.where(is_broadcast),
        partial(_match_with_broadcast, automata, min_words),
        _SPANS_SCHEMA,
    )
    shuffle_matches = _match_by_shard(
        *(df.where(~is_broadcast) for df in (segments, reference, shard_stats)),
        min_words,
    )
    spans = (
        broadcast_matches.union(shuffle_matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("removed_spans"))
    )
    schema = (
        "n_words long, removed_spans array<struct<start: int, end: int>>, kept binary"
    )
    result = add_columns(
        with_spans(documents, spans), _remove_word_spans, schema, drop=["text"]
    )
    return result.withColumn("kept", F.col("kept").cast("string"))


def _normalize_whitespace(segments: DataFrame) -> DataFrame:
    """Normalize whitespace in `finest` segments so that variants of a window deduplicate to one passage.

    Each of these segments gets its own digest to prevent it from being merged with overlapping segments.
    """
    is_finest = F.col("finest")
    normalized = F.regexp_replace(
        F.col("content").cast("string"), WHITESPACE_PATTERN, " "
    ).cast("binary")
    return segments.withColumns(
        {
            "content": F.when(is_finest, normalized).otherwise(F.col("content")),
            "digest": F.when(is_finest, F.xxhash64("digest", "start")).otherwise(
                F.col("digest")
            ),
        }
    )


def _select_broadcast_shards(shard_stats: DataFrame, budget: int) -> list[int]:
    """Return the top shards by segment count whose combined worst-case size fits within `budget`."""
    ranked = shard_stats.orderBy(F.desc("count"), "shard").take(_MAX_BROADCAST_SHARDS)
    return [
        row.shard
        for row, total_bytes in zip(
            ranked, np.cumsum([row.max_bytes for row in ranked])
        )
        if total_bytes <= budget
    ]


def _build_passage_automaton(passages: pa.RecordBatch) -> SuffixAutomaton:
    merged = merge_overlapping_segments(passages, min_overlap=1)
    return build_automaton(merged["content"], merged["id"].to_numpy())


def _broadcast_automata(reference: DataFrame) -> Broadcast:
    """Build one automaton per shard and broadcast a mapping from shard to automaton fields."""

    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        words, *arrays = _build_passage_automaton(to_record_batch(passages))
        fields = [
            pa.array([words]),
            *(to_list_array(values, np.array([0, len(values)])) for values in arrays),
        ]
        return pa.table(
            [passages["shard"][:1], *fields], ["shard", *SuffixAutomaton._fields]
        )

    automata_table = (
        reference.groupBy("shard")
        .applyInArrow(build_shard_automaton, f"shard long, {AUTOMATON_SCHEMA}")
        .toArrow()
    )
    return reference.sparkSession.sparkContext.broadcast(
        {
            shard.as_py(): (
                words.as_py(),
                *(array.values.to_numpy() for array in arrays),
            )
            for shard, words, *arrays in zip(*automata_table.columns)
        }
    )


def _match_with_broadcast(
    automata: Broadcast, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in blocks(batches, "content"):
        shards = block["shard"].to_numpy()
        matches = [
            _find_matching_spans(
                SuffixAutomaton(*automata.value[shard]),
                block.filter(shards == shard),
                min_words,
            )
            for shard in np.unique(shards)
        ]
        yield _merged(*map(np.concatenate, zip(*matches)))


def _merged(
    ids: np.ndarray, digests: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge overlapping spans within each document, since a finely split passage produces many small matches."""
    order = np.lexsort((starts, digests, ids))
    ids, digests, starts, ends = (
        values[order] for values in (ids, digests, starts, ends)
    )
    doc_offset = (
        np.cumsum((ids != np.roll(ids, 1)) | (digests != np.roll(digests, 1))) << 32
    )
    max_end = np.maximum.accumulate(doc_offset + ends)
    group_starts, group_sizes = find_runs(
        np.cumsum(doc_offset + starts > np.roll(max_end, 1))
    )
    return (
        ids[group_starts],
        digests[group_starts],
        starts[group_starts],
        (max_end - doc_offset)[group_starts + group_sizes - 1],
    )


def _match_by_shard(
    segments: DataFrame, reference: DataFrame, shard_stats: DataFrame, min_words: int
) -> DataFrame:
    """Cogroup segments and reference passages by shard and match them. Hot shards are salted by `lane`."""

    def match_group(shard_segments: pa.Table, shard_reference: pa.Table) -> pa.Table:
        queries, passages = _filter_match_candidates(
            to_record_batch(shard_segments), to_record_batch(shard_reference)
        )
        return pa.table(
            list(
                _find_matching_spans(
                    _build_passage_automaton(passages), queries, min_words
                )
            ),
            [*DOCUMENT_KEY, "start", "end"],
        )

    salt_counts = shard_stats.select(
        "shard", F.ceil(F.col("count") / _STRETCHES_PER_TASK).alias("lanes")
    )
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, F.shiftright("start", ZONE_BITS)), "lanes")
    salted_segments = skew_safe_join(segments, salt_counts, ["shard"]).withColumn(
        "lane", salt
    )
    replicated_reference = skew_safe_join(reference, salt_counts, ["shard"]).selectExpr(
        "shard AS own_shard",
        "explode(sequence(0, lanes - 1)) AS own_lane",
        "anchor",
        *DOCUMENT_KEY,
        "start",
        "content",
    )
    return (
        salted_segments.groupBy("shard", "lane")
        .cogroup(replicated_reference.groupBy("own_shard", "own_lane"))
        .applyInArrow(match_group, _SPANS_SCHEMA)
    )


def _filter_match_candidates(
    segments: pa.RecordBatch, passages: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Keep segments that share an anchor with an earlier passage, and passages that share one with a later segment."""
    segment_ids, passage_ids = (
        pd.Series(batch["id"].to_numpy(), batch["anchor"].to_numpy())
        for batch in (segments, passages)
    )
    min_passage_ids = (
        passage_ids.groupby(level=0)
        .min()
        .reindex(segment_ids.index, fill_value=2**63 - 1)
    )
    max_segment_ids = (
        segment_ids.groupby(level=0)
        .max()
        .reindex(passage_ids.index, fill_value=-(2**63))
    )
    return segments.filter((min_passage_ids < segment_ids).to_numpy()), passages.filter(
        (passage_ids < max_segment_ids).to_numpy()
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, segments: pa.RecordBatch, min_words: int
) -> Columns:
    """Return the document-relative byte ranges of maximal matches of at least `min_words` words."""
    segments = merge_overlapping_segments(segments, min_overlap=1)
    words = split_words(segments["content"])
    match_lengths = matching_statistics(automaton, words, segments["id"].to_numpy())
    last_word = np.flatnonzero(
        (match_lengths >= min_words) & (np.diff(match_lengths, append=0) != 1)
    )
    row_idx = words.bounds.searchsorted(last_word, "right") - 1
    shift = segments["start"].to_numpy()[row_idx] - words.byte_bounds[row_idx]
    start = words.starts[last_word - match_lengths[last_word] + 1] + shift
    end = words.ends[last_word] + shift
    return segments["id"].take(row_idx), segments["digest"].take(row_idx), start, end


def _remove_word_spans(block: pa.RecordBatch) -> Columns:
    words = split_words(block["text"])
    spans, span_offsets = flatten_lists(block["removed_spans"])
    shift = words.byte_bounds[parent_indices(np.diff(span_offsets))]
    start_counts, end_counts = (
        np.bincount(
            words.starts.searchsorted(endpoints.to_numpy() + shift),
            minlength=len(words.starts) + 1,
        )
        for endpoints in spans.flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    text_idx = parent_indices(np.diff(words.bounds))
    starts, lengths = find_runs(2 * text_idx + is_removed)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    first_word = starts - words.bounds[text_idx[starts]]
    return (
        np.diff(words.bounds),
        to_struct_list_array(
            starts.searchsorted(words.bounds),
            start=first_word,
            end=first_word + lengths,
        ),
        join_words(
            words.values.filter(~is_removed),
            lengths_to_offsets(~is_removed)[words.bounds],
        ),
    )
