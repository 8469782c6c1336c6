"""Text structure and repetition statistics used as inputs to the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wardlight.llm.arrays import (
    flatten_lists,
    ngram_hashes,
    parent_indices,
    concat_ranges,
    find_runs,
    segmented_sum,
)
from wardlight.llm.blocks import Columns, add_columns
from wardlight.llm.texts import (
    to_binary_array,
    flatten_bytes,
    is_between,
    is_whitespace,
    dictionary_encode,
    split_words,
)

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines whose last word ends like a sentence",
    "n_distinct_words": "different words",
    "top_word_count": "uses of the most frequent word",
    "n_letter_words": "words with an ASCII letter or any other script's character",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
}

_SYMBOLS, _SENTENCE_ENDS = b"#*$%&|<>", b'.!?"'
_REPEAT_WORDS = 8


def measure_quality(documents: DataFrame, *, keep_text: bool = True) -> DataFrame:
    """Add the `SIGNALS` columns, computed exactly over the full text. All are 0 for a null or empty text."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return add_columns(
        documents,
        lambda block: _compute_signals(block["text"]),
        schema,
        drop=[] if keep_text else ["text"],
    )


def _compute_signals(texts: pa.Array) -> Columns:
    text_bytes, byte_bounds = flatten_bytes(texts)
    words = split_words(texts)
    word_ids, distinct_words = dictionary_encode(words.values)
    doc_idx = parent_indices(np.diff(words.bounds))
    word_bytes, word_byte_bounds = flatten_bytes(distinct_words)

    def count_matches(
        byte_mask: np.ndarray, *, once_per_word: bool = False
    ) -> np.ndarray:
        per_word = segmented_sum(byte_mask, word_byte_bounds)
        return segmented_sum(
            (per_word > 0 if once_per_word else per_word)[word_ids], words.bounds
        )

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    lines, line_bounds = flatten_lists(
        pc.split_pattern(to_binary_array(text_bytes, byte_bounds), b"\n")
    )
    line_bytes, line_byte_bounds = flatten_bytes(lines)
    is_nonblank = segmented_sum(~is_whitespace(line_bytes), line_byte_bounds) > 0
    line_doc_idx = parent_indices(np.diff(line_bounds))[is_nonblank]
    distinct_line_doc_idx, _ = _count_pairs(
        line_doc_idx, dictionary_encode(lines)[0][is_nonblank]
    )
    line_starts, words_per_line = find_runs(
        np.flatnonzero(text_bytes == ord("\n")).searchsorted(words.starts) + doc_idx
    )
    last_word_idx = line_starts + words_per_line - 1
    distinct_word_doc_idx, word_counts = _count_pairs(doc_idx, word_ids)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, distinct_word_doc_idx, word_counts)

    signals = {
        "n_words": np.diff(words.bounds),
        "word_chars": count_matches(word_bytes & 0xC0 != 0x80),
        "n_symbols": count_matches(np.isin(word_bytes, list(_SYMBOLS))),
        "n_dup_lines": count_per_doc(line_doc_idx)
        - count_per_doc(distinct_line_doc_idx),
        "n_repeat_words": segmented_sum(
            _in_repeated_window(word_ids, doc_idx, words.bounds), words.bounds
        ),
        "n_lines": count_per_doc(line_doc_idx),
        "n_closed_lines": count_per_doc(
            doc_idx[
                last_word_idx[
                    np.isin(
                        text_bytes[words.ends[last_word_idx] - 1], list(_SENTENCE_ENDS)
                    )
                ]
            ]
        ),
        "n_distinct_words": count_per_doc(distinct_word_doc_idx),
        "top_word_count": top_word_count,
        "n_letter_words": count_matches(
            is_between(word_bytes | 0x20, "a", "z") | (word_bytes >= 0xC3),
            once_per_word=True,
        ),
        "n_capitals": count_matches(is_between(word_bytes, "A", "Z")),
        "n_digits": count_matches(is_between(word_bytes, "0", "9")),
    }
    return [signals[name] for name in SIGNALS]


def _count_pairs(
    doc_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and occurrence count of each distinct (document, value) pair."""
    pairs = np.sort(doc_idx << 32 | values)
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, counts


def _in_repeated_window(
    word_ids: np.ndarray, doc_idx: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same document.

    Candidates are found by hash, then compared exactly to rule out collisions.
    """
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - _REPEAT_WORDS + 1, 0)
    )
    doc_word_keys = doc_idx << 32 | word_ids
    candidates = starts[
        pd.Index(ngram_hashes(doc_word_keys, _REPEAT_WORDS)[starts]).duplicated(
            keep=False
        )
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    if len(candidates):
        windows = sliding_window_view(doc_word_keys, _REPEAT_WORDS)[candidates].view(
            np.uint8
        )
        window_ids, _ = dictionary_encode(
            to_binary_array(
                windows.ravel(), np.arange(len(candidates) + 1) * windows.shape[1]
            )
        )
        repeated_starts = candidates[np.bincount(window_ids)[window_ids] > 1]
        for offset in range(_REPEAT_WORDS):
            is_repeated[repeated_starts + offset] = True
    return is_repeated
