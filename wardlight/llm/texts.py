"""Vectorized byte and word operations on batches of texts, without creating a Python object per text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import to_list_array, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. Nulls are treated as empty values."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets. This is the inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def lower_ascii(texts: pa.Array) -> pa.LargeBinaryArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    data, offsets = flatten_bytes(texts)
    return to_binary_array(data + is_between(data, "A", "Z") * np.uint8(32), offsets)


def join_words(words: pa.LargeBinaryArray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pc.binary_join(
        to_list_array(words, offsets), pa.scalar(b" ", pa.large_binary())
    )


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class Words:
    values: pa.LargeBinaryArray
    bounds: np.ndarray
    """Offsets of each text's words in `values`."""
    starts: np.ndarray
    ends: np.ndarray
    byte_bounds: np.ndarray
    """Offsets of each text in the batch's byte buffer. `starts` and `ends` index the same buffer."""


def split_words(texts: pa.Array) -> Words:
    data, byte_offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    values = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return Words(values, starts.searchsorted(byte_offsets), starts, ends, byte_offsets)
