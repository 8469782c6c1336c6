"""Ragged arrays, stored as a flat array of values plus `offsets` marking each list's start and the last list's end."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (offsets,) = is_boundary.nonzero()
    return offsets[:-1], offsets[1:] - offsets[:-1]


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    totals[nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], dtype=totals.dtype
    )
    return totals


def slices_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that cover all items. Each fits within `budget` or holds a single oversized item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(offsets.searchsorted(offsets[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to one value by repeated doubling. The spans combined in the last step may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. Hashes can collide, so a match identifies a candidate but does not prove equality."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed *= _GOLDEN_RATIO
        mixed += right
        return mixed

    return sliding_reduce(
        (symbols.astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO, ngram_size, combine
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow list-of-structs array from one flat array per field."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
