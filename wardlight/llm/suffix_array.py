"""Suffix array construction by grouping (GSACA; Baier, 2016), without recursion or renaming.

Suffixes are initially grouped by their first byte. Phase 1 processes the groups in descending order.
Each member points to the previous suffix in a smaller group, whose prefix is then extended, moving it
into a new, higher group. After this phase, each group holds suffixes with the same longest Lyndon prefix.
Phase 2 processes the groups in ascending order and sorts each by the suffixes that follow the prefix.
Those belong to lower groups and are already sorted.

Each suffix is processed once and moves at most one other suffix, so the number of moves is linear. The
steps are sequential, so the work is vectorized across texts: each array operation handles one group per
text. Within a step, array sorts replace the paper's bucket lists.
"""

from itertools import pairwise

import numpy as np

from wardlight.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts, as positions in `data`."""
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    text_idx = parent_indices(np.diff(sentinels, append=len(symbols)))
    groups = _SuffixGroups(text_idx * 257 + symbols)
    repeat_counts, next_suffix = _group_by_lyndon_prefix(groups, sentinels)
    _order_within_groups(groups, sentinels, text_idx, repeat_counts, next_suffix)
    return np.delete(groups.order - text_idx - 1, sentinels)


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is a range of slots, identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        positions = np.arange(len(keys))
        keys, self.order = np.divmod(np.sort(keys * len(keys) + positions), len(keys))
        self.slot, self.group, self.end = (np.empty_like(positions) for _ in range(3))
        self._fill(positions, self.order, keys)

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes into new groups directly above their old ones, in ascending order of `chain_lengths`."""
        old_groups = self.group[suffixes]
        keys = old_groups * len(self.order) + chain_lengths
        sort_order = keys.argsort(kind="stable")
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        keys = keys[sort_order]
        run_starts, n_promoted = find_runs(old_groups)
        new_ends = self.end[old_groups[run_starts]] - n_promoted
        self.end[old_groups[run_starts]] = new_ends
        slots = concat_ranges(new_ends, n_promoted)

        # Move non-promoted suffixes out of the target slots and into those vacated by promoted suffixes.
        self.group[suffixes] = -1
        occupants = self.order[slots]
        free_slots = self.slot[suffixes]
        displaced = occupants[self.group[occupants] >= 0]
        free_slots = free_slots[free_slots < new_ends.repeat(n_promoted)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self._fill(slots, suffixes, keys)

    def _fill(self, slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys)
        group_ids = slots[run_starts]
        self.order[slots], self.slot[suffixes] = suffixes, slots
        self.group[suffixes], self.end[group_ids] = (
            group_ids.repeat(sizes),
            group_ids + sizes,
        )


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run phase 1. Return each suffix's Lyndon prefix repeat count and the suffix following those repeats.

    Suffixes of unprocessed groups form a doubly linked list in text order, so a member's previous-smaller
    pointer is the left link of the chain of members it belongs to.
    """
    positions = np.arange(len(groups.order))
    left, right = positions - 1, positions + 1
    repeat_counts = np.zeros_like(positions)
    next_suffix = np.zeros_like(positions)
    low, high = sentinels[:-1] + 1, sentinels[1:]
    while (active := high > low).any():
        low, high = low[active], high[active]
        highest_group = groups.group[groups.order[high - 1]]
        members = np.sort(
            groups.order[concat_ranges(highest_group, high - highest_group)]
        )
        high = highest_group

        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        (chain_offsets,) = is_boundary.nonzero()
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        previous_smaller = predecessors[chain_offsets[:-1]]
        next_smaller = right[members[chain_offsets[1:] - 1]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        repeat_counts[members] = (
            chain_offsets[1:].repeat(chain_lengths) - positions[: len(members)]
        )
        next_suffix[members] = next_smaller.repeat(chain_lengths)
        groups.promote(previous_smaller, chain_lengths)
    return repeat_counts, next_suffix


def _order_within_groups(
    groups: _SuffixGroups,
    sentinels: np.ndarray,
    text_idx: np.ndarray,
    repeat_counts: np.ndarray,
    next_suffix: np.ndarray,
) -> None:
    """Run phase 2. Sort each group by prefix repeat count, then by the rank of the following suffix."""
    rank = groups.slot
    rank[sentinels] = 0
    group_ids, sizes = find_runs(groups.group[groups.order])
    group_ids = group_ids[sizes > 1]
    sizes = sizes[sizes > 1]
    step = concat_ranges(0, find_runs(text_idx[group_ids])[1])
    step_order = step.argsort(kind="stable")
    queue = concat_ranges(group_ids[step_order], sizes[step_order])
    for start, stop in pairwise(
        lengths_to_offsets(sizes[step_order])[
            lengths_to_offsets(np.bincount(step))
        ].tolist()
    ):
        slots = queue[start:stop]
        members = groups.order[slots]
        # A repeat count never exceeds the group size, so sort keys of different groups cannot overlap.
        keys = (groups.group[members] + repeat_counts[members]) * len(rank) + rank[
            next_suffix[members]
        ]
        members = members[keys.argsort(kind="stable")]
        groups.order[slots], rank[members] = members, slots
