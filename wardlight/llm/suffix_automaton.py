"""A word-level suffix automaton over multiple passages (Blumer et al., 1985), stored as flat arrays."""

from collections import defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.texts import Words, dictionary_encode, split_words

MAX_BYTES_PER_WORD = 2 * 16 + 3 * 12
"""An automaton has at most two states and three transitions per word. Excludes the bytes of the words themselves."""


class SuffixAutomaton(NamedTuple):
    """Accepts every contiguous word sequence within a passage. State 0 is the initial state."""

    words: bytes
    """The space-separated vocabulary. A word's symbol is its 1-based index in the vocabulary."""
    moves: np.ndarray
    """Sorted transition keys, with the source state in the high 32 bits and the symbol in the low 32 bits."""
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray
    """For each state, the smallest document id among the passages that contain its substrings."""


AUTOMATON_SCHEMA = "words binary, moves array<long>, targets array<int>, links array<int>, lengths array<int>, origins array<long>"


def build_automaton(passages: pa.Array, doc_ids: np.ndarray) -> SuffixAutomaton:
    """Build an automaton word by word, adding passages in document id order with symbol 0 as the separator.

    State n represents the first n symbols and has a fixed transition to state n + 1. Only the remaining
    transitions (`extra_transitions`) are stored during construction. Clones are numbered after these states.
    """
    passage_order = doc_ids.argsort()
    words = split_words(passages.take(passage_order))
    word_ids, vocabulary = dictionary_encode(words.values)
    symbols = np.insert(word_ids + 1, words.bounds[1:], 0)

    n_symbols = len(symbols)
    extra_transitions = defaultdict(dict)
    next_symbols = [*symbols.tolist(), None]
    links = [-1] + [0] * n_symbols
    lengths = [*range(n_symbols + 1)]
    min_doc_ids = [
        0,
        *doc_ids[passage_order].repeat(np.diff(words.bounds) + 1).tolist(),
    ]
    for new_state, symbol in enumerate(next_symbols[:n_symbols], 1):
        state = links[new_state - 1]
        while state >= 0:
            target = (
                state + 1
                if next_symbols[state] == symbol
                else extra_transitions[state].setdefault(symbol, new_state)
            )
            if target != new_state:
                break
            state = links[state]
        else:
            continue
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            continue
        clone = len(links)
        extra_transitions[clone] = (
            extra_transitions[target].copy() if target in extra_transitions else {}
        )
        if target < n_symbols:
            extra_transitions[clone][next_symbols[target]] = target + 1
        next_symbols.append(None)
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        min_doc_ids.append(min_doc_ids[target])
        links[target] = links[new_state] = clone
        while state >= 0 and extra_transitions[state].get(symbol) == target:
            extra_transitions[state][symbol] = clone
            state = links[state]

    sources = np.append(
        np.arange(n_symbols),
        np.fromiter(extra_transitions, np.int64).repeat(
            [*map(len, extra_transitions.values())]
        ),
    )
    labels = np.append(
        symbols, np.fromiter(chain.from_iterable(extra_transitions.values()), np.int32)
    )
    targets = np.fromiter(
        chain(
            range(1, n_symbols + 1),
            chain.from_iterable(map(dict.values, extra_transitions.values())),
        ),
        np.int32,
    )
    transition_keys = sources << 32 | labels
    key_order = transition_keys.argsort()
    return SuffixAutomaton(
        b" ".join(vocabulary.to_numpy(False)),
        transition_keys[key_order],
        targets[key_order],
        np.array(links, np.int32),
        np.array(lengths, np.int32),
        np.array(min_doc_ids, np.int64),
    )


def matching_statistics(
    automaton: SuffixAutomaton, texts: Words, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the length of the longest match ending at each word, among passages with a smaller document id.

    The traversal is vectorized across texts. At each step, a text either takes a transition, follows a
    suffix link or, in the initial state, skips a word that appears in no earlier passage.
    """
    vocabulary = pa.array(automaton.words.split(b" "), pa.large_binary())
    symbols = (
        pc.index_in(texts.values, vocabulary).fill_null(len(vocabulary)).to_numpy() + 1
    )
    transition_keys = automaton.moves
    match_lengths = np.zeros(len(symbols), np.int64)
    position, stop = texts.bounds[:-1], texts.bounds[1:]
    state = current_length = np.zeros(len(position), np.int64)
    while (active := position < stop).any():
        position, stop, doc_ids, state, current_length = (
            values[active]
            for values in (position, stop, doc_ids, state, current_length)
        )
        lookup_key = state << 32 | symbols[position]
        transition_idx = transition_keys.searchsorted(lookup_key, "right") - 1
        target = automaton.targets[transition_idx]
        can_advance = (transition_keys[transition_idx] == lookup_key) & (
            automaton.origins[target] < doc_ids
        )
        fallback = np.maximum(automaton.links[state], 0)
        match_lengths[position] = current_length = np.where(
            can_advance, current_length + 1, automaton.lengths[fallback]
        )
        position = position + (can_advance | (state == 0))
        state = np.where(can_advance, target, fallback).astype(np.int64)
    return match_lengths
