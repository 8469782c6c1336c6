"""Subword lattices that sum over all segmentations under a fixed vocabulary, in log space (Kudo, 2018)."""

import base64
from collections.abc import Iterator, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardlight.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slices_by_budget,
    concat_ranges,
)
from wardlight.llm.texts import flatten_bytes

END_TOKEN = b"\n"
"""End-of-text marker, used as both a token and a piece. It never occurs inside a word."""

_MAX_CELLS_PER_BATCH = 2**17


class Vocabulary:
    """Subword pieces and their `prior` probabilities. Includes every single byte, so any word can be segmented.

    Words are lowercase with a leading space. Pieces that cannot occur in such a word are excluded.
    """

    def __init__(self, log_weights: Mapping[bytes, float]):
        min_weight = min(log_weights.values(), default=0.0)
        piece_weights = {bytes([byte]): min_weight for byte in range(256)} | {
            piece: weight
            for piece, weight in log_weights.items()
            if len(piece) == 1 or piece.lower().split() == [piece.removeprefix(b" ")]
        }
        weights = np.array(list(piece_weights.values()))
        self.pieces = pa.array(piece_weights, pa.binary())
        self.prior = np.exp(weights - np.logaddexp.reduce(weights))

        # Build a trie of reversed pieces. Transition n - 1 leads to node n and encodes its parent and a byte.
        transitions, terminal_nodes = {}, []
        for piece in piece_weights:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def __len__(self) -> int:
        return len(self.pieces)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a SentencePiece `.model` or a `.tiktoken` file.

    Unigram model scores are already log probabilities and are used as is. If the file only provides
    ranks, they are converted to probabilities using Zipf's law.
    """
    if Path(path).suffix == ".tiktoken":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        scores = {base64.b64decode(piece): -float(rank) for piece, rank in lines}
    else:
        model = SentencePieceProcessor(model_file=str(path))
        scores = {
            model.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
    if all(score.is_integer() for score in scores.values()):
        ranked_pieces = sorted(scores, key=scores.get, reverse=True)
        scores = dict(zip(ranked_pieces, -np.log1p(np.arange(len(ranked_pieces)))))
    return Vocabulary(scores)


class Lattice:
    """Segmentation lattice with a node for each prefix of each word and an edge for each piece that links two.

    Nodes are ordered by prefix length (level), with the longest words first. Each level is therefore a
    contiguous range of nodes and incoming edges, so dynamic programming takes one vectorized step per level.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_bytes(words)
        needs_space = data[offsets[:-1]] != END_TOKEN[0]
        data = np.insert(data, offsets[:-1][needs_space], ord(" "))
        lengths = np.diff(offsets) + needs_space
        longest_first = (-lengths).argsort(kind="stable")
        level_sizes = np.bincount(lengths)[::-1].cumsum()[::-1]
        level_offsets = lengths_to_offsets(level_sizes)
        node_levels = parent_indices(level_sizes)
        word_ranks = concat_ranges(0, level_sizes)
        byte_positions = (
            lengths_to_offsets(lengths)[longest_first][word_ranks] + node_levels
        )

        matches_by_depth = []
        in_degree = np.zeros(len(node_levels), np.int32)
        nodes = np.arange(len(lengths), len(node_levels))
        trie_states = np.zeros_like(nodes)
        for depth in count(1):
            trie_states = (
                vocabulary.steps.get_indexer(
                    trie_states << 8 | data[byte_positions[nodes] - depth]
                )
                + 1
            )
            piece_ids = vocabulary.piece_at[trie_states]
            (match_indices,) = (piece_ids >= 0).nonzero()
            targets = nodes[match_indices]
            matches_by_depth.append(
                (targets, in_degree[targets], piece_ids[match_indices])
            )
            in_degree[targets] += 1
            (active_indices,) = (
                (trie_states > 0) & (node_levels[nodes] > depth)
            ).nonzero()
            if not len(active_indices):
                break
            nodes = nodes[active_indices]
            trie_states = trie_states[active_indices]

        self._edges = lengths_to_offsets(in_degree)
        self._source, self._piece = (
            np.empty(self._edges[-1], np.int32) for _ in range(2)
        )
        for depth, (targets, edge_slots, piece_ids) in enumerate(matches_by_depth, 1):
            edge_ids = self._edges[targets] + edge_slots
            self._source[edge_ids], self._piece[edge_ids] = (
                level_offsets[node_levels[targets] - depth] + word_ranks[targets],
                piece_ids,
            )
        self._levels = level_offsets[1:]
        self._last = level_offsets[lengths] + longest_first.argsort()

    def marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log probability over all segmentations, for each column of `log_probs`."""
        return self._forward(log_probs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by their posterior probability."""
        forward = self._forward(log_probs)
        targets = parent_indices(np.diff(self._edges))
        edge_weights = np.exp(
            forward[self._source] + log_probs[self._piece] - forward[targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._last] = word_counts
        for stop, start in pairwise(self._edges[self._levels[::-1]].tolist()):
            edge_weights[start:stop] *= node_counts[targets[start:stop]]
            node_counts[self._source[start:stop]] += edge_weights[start:stop]
        return np.bincount(self._piece, edge_weights, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._edges) - 1, *log_probs.shape[1:]))
        for node_start, node_stop in pairwise(self._levels.tolist()):
            start = self._edges[node_start]
            stop = self._edges[node_stop]
            path_scores = forward.take(self._source[start:stop], 0) + log_probs.take(
                self._piece[start:stop], 0
            )
            forward[node_start:node_stop] = np.logaddexp.reduceat(
                path_scores, self._edges[node_start:node_stop] - start
            )
        return forward


def iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, num_models: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded slices of `words` with their lattices. A word is never split across lattices."""
    for word_slice in slices_by_budget(
        pc.binary_length(words).to_numpy(),
        _MAX_CELLS_PER_BATCH // max(num_models // 4, 1),
    ):
        yield word_slice, Lattice(words[word_slice], vocabulary)
