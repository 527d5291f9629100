"""A lattice of all segmentations of words into subword pieces from a vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from scanroom.llm.batches import sizes_to_offsets, parent_indices, unpack_bytes


class PieceTrie:
    """A trie stored as a byte transition table. The vocabulary must include every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = dict.fromkeys(
            piece[:size] for piece in pieces for size in range(len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix, state in list(states.items())[1:]:
            self.moves[states[prefix[:-1]], prefix[-1]] = state
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """Segmentation lattices for a batch of words: a node after each byte, an edge per piece match.

    Nodes are ordered by depth in the word, so each dynamic programming step processes one slice.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = unpack_bytes(words)
        word_idx = parent_indices(np.diff(offsets))
        depth = np.arange(len(data)) - offsets[word_idx]
        word_end = offsets[word_idx + 1]
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node_after = np.empty(len(data), np.int32)
        node_after[by_depth] = np.arange(1, len(data) + 1)
        node_before = np.where(depth > 0, np.roll(node_after, 1), 0)

        # Traverse the trie from every byte offset. Incoming edges are ordered by piece length.
        in_degree = np.zeros(len(data) + 1, np.int32)
        edge_batches = []
        source = node_before
        pos = np.arange(len(data))
        state = trie.moves[0, data]
        while len(pos):
            piece_ids = trie.piece[state]
            matches = np.flatnonzero(piece_ids >= 0)
            target = node_after[pos[matches]]
            edge_batches.append(
                (source[matches], target, piece_ids[matches], in_degree[target])
            )
            in_degree[target] += 1
            state = trie.moves[state, data.take(pos + 1, mode="clip")]
            active = np.flatnonzero((state > 0) & (pos + 1 < word_end[pos]))
            source = source[active]
            pos = pos[active] + 1
            state = state[active]

        self._first_edge = sizes_to_offsets(in_degree)
        self._source, self._piece = np.empty((2, self._first_edge[-1]), np.int32)
        for source, target, piece_ids, edge_offset in edge_batches:
            edges = self._first_edge[target] + edge_offset
            self._source[edges], self._piece[edges] = source, piece_ids
        self._levels = (1 + sizes_to_offsets(np.bincount(depth))).tolist()
        self._last = node_after[offsets[1:] - 1]

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return self._forward(log_probs[self._piece])[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        weights = log_probs[self._piece]
        log_alpha = self._forward(weights)
        target = parent_indices(np.diff(self._first_edge))
        edge_flow = np.exp(log_alpha[self._source] + weights - log_alpha[target])
        node_flow = np.zeros(len(log_alpha))
        node_flow[self._last] = word_counts
        for start, stop in zip(self._levels[-2::-1], self._levels[:0:-1]):
            edges = slice(self._first_edge[start], self._first_edge[stop])
            edge_flow[edges] *= node_flow[target[edges]]
            node_flow[self._source[edges]] += edge_flow[edges]
        return np.bincount(self._piece, edge_flow, len(log_probs))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(len(self._first_edge) - 1)
        for start, stop in zip(self._levels, self._levels[1:]):
            edge_starts = self._first_edge[start:stop]
            edges = slice(edge_starts[0], self._first_edge[stop])
            path_scores = log_alpha[self._source[edges]] + weights[edges]
            np.logaddexp.reduceat(
                path_scores, edge_starts - edges.start, out=log_alpha[start:stop]
            )
        return log_alpha
