"""Lattice of all subword segmentations for a batch of words, with transition probabilities."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from ledgermart.llm.piece_vocabulary import PieceVocabulary

# Sentinel byte that never occurs in valid UTF-8.
_WORD_END = b"\xff"


class Lattice:
    """A segmentation lattice whose nodes are byte positions in a word and whose edges are subword pieces.

    A segmentation's probability is proportional to the product of its piece probabilities, raised to ``alpha``.
    ``log_prob`` is each edge's log probability given its source node, so its sum along a path is the log probability
    of that segmentation. Node ``n`` has outgoing edges ``first_edge[n]`` up to ``first_edge[n + 1]``, and edge ``e``
    goes from ``source[e]`` to ``target[e]``. Nodes are ordered by distance from the end of the word; those with
    an index below ``n_words`` are terminal nodes.
    """

    def __init__(
        self, words: pa.BinaryArray, vocabulary: PieceVocabulary, alpha: float
    ) -> None:
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(
            pc.binary_join_element_wise(words, b"", _WORD_END).buffers()[2], np.uint8
        )
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.bincount(lengths)[::-1].cumsum()[::-1]
        level_offsets = lengths_to_offsets(level_sizes)
        distance_to_end = lengths_to_run_ids(level_sizes)
        word_ranks = concat_ranges(0, level_sizes)
        self.n_words = len(words)
        self.starts = np.empty(len(words), np.int64)
        self.starts[longest_first] = level_offsets[lengths[longest_first]] + np.arange(
            len(words)
        )

        positions = (lengths_to_offsets(lengths + 1)[1:] - 1)[longest_first].take(
            word_ranks
        ) - distance_to_end
        longest_pieces = vocabulary.longest_pieces(word_bytes, positions)
        self.degree = vocabulary.n_choices.take(longest_pieces)
        self.degree[: self.n_words] = 0
        self.first_edge, self.source = lengths_to_offsets(
            self.degree
        ), lengths_to_run_ids(self.degree)
        self.piece = vocabulary.choices.take(
            concat_ranges(longest_pieces * vocabulary.choices.shape[1], self.degree)
        )
        self.target = level_offsets.take(
            distance_to_end.take(self.source) - vocabulary.lengths.take(self.piece)
        )
        self.target += word_ranks.take(self.source)
        self.log_prob = (alpha * vocabulary.log_probs).take(self.piece)
        self._prob = self._normalise(level_offsets)

    def walks(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each of ``nodes`` to the end of its word. Return the flattened edges and path offsets."""
        steps = []
        active_paths = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.int64)
        while len(active_paths):
            seeds = seeds + GOLDEN_RATIO_64
            edges = self._choose(nodes, (mix64(seeds) >> 11) * 2.0**-53)
            steps.append((active_paths, edges))
            lengths[active_paths] = len(steps)
            nodes = self.target.take(edges)
            unfinished = np.flatnonzero(nodes >= self.n_words)
            active_paths = active_paths.take(unfinished)
            nodes = nodes.take(unfinished)
            seeds = seeds.take(unfinished)
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (active_paths, edges) in enumerate(steps):
            paths[offsets.take(active_paths) + step] = edges
        return paths, offsets

    def walk(self, edge: int, rng: np.random.Generator) -> list[int]:
        """Sample a path that starts with ``edge`` and continues to the end of the word."""
        path = [edge]
        while (node := self.target[path[-1]]) >= self.n_words:
            edge = self.first_edge[node]
            random_value = rng.random()
            while (random_value := random_value - self._prob[edge]) >= 0:
                edge += 1
            path.append(edge)
        return path

    def _normalise(self, level_offsets: np.ndarray) -> np.ndarray:
        """Normalize ``log_prob`` in place using the backward algorithm, and return edge probabilities for sampling."""
        log_total = np.zeros(level_offsets[-1])
        prob = np.empty(len(self.piece))
        for start, end in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            nodes = self.source[edges] - start
            log_weights = self.log_prob[edges] + log_total.take(self.target[edges])
            max_log_weights = np.full(end - start, -np.inf)
            np.maximum.at(max_log_weights, nodes, log_weights)
            scaled_weights = np.exp(log_weights - max_log_weights.take(nodes))
            weight_sums = np.bincount(nodes, scaled_weights)
            log_total[start:end] = max_log_weights + np.log(weight_sums)
            self.log_prob[edges] = log_weights - log_total[start:end].take(nodes)
            prob[edges] = scaled_weights / weight_sums.take(nodes)
        # Each node's last edge absorbs the remaining probability mass to guard against rounding errors.
        prob[self.first_edge[self.n_words + 1 :] - 1] = np.inf
        return prob

    def _choose(self, nodes: np.ndarray, random_values: np.ndarray) -> np.ndarray:
        edges = self.first_edge.take(nodes)
        random_values -= self._prob.take(edges)
        pending = np.flatnonzero(random_values >= 0)
        while len(pending):
            edges[pending] += 1
            random_values[pending] -= self._prob.take(edges.take(pending))
            pending = pending.compress(random_values.take(pending) >= 0)
        return edges
