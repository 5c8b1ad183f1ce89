"""Prefix filtering for Jaccard similarity with multiple global token orderings (Rong et al., 2013).

Under any global ordering, two sets that overlap in at least ``o`` tokens share a token in their prefixes of
length ``size - o + 1``. Each additional ordering can therefore prune more candidates without false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np

from ledgermart.llm.arrays import mix64, lengths_to_offsets


@dataclass(frozen=True)
class PrefixFilter:
    """Finds pairs of sets with a Jaccard similarity of at least ``threshold``, using ``orders`` token orderings."""

    threshold: Fraction
    orders: int

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap needed to reach the threshold, which is also a similar set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def prefix_length(self, size: int) -> int:
        return size - self.least_overlap(size) + 1

    def connect(self, sets: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component, linking sets by similarity or equal labels."""
        labels = labels.copy()
        for set_id, match_ids, _ in self.matches(sets, labels):
            min_label, *labels_to_merge = sorted(
                {labels[set_id], *labels[match_ids].tolist()}
            )
            for label in labels_to_merge:
                labels[labels == label] = min_label
        return labels

    def matches(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a set's index, the indices of earlier similar sets with a different label, and their similarities.

        A pair is verified only if its prefixes overlap in every ordering. The caller may merge labels while iterating.
        """
        sizes = np.array([len(tokens) for tokens in sets])
        vocabulary, token_ids, frequency = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        sets = np.split(token_ids, sizes.cumsum()[:-1])
        indexes = [_PrefixIndex(ranks) for ranks in self._ranks(vocabulary, frequency)]
        token_mask = np.zeros(len(vocabulary), bool)
        for set_id, tokens in enumerate(sets):
            length = self.prefix_length(len(tokens))
            bitset = len(tokens) and reduce(
                and_, (index.probe_and_add(set_id, tokens, length) for index in indexes)
            )
            if not bitset:
                continue
            candidates = _bitset_to_indices(bitset)
            size_mask = self._similar(
                np.minimum(sizes[candidates], len(tokens)),
                sizes[candidates] + len(tokens),
            )
            candidates = candidates[size_mask & (labels[candidates] != labels[set_id])]
            if not len(candidates):
                continue
            token_mask[tokens] = True
            hits = token_mask.take(
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            )
            token_mask[tokens] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            size_sums = sizes[candidates] + len(tokens)
            is_similar = self._similar(overlaps, size_sums)
            yield set_id, candidates[is_similar], (overlaps / (size_sums - overlaps))[
                is_similar
            ]

    def _similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * overlaps >= self.threshold.numerator * (
            size_sums - overlaps
        )

    def _ranks(
        self, vocabulary: np.ndarray, frequency: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield unique token sort keys per ordering: ascending frequency first, then independent hash orderings."""
        yield frequency * len(vocabulary) + np.arange(len(vocabulary))
        for order in range(1, self.orders):
            yield mix64(vocabulary + order)


class _PrefixIndex:
    """Inverted index for one ordering, mapping each token to a bitset of the sets whose prefix contains it."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._ranks = ranks
        self._holders: defaultdict[int, int] = defaultdict(int)

    def probe_and_add(self, set_id: int, tokens: np.ndarray, length: int) -> int:
        """Index a set's prefix and return a bitset of the earlier sets whose prefixes overlap it."""
        candidate_bits, set_bit = 0, 1 << set_id
        for token in tokens[
            self._ranks.take(tokens).argpartition(length - 1)[:length]
        ].tolist():
            postings = self._holders[token]
            candidate_bits |= postings
            self._holders[token] = postings | set_bit
        return candidate_bits


def _bitset_to_indices(bits: int) -> np.ndarray:
    packed = np.frombuffer(
        bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
