"""Tokenize a batch of texts and compute 64-bit hashes of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from ledgermart.llm.batches import to_utf8_bytes

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Words of up to 16 bytes (two uint64 values) use vectorized hashing.
_SHORT_WORD = 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Text ``n`` starts at byte ``text_starts[n]`` of ``data`` and contains words ``offsets[n]:offsets[n + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Words:
        """Lowercase A-Z and split on ``separators``, which must include the space. Null texts yield no words."""
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b" " * _SHORT_WORD]).lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        starts, ends = find_true_runs(np.frombuffer(data.translate(is_word_byte), bool))
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, ends
        )

    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        tail_indices = np.flatnonzero(lengths > 8)
        tail = uint64_view[self.starts[tail_indices] + 8] & _LOW_BYTE_MASKS.take(
            lengths[tail_indices] - 8, mode="clip"
        )
        hashes[tail_indices] = mix64(hashes[tail_indices] ^ tail)
        long_indices = np.flatnonzero(lengths > _SHORT_WORD)
        bounds = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in bounds),
            np.uint64,
        )
        return hashes

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words.split(texts, WHITE_SPACE)
    hashes = words.hashes()
    shingles = _hash_ngrams(hashes, width)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return distinct(shingles[start : end - width + 1])
        return _hash_ngrams(hashes[start:end], max(end - start, 1))

    return [get_text_shingles(*bounds) for bounds in pairwise(words.offsets.tolist())]


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)
