"""Array-backed SentencePiece vocabulary, with a byte trie for matching and a byte table for decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
_NO_PIECE_ID = -1
_DEAD, _ROOT = 0, 1
# Any normalisation rule or whitespace trimming would change this text.
_NORMALIZATION_PROBE = " Ａ  ﬁ\tx\n"


@dataclass(frozen=True, eq=False)
class PieceVocabulary:
    """Piece lookup tables. ``choices[p]`` lists the ``n_choices[p]`` matches where ``p`` is the longest match."""

    surfaces: pa.BinaryArray
    lengths: np.ndarray
    log_probs: np.ndarray
    choices: np.ndarray
    n_choices: np.ndarray
    _byte_pieces: np.ndarray
    _byte_pairs: np.ndarray
    _children: np.ndarray
    _longest_at: np.ndarray

    def always_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs in ``data`` that occur in no piece and so force a boundary."""
        return ~self._byte_pairs.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def longest_pieces(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest matching piece at each position. ``data`` must end in a sentinel byte unused by UTF-8."""
        last_states = self._children.take(data.take(positions) + np.int32(_ROOT << 8))
        active = np.flatnonzero(last_states)
        states = last_states.take(active)
        cursors = positions.take(active)
        while len(active):
            cursors += 1
            states = self._children.take(
                states.astype(np.int32) << 8 | data.take(cursors), mode="clip"
            )
            matched = np.flatnonzero(states)
            active = active.take(matched)
            states = states.take(matched)
            cursors = cursors.take(matched)
            last_states[active] = states
        piece_ids = self._longest_at.take(last_states)
        unmatched = np.flatnonzero(piece_ids == _NO_PIECE_ID)
        piece_ids[unmatched] = self._byte_pieces[data[positions[unmatched]]]
        return piece_ids

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, dropping control pieces and the leading space added by encoding."""
        surfaces = self.surfaces.take(ids.flatten()).fill_null(b"")
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> PieceVocabulary:
    """Load a lossless model, which must have byte fallback and no normalisation other than a leading space.

    Unigram scores are already log-probabilities. BPE scores are merge ranks, so probabilities are derived
    from the piece order using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.vocab_size())
    byte_pieces = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece
        for piece in ids
        if not any(is_special(piece) for is_special in special_checks)
    ]
    pieces = {
        processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(): piece
        for piece in normal_ids
    }
    preserves_text = processor.normalize(
        _NORMALIZATION_PROBE
    ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
    if not preserves_text or len(set(byte_pieces)) < 256:
        raise ValueError("the model must have byte fallback and no normalisation")

    surfaces = [b""] * len(ids)
    candidates = [[piece] for piece in ids]
    for byte, piece in enumerate(byte_pieces):
        surfaces[piece] = bytes([byte])
    for surface, piece in pieces.items():
        surfaces[piece] = surface
        candidates[piece] = [
            pieces[surface[:n]]
            for n in range(len(surface), 0, -1)
            if surface[:n] in pieces
        ]
        if surface.decode()[0].encode() not in pieces:
            candidates[piece].append(byte_pieces[surface[0]])
    n_choices = np.array([len(row) for row in candidates])
    choices = np.zeros((len(ids), n_choices.max()), np.int32)
    choices[np.arange(choices.shape[1]) < n_choices[:, None]] = np.concatenate(
        candidates
    )
    lengths = np.array([len(surface) for surface in surfaces], np.int32)
    lookups = byte_pieces, _byte_pairs(pieces), *_build_trie(pieces)
    return PieceVocabulary(
        pa.array(surfaces),
        lengths,
        _log_probs(processor, normal_ids),
        choices,
        n_choices,
        *lookups,
    )


def _log_probs(processor: SentencePieceProcessor, normal_ids: list[int]) -> np.ndarray:
    scores = np.array([processor.get_score(piece) for piece in normal_ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(processor.vocab_size(), scores.min())
    log_probs[normal_ids] = scores
    return log_probs


def _byte_pairs(pieces: dict[bytes, int]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in any piece, indexed by ``256 * first + second``."""
    pair_mask = np.zeros(1 << 16, bool)
    pair_mask[
        [
            first << 8 | second
            for surface in pieces
            for first, second in pairwise(surface)
        ]
    ] = True
    return pair_mask


def _build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition table, indexed by ``256 * state + byte``, and the longest matching piece per state.

    Leaves are numbered last and have no row: out-of-range lookups are clipped to the last entry, the dead state.
    """
    internal_prefixes = {surface[:n] for surface in pieces for n in range(len(surface))}
    prefixes = [*sorted(internal_prefixes), *sorted(pieces.keys() - internal_prefixes)]
    states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
    children = np.full(
        256 * (len(internal_prefixes) + 1) + 1, _DEAD, np.min_scalar_type(len(states))
    )
    longest_match = np.full(len(states) + 1, _NO_PIECE_ID, np.int32)
    for prefix in prefixes[1:]:
        parent = states[prefix[:-1]]
        children[256 * parent + prefix[-1]] = states[prefix]
        longest_match[states[prefix]] = pieces.get(prefix, longest_match[parent])
    return children, longest_match
