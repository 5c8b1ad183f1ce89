"""Whole-array building blocks for the work inside a task."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers. Different inputs give different outputs."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where each of consecutive runs with these ``lengths`` starts, followed by where the last one ends."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs with these ``lengths``, the number of its run."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one range after another."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it. The first one does."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the true stretches of a mask that begins and ends false."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers of ``values``, ascending."""
    values = np.sort(values)
    return values[run_start_mask(values)]
