"""Sample and decode distinct SentencePiece segmentations of each text.

Adding Gumbel noise to each segmentation's log-probability and taking the top k yields a sample without replacement
(Kool et al., 2019). A* search finds the top k while drawing noise only for the branches it visits
(Maddison et al., 2014).
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from ledgermart.llm.batches import (
    to_list_array,
    map_text_batches,
    prepare_workers,
    to_struct_array,
    to_utf8_bytes,
)
from ledgermart.llm.lattice import Lattice
from ledgermart.llm.piece_vocabulary import PieceVocabulary, load_vocabulary
from ledgermart.sources.files import HadoopFileSystem

# Default model file, relative to the TOKENIZER_DIR environment variable.
DEFAULT_MODEL = "piece_bpe_32k.model"

_SAMPLES_SCHEMA = "array<struct<ids: array<int>, log_prob: double, log_inclusion: double, decodes_back: boolean>>"
# Each slice shares one lattice, so larger slices deduplicate more repeated words.
_SLICE_BYTES = 1 << 19
# Branches this far below their parent's log-probability have negligible total mass at double precision.
_MAX_GUMBEL_MARGIN = 40.0


def sample_segmentations(
    documents: DataFrame,
    model_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the ``segmentations`` column with up to ``samples`` distinct segmentations of each full text.

    Each has its piece ``ids``, ``log_prob``, estimated log inclusion probability ``log_inclusion``, and a
    ``decodes_back`` round-trip flag. Weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.
    A lower ``alpha`` flattens the distribution over segmentations.

    If a text has fewer segmentations, all are returned with inclusion probability 1. An empty text has one with no
    ids; a null text has none. The noise depends only on ``seed`` and the row's ``key``, which may be null or
    duplicated, so results are deterministic across task retries and repartitioning. Requires no shuffle.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1 and alpha at least 0")
    model = _broadcast_model(documents.sparkSession, model_path)

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.ListArray:
        return _sample_batch(
            texts,
            seeds.to_numpy().view(np.uint64),
            load_vocabulary(model.value),
            samples,
            alpha,
        )

    row_seed = xxhash64(lit(seed), col(key))
    return documents.withColumn(
        "segmentations",
        map_text_batches(
            sample, _SAMPLES_SCHEMA, col(text), row_seed, size=_SLICE_BYTES
        ),
    )


def decode_pieces(
    rows: DataFrame, model_path: str | None = None, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column by decoding each row's piece ``ids``.

    Null arrays decode to null. Null ids and control pieces are skipped, invalid UTF-8 becomes U+FFFD, and an
    out-of-vocabulary id fails the job.
    """
    model = _broadcast_model(rows.sparkSession, model_path)

    def decode(batch: pa.Array) -> pa.Array:
        decoded = load_vocabulary(model.value).decode(batch).to_pylist()
        return pa.array(
            [
                None if data is None else data.decode(errors="replace")
                for data in decoded
            ],
            pa.string(),
        )

    return rows.withColumn(
        text, arrow_udf(decode, "string")(col(ids).cast("array<int>"))
    )


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    """Broadcast the model file. Its size depends only on the vocabulary."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(HadoopFileSystem(spark, path).read_bytes(path))


class _SampledPath(NamedTuple):
    """A random lattice path through a full text, with the start offset of each word in ``edges``."""

    edges: np.ndarray
    word_starts: np.ndarray


def _sample_batch(
    texts: pa.Array,
    seeds: np.ndarray,
    vocabulary: PieceVocabulary,
    samples: int,
    alpha: float,
) -> pa.ListArray:
    """Sample segmentations by chaining word lattices. No piece spans words, so identical words share a lattice."""
    words, n_words = _split_words(texts, vocabulary)
    lattice = Lattice(words.dictionary, vocabulary, alpha)
    first_word = lengths_to_offsets(n_words)
    start_nodes = lattice.starts.take(words.indices.to_numpy())
    word_seeds = mix64(
        seeds.repeat(n_words)
        + concat_ranges(0, n_words).view(np.uint64) * GOLDEN_RATIO_64
    )
    walks = [lattice.walks(start_nodes, mix64(word_seeds + i)) for i in range(samples)]

    results = []
    for (start, end), seed, valid in zip(
        pairwise(first_word.tolist()), seeds.tolist(), texts.is_valid().to_pylist()
    ):
        rollouts = [
            _SampledPath(edges[: offsets[end]], offsets[start : end + 1])
            for edges, offsets in walks
        ]
        results.append(
            _search_top_paths(lattice, rollouts, np.random.default_rng(seed))
            if valid
            else []
        )

    counts = np.array([len(row) for row in results])
    paths, log_probs, log_inclusions = (
        [sample[i] for row in results for sample in row] for i in range(3)
    )
    ids = pa.array([lattice.piece.take(path) for path in paths], pa.list_(pa.int32()))
    round_trips = pc.equal(
        vocabulary.decode(ids), texts.cast(pa.binary()).take(lengths_to_run_ids(counts))
    )
    scores = dict(
        log_prob=np.array(log_probs, float),
        log_inclusion=np.array(log_inclusions, float),
    )
    return to_list_array(
        counts, to_struct_array(ids=ids, **scores, decodes_back=round_trips)
    )


def _split_words(
    texts: pa.Array, vocabulary: PieceVocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text word counts, after prefixing each non-empty text with a space.

    Texts are split at boundaries no piece can span, so words stay short even in scripts written without spaces.
    """
    prefixed = [b" " + text if text else b"" for text in to_utf8_bytes(texts)]
    data = b"".join(prefixed)
    text_starts = lengths_to_offsets([len(text) for text in prefixed])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.always_cuts(np.frombuffer(data, np.uint8))
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words.dictionary_encode(), np.diff(np.searchsorted(offsets, text_starts))


def _search_top_paths(
    lattice: Lattice, rollouts: Sequence[_SampledPath], rng: np.random.Generator
) -> list[tuple[np.ndarray, float, float]]:
    """Return (path, log_prob, log_inclusion) for the top paths by perturbed score, at most one per rollout.

    The heap holds branches (sets of paths with a common prefix), prioritised by their maximum perturbed score.
    The path with that score is a random rollout through the branch. Each branch diverging from that path is scored
    by its own log-probability plus Gumbel noise, truncated to stay below the path's score.
    """
    first_rollout = rollouts[0]
    path, fork, score = (
        first_rollout.edges[first_rollout.word_starts[0] :],
        0,
        rng.gumbel(),
    )
    heap, top_paths, tiebreaker = [], [], count()
    for rollout in [*rollouts[1:], None]:
        cum_logp = np.cumulative_sum(lattice.log_prob.take(path), include_initial=True)
        top_paths.append((path, cum_logp[-1]))
        nodes = lattice.source.take(
            path[
                fork : np.searchsorted(
                    -cum_logp, _MAX_GUMBEL_MARGIN - cum_logp[fork], side="right"
                )
            ]
        )
        degrees = lattice.degree.take(nodes)
        steps = lengths_to_run_ids(degrees) + fork
        edges = concat_ranges(lattice.first_edge.take(nodes), degrees)
        diverges = edges != path.take(steps)
        steps, edges = steps[diverges], edges[diverges]
        perturbed = (
            cum_logp.take(steps)
            + lattice.log_prob.take(edges)
            + rng.gumbel(size=len(edges))
        )
        for i in perturbed.argsort()[-len(rollouts) :].tolist():
            heapq.heappush(
                heap,
                (
                    np.logaddexp(-score, -perturbed[i]),
                    next(tiebreaker),
                    path[: steps[i]],
                    edges[i],
                ),
            )
        if not heap:
            return [(path, log_prob, 0.0) for path, log_prob in top_paths]
        cost, _, prefix, edge = heapq.heappop(heap)
        fork, score = len(prefix) + 1, -cost
        if rollout:
            next_word = (
                np.count_nonzero(lattice.target.take(prefix) < lattice.n_words) + 1
            )
            suffix = rollout.edges[rollout.word_starts[next_word] :]
            path = np.concatenate([prefix, lattice.walk(edge, rng), suffix])
    return [
        (path, log_prob, _log_inclusion_prob(log_prob - score))
        for path, log_prob in top_paths
    ]


def _log_inclusion_prob(margin: float) -> float:
    """Return log P(margin + Gumbel noise > 0), where ``margin`` is relative to the highest excluded score."""
    return (
        margin
        if margin < -_MAX_GUMBEL_MARGIN
        else math.log(-math.expm1(-math.exp(min(margin, _MAX_GUMBEL_MARGIN))))
    )
