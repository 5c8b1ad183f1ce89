"""Generate small candidate groups of documents such that every similar pair shares at least one group."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from ledgermart.functions.sql import columns
from ledgermart.llm.arrays import GOLDEN_RATIO_64, concat_ranges, run_start_mask
from ledgermart.llm.batches import iter_text_slices
from ledgermart.llm.counting import count_buckets
from ledgermart.llm.prefix_filter import PrefixFilter
from ledgermart.llm.words import build_shingle_sets
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import discard, materialize

_SIGNATURE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "commonness": pa.float32(),
        "needed": pa.int32(),
        "keys": pa.list_(pa.int64()),
    }
)
# A shingle is high-frequency if its bucket count exceeds twice the median by this much.
# Keys built from two such shingles are flagged as hot keys by setting their lowest bit.
_HIGH_FREQUENCY_THRESHOLD = 256
# Minimum width of a size class, as a multiple of the range of sizes that can be similar to a given set.
_SIZE_CLASS_WIDTH = 4


def compute_signatures(
    documents: DataFrame, width: int, prefix_filter: PrefixFilter, num_buckets: int
) -> DataFrame:
    """Compute the shingle set ``size``, ``digest`` and prefix ``keys`` for each (``id``, ``text``) row.

    Shingles are sorted by ascending document frequency, counted over the corpus in ``num_buckets`` hash buckets.
    A document shares at least ``needed`` keys with any similar document. In a large corpus even rare shingles recur
    by chance, so each key combines a pair of shingles with a size class. ``commonness`` is the mean frequency level
    of a document's rarest shingles; among edited copies, it is highest for the original.
    """

    def hash_to_buckets(texts: pa.Array) -> np.ndarray:
        return np.concatenate(build_shingle_sets(texts, width)).view(np.int64) & (
            num_buckets - 1
        )

    counts = count_buckets(documents.select("text"), hash_to_buckets, num_buckets)
    hot_key_level = _quantize_counts(
        2 * np.median(counts) + _HIGH_FREQUENCY_THRESHOLD - counts.min()
    )
    broadcast_levels = documents.sparkSession.sparkContext.broadcast(
        _quantize_counts(counts - counts.min())
    )

    def compute_signature(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, 0, 0, []
        # Replace the top byte of each shingle hash with its frequency level; this only slightly increases collisions.
        sorted_shingles = (
            broadcast_levels.value.take(
                shingles.view(np.int64) & (num_buckets - 1)
            ).astype(np.uint64)
            << 56
            | shingles >> 8
        )
        sorted_shingles.sort()
        mean_prefix_level = (
            sorted_shingles[: prefix_filter.prefix_length(len(sorted_shingles))] >> 56
        ).mean()
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            mean_prefix_level,
            *compute_prefix_keys(sorted_shingles, prefix_filter, hot_key_level),
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                signature_columns = zip(
                    *map(
                        compute_signature,
                        build_shingle_sets(batch["text"][row_slice], width),
                    )
                )
                yield pa.record_batch(
                    [batch["id"][row_slice], *signature_columns],
                    schema=_SIGNATURE_SCHEMA,
                )

    return documents.mapInArrow(
        compute_batch_signatures, from_arrow_schema(_SIGNATURE_SCHEMA)
    )


def compute_prefix_keys(
    sorted_shingles: np.ndarray, prefix_filter: PrefixFilter, crowded: int
) -> tuple[int, np.ndarray]:
    """Return the minimum number of keys a sorted set shares with any similar set, and its prefix keys.

    Keys whose shingles exceed the frequency level ``crowded`` are hot keys and have their lowest bit set.
    """
    min_similar_size = prefix_filter.least_overlap(len(sorted_shingles))
    size_classes = {
        _size_class(size, prefix_filter)
        for size in (len(sorted_shingles), min_similar_size)
    }
    keys = np.concatenate(
        [
            _size_class_keys(sorted_shingles, size_class, crowded, prefix_filter)
            for size_class in size_classes
        ]
    )
    return _min_shared_keys(min_similar_size, prefix_filter), keys.view(np.int64)


def find_candidate_groups(signatures: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return materialized (``anchor``, ``id``, ``size``, ``commonness``) rows where similar sets share an anchor.

    A document remains a candidate only if enough of its keys are shared. For each key, the document with the
    smallest id hash is the group's anchor. Near duplicates share most keys and so mostly get the same anchor.
    Each document therefore belongs to a few groups rather than one per key, and no pairs are generated.
    """
    postings = signatures.selectExpr("id", "explode(keys) AS key")
    # Most keys occur once and are dropped here. Hot keys would skew a task, so they are salted and always kept.
    counted_postings = postings.selectExpr(
        "*", "count(*) OVER (PARTITION BY key ^ shiftleft((key & 1) * id, 1)) AS n"
    )
    shared_postings = materialize(
        counted_postings.where("n > 1 OR key & 1 = 1").drop("n")
    )
    shared_key_counts = shared_postings.groupBy("id").count().join(distinct_sets, "id")
    candidates = materialize(
        shared_key_counts.where("count >= needed").select("id", "size", "commonness")
    )
    candidate_postings = materialize(
        lookup(shared_postings, candidates, ["id"], "inner")
    )
    key_stats = candidate_postings.groupBy("key").agg(
        *columns("min_by(id, xxhash64(id)) AS anchor", "count(*) AS n")
    )
    anchors = materialize(key_stats.where("n > 1").drop("n"))
    groups = materialize(
        lookup(candidate_postings, anchors, ["key"], "inner").drop("key").distinct()
    )
    discard(shared_postings, candidates, candidate_postings, anchors)
    return groups


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte levels on a logarithmic scale."""
    return np.minimum(6 * np.log2(counts + 1, dtype=np.float32), 255).astype(np.uint8)


def _size_class_keys(
    sorted_shingles: np.ndarray,
    size_class: int,
    crowded: int,
    prefix_filter: PrefixFilter,
) -> np.ndarray:
    """Compute the keys of a sorted set for one size class (based on Wang et al., 2016).

    Shingles are hashed into bins, and each pair within a bin forms a key. A bin yields a key as long as two of its
    shingles remain, so the prefix is extended until no similar set can be missing enough shingles to lose every key.
    """
    prefix_length = (
        prefix_filter.prefix_length(len(sorted_shingles))
        + _min_shared_keys(len(sorted_shingles), prefix_filter)
        - 1
    )
    min_size, mid_size = (
        math.floor(_class_ratio(prefix_filter) ** (size_class + offset))
        for offset in (-0.001, 0.5)
    )
    num_bins = min(
        prefix_filter.prefix_length(mid_size),
        prefix_filter.least_overlap(min_size) // 2,
    )
    rarer_shingles = paired_shingles = sorted_shingles[:prefix_length]
    if num_bins:
        bin_ids = sorted_shingles[: prefix_length + num_bins] % num_bins
        bin_order = bin_ids.astype(np.min_scalar_type(num_bins)).argsort(kind="stable")
        is_bin_start = run_start_mask(bin_ids[bin_order])
        paired_indices = np.flatnonzero(~is_bin_start)
        paired_indices = paired_indices[
            bin_order[paired_indices].argpartition(prefix_length - 1)[:prefix_length]
        ]
        bin_starts = np.flatnonzero(is_bin_start)[
            is_bin_start.cumsum()[paired_indices] - 1
        ]
        binned = sorted_shingles[bin_order]
        pair_counts = paired_indices - bin_starts
        rarer_shingles = binned[concat_ranges(bin_starts, pair_counts)]
        paired_shingles = binned[paired_indices].repeat(pair_counts)
    return (
        rarer_shingles * GOLDEN_RATIO_64 + (paired_shingles >> 1) + size_class
    ) << 1 | (rarer_shingles >> 56 > crowded)


def _min_shared_keys(size: int, prefix_filter: PrefixFilter) -> int:
    """Return the required number of shared keys. It is non-decreasing in size and leaves half the overlap for bins."""
    return min(
        (prefix_filter.least_overlap(size) + 1) // 2,
        1 + prefix_filter.prefix_length(size) // 16,
    )


def _size_class(size: int, prefix_filter: PrefixFilter) -> int:
    return int(math.log(size, _class_ratio(prefix_filter)))


def _class_ratio(prefix_filter: PrefixFilter) -> float:
    return max(float(prefix_filter.threshold) ** -_SIZE_CLASS_WIDTH, 2.0)
