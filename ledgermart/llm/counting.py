"""Aggregate corpus-wide counts in a fixed-size table."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermart.llm.batches import SLICE_BYTES, prepare_workers, iter_text_slices

_NUM_STRIPES = 1024
_SCHEMA = "stripe long, width long, counts binary"


def count_buckets(
    texts_df: DataFrame,
    bucket_fn: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index over the single column of ``texts_df``.

    ``num_buckets`` must be a power of two. Each task builds a table of partial counts. These are shuffled and
    summed by stripe, so the driver collects only one table regardless of corpus size.
    """
    shape = min(_NUM_STRIPES, num_buckets), -1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch[0], slice_bytes):
                np.add.at(table, bucket_fn(batch[0][row_slice]), 1)
        yield from _compress_stripes(
            table.reshape(shape),
            np.flatnonzero(table.reshape(shape).any(axis=1)).tolist(),
        )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(num_buckets, np.int64).reshape(shape)
        yield from _compress_stripes(table, _merge_stripes(table, batches))

    prepare_workers(texts_df.sparkSession)
    stripes_df = (
        texts_df.mapInArrow(count_partition, _SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_partial_counts, _SCHEMA)
    )
    total_counts = np.zeros(num_buckets, np.int64)
    _merge_stripes(total_counts.reshape(shape), stripes_df.toArrow().to_batches())
    return total_counts


def _compress_stripes(
    table: np.ndarray, stripe_ids: list[int]
) -> Iterator[pa.RecordBatch]:
    downcast_stripes = [
        table[stripe_id].astype(np.min_scalar_type(table[stripe_id].max()))
        for stripe_id in stripe_ids
    ]
    if downcast_stripes:
        widths = [counts.itemsize for counts in downcast_stripes]
        compressed = [zlib.compress(counts, 1) for counts in downcast_stripes]
        yield pa.record_batch(
            {"stripe": stripe_ids, "width": widths, "counts": compressed}
        )


def _merge_stripes(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> list[int]:
    """Decompress stripes, add them to ``table`` in place and return their sorted, distinct IDs."""
    seen = set()
    for batch in batches:
        for stripe_id, width, counts in zip(*batch.to_pydict().values()):
            table[stripe_id] += np.frombuffer(
                zlib.decompress(counts), f"u{width}"
            ).astype(np.int64)
            seen.add(stripe_id)
    return sorted(seen)
