"""Run vectorized code on the executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from ledgermart.llm.arrays import lengths_to_offsets, run_start_mask
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import create_scratch_folder

# Vectorized code uses tens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors so that Python workers can import it even where it is not installed.

    Also sets an Arrow batch size limit suited to long texts, unless the session already has one, because every
    task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    with _prepare_lock:
        # If the library was imported from an archive, it was already shipped with the application.
        if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        hadoop_fs = HadoopFileSystem(spark, path)
        hadoop_fs.write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(hadoop_fs.qualified(path))
        _prepared_contexts.add(spark.sparkContext)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices that cover ``texts``, each spanning at most ``size`` bytes plus one whole text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def map_text_batches(
    func: Callable[..., pa.Array],
    schema: str,
    text: Column,
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``text`` and ``extra_cols``, producing one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), size):
                yield func(*batch[row_slice].flatten())

    arguments = struct(
        *(
            column.alias(f"_{n}")
            for n, column in enumerate([text.cast("string"), *extra_cols])
        )
    )
    # The UDF is deterministic; marking it nondeterministic only stops Spark from re-evaluating it for a filter.
    return arrow_udf(process_batches, schema).asNondeterministic()(arguments)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
