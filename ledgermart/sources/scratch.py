"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgermart.functions.sql import columns
from ledgermart.sources.files import HadoopFileSystem

_folders: WeakKeyDictionary[DataFrame, tuple[HadoopFileSystem, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_folder(spark, label)[1]


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving the optimizer size statistics.

    The ``partition_by`` columns come last in the result, and filters on them benefit from partition pruning.
    """
    fs, folder = _create_folder(rows.sparkSession, "rows")
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/data")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/data"
    )
    _folders[materialized_df] = fs, folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def reopen(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a DataFrame returned by ``materialize`` in another Spark session."""
    return spark.read.schema(materialized_df.schema).parquet(
        f"{_folders[materialized_df][1]}/data"
    )


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for df in materialized_dfs:
        fs, folder = _folders.pop(df)
        fs.remove(folder)


def is_stored(rows: DataFrame) -> bool:
    """Return whether ``rows`` was returned by ``materialize`` and has not been discarded."""
    return rows in _folders


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes and discard those still in the yielded list on exit."""
    tracked_dfs = []
    token = _scope.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _scope.reset(token)
        discard(*filter(is_stored, tracked_dfs))


def materialize_measured(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named aggregate metrics observed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *columns(*aggregates))),
        observation.get,
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_folder(spark: SparkSession, label: str) -> tuple[HadoopFileSystem, str]:
    root = _get_checkpoint_root(spark)
    fs = HadoopFileSystem(spark, root)
    return fs, fs.new_folder(root, f"ledgermart-{label}", ends_with_application=True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
    return sc.getCheckpointDir()
