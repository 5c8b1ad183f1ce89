"""Streaming monitoring of the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.quality.runs import aggregate_hourly_runs
from ledgermart.schemas import HOURLY_RUNS
from ledgermart.session import create_child_session
from ledgermart.sources.warehouse import StreamBatch, Warehouse
from ledgermart.streaming.state import StreamState

_STATE_PARTITIONS = 4


def maintain_hourly_runs(warehouse: Warehouse, log: DataFrame) -> DataStreamWriter:
    """Maintain hourly run counts. Spark's state store holds just one small row per hour.

    Read ``log`` with a session from ``create_monitor_session``.
    """

    def process_batch(hourly_df: DataFrame, batch: StreamBatch) -> None:
        warehouse.replace(HOURLY_RUNS, hourly_df.hint("rebalance"))

    return (
        StreamState(warehouse, HOURLY_RUNS.name)
        .writer(aggregate_hourly_runs(log), process_batch)
        .outputMode("complete")
    )


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a dedicated session with few shuffle partitions, since each one gets its own state store."""
    return create_child_session(
        spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    )
