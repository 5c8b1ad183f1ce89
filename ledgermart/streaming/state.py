"""Streaming state persisted between micro-batches in ``<warehouse>/_streams/<name>``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.schemas import Table
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import scratch_scope
from ledgermart.sources.warehouse import StreamBatch, Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamState:
    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._spark = warehouse.spark
        self._namespace = f"_streams/{name}"
        self._folder = f"{warehouse.root}/{self._namespace}"
        self._files = HadoopFileSystem(self._spark, self._folder)

    def writer(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, StreamBatch], None],
    ) -> DataStreamWriter:
        """Build a writer that calls ``process_batch`` for each micro-batch.

        After a restart, the last micro-batch may be replayed with the same rows.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(
                    batch_df,
                    StreamBatch(
                        self._spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
                        batch_id,
                    ),
                )

        return stream_df.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def once(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless a previous run of this stream has already completed it."""
        marker_path = f"{self._folder}/done/{name}"
        if not self._files.exists(marker_path):
            action()
            self._files.make_folder(marker_path)

    def static(self, name: str, rows: DataFrame) -> DataFrame:
        """Return ``rows`` as persisted on the stream's first start, to avoid recomputing them in each micro-batch."""
        path = f"{self._folder}/{name}"
        self.once(name, lambda: rows.write.mode("overwrite").parquet(path))
        return self._spark.read.schema(rows.schema).parquet(path)

    def table(self, template: Table) -> Table:
        """Return a state table in this stream's namespace, which the warehouse reads and updates like any other."""
        return replace(template, namespace=self._namespace)
