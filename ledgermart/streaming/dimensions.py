"""Streaming updates to keyed tables from delivered extracts and client versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.functions.sql import literal
from ledgermart.ingest.deliveries import Deliveries
from ledgermart.jobs.loads import load_table
from ledgermart.marts.clients import LATEST_END_FIRST
from ledgermart.operators.dedup import deduplicate
from ledgermart.schemas import CURRENT_CLIENTS, Table
from ledgermart.sources import run_log
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import StreamBatch, Warehouse
from ledgermart.streaming.state import StreamState


def load_continuously(
    warehouse: Warehouse, lines: DataFrame, table: Table
) -> DataStreamWriter:
    """Load incoming deliveries into ``table`` atomically and in order. Invalid deliveries are logged and skipped.

    Replays are safe because loads are idempotent and each delivery's run log ID is deterministic.
    """

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        start_time = run_log.now()
        results = load_table(warehouse, Deliveries(batch_df), table)
        runs = [
            result.as_run(start_time, _derive_run_id(batch, result.batch_no))
            for result in results
        ]
        run_log.log_runs(warehouse, runs)

    table_lines_df = lines.filter(f"table_name = {literal(table.name)}")
    return StreamState(warehouse, f"load_{table.name}").writer(
        table_lines_df, process_batch
    )


def maintain_unique_clients(
    warehouse: Warehouse, clients: DataFrame
) -> DataStreamWriter:
    """Deduplicate client versions, keeping the row with the latest end date and counting occurrences in ``copies``.

    Each micro-batch upserts only the versions it contains.
    """
    table = CURRENT_CLIENTS

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if warehouse.has_applied(table, batch):
            return
        quarter_expr = "trunc(effective_from_date, 'quarter') AS from_quarter"
        incoming_df = materialize(batch_df.selectExpr("*", "1 AS copies", quarter_expr))

        def merge_clients(existing_df: DataFrame) -> DataFrame:
            return deduplicate(
                existing_df.unionByName(incoming_df),
                table.key,
                LATEST_END_FIRST,
                ["copies"],
            )

        warehouse.amend(table, incoming_df, merge_clients, batch)

    return StreamState(warehouse, table.name).writer(clients, process_batch)


def _derive_run_id(batch: StreamBatch, delivery_no: int) -> int:
    digest = hashlib.blake2b(
        f"{batch.stream_id}/{delivery_no}".encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest) >> 1
