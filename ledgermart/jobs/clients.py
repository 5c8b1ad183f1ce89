"""Deduplicate and repair the client table. An interrupted rewrite causes no data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.marts import clients
from ledgermart.schemas import CLIENT_HISTORY, CLIENTS
from ledgermart.sources.run_log import logged
from ledgermart.sources.warehouse import Warehouse

SURVIVORSHIP_RULES = {"first": clients.keep_first, "latest": clients.keep_latest}


def remove_duplicate_clients(warehouse: Warehouse, keep: str = "latest") -> None:
    """Deduplicate client versions, keeping the ``"first"`` physical row or the one with the ``"latest"`` end date."""
    deduplicate = SURVIVORSHIP_RULES[keep]
    with logged(warehouse, f"dedup_client_keep_{keep}") as run:
        run.rows_processed = warehouse.replace(
            CLIENTS, deduplicate(warehouse.read(CLIENTS))
        )


def repair_client_history(warehouse: Warehouse) -> DataFrame:
    """Write a deduplicated, non-overlapping client history to a separate table and return it."""
    with logged(warehouse, "repair_client_history") as run:
        run.rows_processed = warehouse.replace(
            CLIENT_HISTORY, clients.repair_history(warehouse.read(CLIENTS))
        )
    return warehouse.read(CLIENT_HISTORY)
