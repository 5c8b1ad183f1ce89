"""Entry points for finding and removing duplicates in the client table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.jobs.clients import remove_duplicate_clients, repair_client_history
from ledgermart.marts.clients import find_duplicates
from ledgermart.schemas import CLIENTS
from ledgermart.sources.snapshot import TableSourceLike, open_tables
from ledgermart.sources.warehouse import Warehouse


def client_duplicates(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return all client rows with a duplicate key, ranked by end date descending."""
    return find_duplicates(open_tables(spark, data).read(CLIENTS))


def client_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clients, keeping each key's first row in physical order, and return the stored table."""
    return _run_deduplication(spark, data_dir, keep="first")


def client_dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clients, keeping each key's row with the latest end date, and return the stored table."""
    return _run_deduplication(spark, data_dir, keep="latest")


def client_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a repaired client history with at most one valid version per client and day."""
    return repair_client_history(Warehouse.rehearsal(spark, data_dir))


def _run_deduplication(spark: SparkSession, data_dir: str, keep: str) -> DataFrame:
    warehouse = Warehouse.rehearsal(spark, data_dir)
    remove_duplicate_clients(warehouse, keep)
    return warehouse.read(CLIENTS)
