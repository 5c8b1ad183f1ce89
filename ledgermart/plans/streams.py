"""Streaming jobs run by replaying stored tables in batches. Each returns its output table once all input is processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.plans.dates import MONTHS, QUARTER
from ledgermart.schemas import (
    ACCOUNTS,
    CLIENTS,
    CURRENT_BALANCES,
    CURRENT_CLIENTS,
    DEALS,
    FORM_101,
    HOLIDAYS,
    HOURLY_RUNS,
    LOAN_MART,
    POSTINGS,
    RUN_LOG,
    TURNOVER,
)
from ledgermart.sources.inbox import read_inbox
from ledgermart.sources.snapshot import Snapshot
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.dimensions import load_continuously, maintain_unique_clients
from ledgermart.streaming.feeds import replay
from ledgermart.streaming.ledger import (
    maintain_closing_balances,
    maintain_form_101,
    maintain_turnover,
)
from ledgermart.streaming.loans import maintain_loan_mart
from ledgermart.streaming.monitor import maintain_hourly_runs, create_monitor_session


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings in arrival order and return the turnover mart."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_turnover, warehouse),
        _read_postings_with_arrival_order(warehouse),
    )
    return warehouse.read(TURNOVER)


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings in arrival order and return the quarter-end balances."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_closing_balances, warehouse, period=QUARTER),
        _read_postings_with_arrival_order(warehouse),
    )
    return warehouse.read(CURRENT_BALANCES)


def stream_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings in arrival order and return the quarter's three monthly Form 101 reports."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_form_101, warehouse, months=MONTHS),
        _read_postings_with_arrival_order(warehouse),
    )
    return warehouse.read(FORM_101)


def stream_account_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert account batches as they arrive and return the resulting account versions."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(load_continuously, warehouse, table=ACCOUNTS),
        (read_inbox(spark, data_dir, [ACCOUNTS]), "batch_no"),
    )
    return warehouse.read(ACCOUNTS)


def stream_client_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream client rows in physical order and deduplicate them to one row per version, with its occurrence count."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_unique_clients, warehouse), (warehouse.read(CLIENTS), "row_no")
    )
    return warehouse.read(CURRENT_CLIENTS).drop("from_quarter")


def stream_loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deals by effective date and holidays by start date, and return the loan holiday mart."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_loan_mart, warehouse),
        (warehouse.read(DEALS), "unix_date(effective_from_date)"),
        (warehouse.read(HOLIDAYS), "unix_date(loan_holiday_start_date)"),
    )
    return warehouse.read(LOAN_MART).drop("deal_from_date")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log in write order and return hourly run, failure and row counts."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    replay(
        partial(maintain_hourly_runs, warehouse),
        (Snapshot(create_monitor_session(spark), data_dir).read(RUN_LOG), "id"),
    )
    return warehouse.read(HOURLY_RUNS)


def _read_postings_with_arrival_order(warehouse: Warehouse) -> tuple[DataFrame, str]:
    return warehouse.read(POSTINGS), "unix_date(coalesce(load_date, oper_date))"
