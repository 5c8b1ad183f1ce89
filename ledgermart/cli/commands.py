"""CLI commands. Each takes the warehouse first; help text is generated from its other parameters and docstring."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from ledgermart import schemas
from ledgermart.jobs import (
    account_marts,
    clients,
    database,
    loads,
    loans,
    reports,
    restatements,
)
from ledgermart.periods import Period
from ledgermart.plans import analyses, controls, estimates, legacy, networks
from ledgermart.plans import loans as loan_plans
from ledgermart.plans.clients import client_duplicates
from ledgermart.plans.ledger import accounts_valid_at, posting_legs
from ledgermart.schemas import RUN_LOG, Table
from ledgermart.sources.database import Database
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming import dimensions, ledger, monitor
from ledgermart.streaming.feeds import run_until_caught_up, read_feed
from ledgermart.streaming.loans import maintain_loan_mart


def build_marts(
    warehouse: Warehouse, period: Period, resume: bool = False, reseed: bool = False
) -> None:
    """Build the turnover and balance marts for a date range.

    With --reseed, the day before the range is first reinitialized from the reported balances. Otherwise, --resume
    starts at the first incomplete day.
    """
    if resume and not reseed:
        account_marts.resume_account_marts(warehouse, period)
    else:
        account_marts.build_account_marts(warehouse, period, reseed=reseed)


def recompute_turnover(warehouse: Warehouse, *days: date) -> None:
    """Recompute turnover for the given days."""
    account_marts.store_turnover(warehouse, days)


def restate_days(warehouse: Warehouse, *days: date) -> DataFrame:
    """Recompute the given days and all dependent balances, and list those that changed."""
    return restatements.restate_days(warehouse, days)


def compare_periods(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Compare the stored deals and products with the input files, period by period."""
    return loans.compare_with_deliveries(
        warehouse, loans.read_loan_deliveries(warehouse.spark, input_dir)
    )


def preview_deals(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """List the deal versions that loading the input files would insert, delete or update."""
    return loans.preview_deal_reload(
        warehouse, loans.read_loan_deliveries(warehouse.spark, input_dir)
    )


def copy_from_database(
    warehouse: Warehouse, table: Table, url: str, source: str, split_by: str
) -> None:
    """Overwrite a table from a JDBC source, partitioning the read by ranges of an integer or date column."""
    database.copy_from_database(
        warehouse, table, Database(warehouse.spark, url), source, split_by
    )


def append_to_database(
    warehouse: Warehouse, table: Table, url: str, target: str
) -> None:
    """Append a warehouse table to a JDBC table."""
    database.append_to_database(
        warehouse, table, Database(warehouse.spark, url), target
    )


def show(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table."""
    return warehouse.read(table)


def stream_turnover(warehouse: Warehouse, postings_dir: str) -> None:
    """Update the turnover mart from new posting files."""
    run_until_caught_up(
        ledger.maintain_turnover(
            warehouse, _read_table_feed(warehouse, postings_dir, schemas.POSTINGS)
        )
    )


def stream_balances(warehouse: Warehouse, postings_dir: str, period: Period) -> None:
    """Update a period's closing balances from new posting files."""
    run_until_caught_up(
        ledger.maintain_closing_balances(
            warehouse,
            _read_table_feed(warehouse, postings_dir, schemas.POSTINGS),
            period,
        )
    )


def stream_form_101(warehouse: Warehouse, postings_dir: str, period: Period) -> None:
    """Update a period's monthly Form 101 reports from new posting files."""
    run_until_caught_up(
        ledger.maintain_form_101(
            warehouse,
            _read_table_feed(warehouse, postings_dir, schemas.POSTINGS),
            period.months(),
        )
    )


def stream_deliveries(warehouse: Warehouse, lines_dir: str, table: Table) -> None:
    """Load a table's deliveries from new extract lines."""
    run_until_caught_up(
        dimensions.load_continuously(
            warehouse,
            _read_table_feed(warehouse, lines_dir, schemas.EXTRACT_LINES),
            table,
        )
    )


def stream_clients(warehouse: Warehouse, clients_dir: str) -> None:
    """Merge new client rows into the deduplicated client table."""
    run_until_caught_up(
        dimensions.maintain_unique_clients(
            warehouse, _read_table_feed(warehouse, clients_dir, schemas.CLIENTS)
        )
    )


def stream_loan_mart(warehouse: Warehouse, deals_dir: str, holidays_dir: str) -> None:
    """Update the loan-holiday mart from new deals and holidays."""
    deals = _read_table_feed(warehouse, deals_dir, schemas.DEALS)
    holidays = _read_table_feed(warehouse, holidays_dir, schemas.HOLIDAYS)
    run_until_caught_up(maintain_loan_mart(warehouse, deals, holidays))


def stream_run_log(warehouse: Warehouse) -> None:
    """Update the hourly run counts from the warehouse's run log."""
    warehouse.prepare(RUN_LOG)
    run_log = read_feed(
        monitor.create_monitor_session(warehouse.spark),
        warehouse.location(RUN_LOG),
        RUN_LOG.schema,
    )
    run_until_caught_up(monitor.maintain_hourly_runs(warehouse, run_log))


def _read_table_feed(warehouse: Warehouse, input_dir: str, table: Table) -> DataFrame:
    return read_feed(warehouse.spark, input_dir, table.schema)


def _discover_plans(module: ModuleType) -> list[Callable]:
    return [
        plan
        for plan in vars(module).values()
        if inspect.isfunction(plan) and plan.__module__ == module.__name__
    ]


def _make_report_command(plan: Callable) -> Callable:
    """Wrap a read-only plan as a CLI command."""

    def run_for_all_dates(warehouse: Warehouse) -> DataFrame:
        return plan(warehouse.spark, warehouse)

    def run_for_period(warehouse: Warehouse, period: Period) -> DataFrame:
        return plan(warehouse.spark, warehouse, period)

    command = (
        run_for_period
        if "period" in inspect.signature(plan).parameters
        else run_for_all_dates
    )
    command.__doc__ = plan.__doc__
    return command


_REPORTS = [
    accounts_valid_at,
    posting_legs,
    client_duplicates,
    loan_plans.period_profile,
    loan_plans.duplicate_keys,
    loan_plans.loan_source_gaps,
    loan_plans.deal_client_as_of,
    loan_plans.holiday_spells,
    loan_plans.holiday_exposure,
    legacy.form_101_differences,
    *(
        plan
        for module in (controls, analyses, networks, estimates)
        for plan in _discover_plans(module)
    ),
]

COMMANDS: dict[str, Callable] = {
    "load-detail": loads.load_detail_layer,
    "build-marts": build_marts,
    "advance": account_marts.advance_to,
    "recompute-turnover": recompute_turnover,
    "restate-late-postings": restatements.restate_late_postings,
    "restate-days": restate_days,
    "restate-rates": restatements.restate_corrected_rates,
    "build-form-101": reports.build_form_101,
    "export-form-101": reports.export_form_101,
    "import-form-101": loads.import_form_101,
    "close-month": reports.close_month,
    "compare-periods": compare_periods,
    "preview-deals": preview_deals,
    "reload-loans": loads.reload_loan_sources,
    "export-deals": loans.export_deals,
    "refresh-loan-mart": loans.refresh_loan_holiday_info,
    "repair-loan-mart": loans.repair_loan_mart,
    "dedup-clients": clients.remove_duplicate_clients,
    "repair-client-history": clients.repair_client_history,
    "copy-from-database": copy_from_database,
    "append-to-database": append_to_database,
    "stream-turnover": stream_turnover,
    "stream-balances": stream_balances,
    "stream-form-101": stream_form_101,
    "stream-deliveries": stream_deliveries,
    "stream-clients": stream_clients,
    "stream-loan-mart": stream_loan_mart,
    "stream-run-log": stream_run_log,
    "show": show,
    **{
        plan.__name__.replace("_", "-"): _make_report_command(plan) for plan in _REPORTS
    },
}
