"""Load delivered files into their target tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.ingest.changes import create_change
from ledgermart.ingest.deliveries import Deliveries, LandingZone
from ledgermart.operators.frames import create_literal_df
from ledgermart.schemas import DETAIL_TABLES, FORM_101_COPY, LOAN_SOURCES, TABLES, Table
from ledgermart.session import run_concurrently
from ledgermart.sources import run_log
from ledgermart.sources.warehouse import Warehouse

# Outcome kind for a valid delivery whose table write failed.
UNWRITTEN = "unwritten"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one delivery. ``rows_after`` is the table's row count afterwards, if counted."""

    table_name: str
    batch_no: int
    rows_processed: int
    kind: str
    error: str | None
    rows_after: int | None = None
    end_time: datetime = field(default_factory=run_log.now)

    @property
    def status(self) -> str:
        return run_log.SUCCESS if self.error is None else run_log.FAILED

    def as_run(self, start_time: datetime, run_id: int | None = None) -> run_log.Run:
        task_name = _task_name(self.table_name)
        return run_log.Run(
            task_name,
            start_time,
            self.end_time,
            self.rows_processed,
            self.error,
            run_id,
        )

    def __str__(self) -> str:
        summary = f"{self.table_name} delivery {self.batch_no}: {self.status}, {self.rows_processed} records"
        return f"{summary}, {self.error}" if self.error else summary


class DeliveriesRejectedError(Exception):
    """Some deliveries failed validation. All others were loaded; ``outcomes`` includes both."""

    def __init__(self, outcomes: list[LoadOutcome]) -> None:
        super().__init__(
            "; ".join(str(outcome) for outcome in outcomes if outcome.error)
        )
        self.outcomes = outcomes


def load_detail_layer(
    warehouse: Warehouse,
    input_dir: str,
    skip_faulty: bool = False,
    require_all: bool = False,
    multiline: bool = False,
) -> list[LoadOutcome]:
    """Load the ledger extracts, overwriting postings and upserting the other five tables by key.

    With ``require_all``, a missing or headerless file fails. With ``multiline``, quoted fields may contain line breaks.
    """
    landing_zone = LandingZone(
        input_dir, DETAIL_TABLES if require_all else (), multiline=multiline
    )
    return load_tables(
        warehouse, landing_zone, DETAIL_TABLES, skip_faulty, count_rows=True
    )


def reload_loan_sources(
    warehouse: Warehouse,
    input_dir: str,
    skip_faulty: bool = False,
    require_all: bool = False,
    multiline: bool = False,
) -> list[LoadOutcome]:
    """Load the loan extracts: products in full, deals only for the delivered start dates.

    With ``require_all``, a missing or headerless file fails. With ``multiline``, quoted fields may contain line breaks.
    """
    landing_zone = LandingZone(
        input_dir, LOAN_SOURCES if require_all else (), multiline=multiline
    )
    return load_tables(
        warehouse, landing_zone, LOAN_SOURCES, skip_faulty, count_rows=True
    )


def import_form_101(
    warehouse: Warehouse,
    input_dir: str,
    skip_faulty: bool = False,
    multiline: bool = False,
) -> list[LoadOutcome]:
    """Load exported, possibly edited reports into the Form 101 copy table, overwriting the periods they contain."""
    return load_tables(
        warehouse,
        LandingZone(input_dir, multiline=multiline),
        [FORM_101_COPY],
        skip_faulty,
    )


def load_tables(
    warehouse: Warehouse,
    source: str | LandingZone | Deliveries,
    tables: Sequence[Table],
    skip_faulty: bool = False,
    count_rows: bool = False,
) -> list[LoadOutcome]:
    """Validate the deliveries in ``source``, load the valid ones and log every outcome.

    An invalid delivery changes no data and does not block the others. Unless ``skip_faulty`` is set,
    ``DeliveriesRejectedError`` is raised after the rest have loaded. Tables load concurrently; if a
    write fails, its error is raised after the other tables have finished.
    """
    start_time = run_log.now()
    warehouse.prepare(*tables)
    source = LandingZone(source) if isinstance(source, str) else source
    try:
        deliveries = (
            source.read(warehouse.spark, tables)
            if isinstance(source, LandingZone)
            else source
        )
        verdicts = {table: deliveries.verdicts(table) for table in tables}
    except Exception as error:
        message = run_log.format_error(error)
        run_log.log_runs(
            warehouse,
            [
                run_log.Run(_task_name(table.name), start_time, error=message)
                for table in tables
            ],
        )
        raise

    tasks = [
        partial(load_table, warehouse, deliveries, table, count_rows)
        for table in tables
    ]
    futures = run_concurrently(warehouse.spark, tasks)
    outcomes = []
    for table, future in zip(tables, futures):
        if future.exception():
            message = run_log.format_error(future.exception())
            failed_verdicts = [
                v if v.error else replace(v, kind=UNWRITTEN, error=message)
                for v in verdicts[table]
            ]
            outcomes += [LoadOutcome(*astuple(verdict)) for verdict in failed_verdicts]
        else:
            outcomes += future.result()
    run_log.log_runs(warehouse, [outcome.as_run(start_time) for outcome in outcomes])

    for future in futures:
        future.result()
    if not skip_faulty and any(outcome.error for outcome in outcomes):
        raise DeliveriesRejectedError(outcomes)
    return outcomes


def load_table(
    warehouse: Warehouse, deliveries: Deliveries, table: Table, count_rows: bool = False
) -> list[LoadOutcome]:
    """Apply one table's accepted deliveries, without logging."""
    change = create_change(table, deliveries)
    verdicts = deliveries.verdicts(table)
    row_count, row_counts_by_verdict = None, {}
    if count_rows and verdicts:
        existing_df = warehouse.read(table)
        row_count = existing_df.count() if verdicts[0].error else None
        row_counts_by_verdict = (
            dict(zip(change.accepted, change.row_counts(existing_df)))
            if change.accepted
            else {}
        )
    if change.accepted:
        change.store(warehouse)
    outcomes = []
    for verdict in verdicts:
        row_count = row_counts_by_verdict.get(verdict, row_count)
        outcomes.append(LoadOutcome(*astuple(verdict), row_count))
    return outcomes


def build_load_report(
    spark: SparkSession, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    return create_literal_df(
        spark,
        "table_name string, batch_no bigint, status string, rows_processed bigint, rows_after bigint",
        [
            (o.table_name, o.batch_no, o.status, o.rows_processed, o.rows_after)
            for o in outcomes
        ],
    )


def build_completeness_report(
    spark: SparkSession, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    """Return one row per outcome, flagged ``complete`` if its batch loaded for every table in the same namespace."""

    def get_batch_key(outcome: LoadOutcome) -> tuple[int, str]:
        return outcome.batch_no, TABLES[outcome.table_name].namespace

    failed_batches = {get_batch_key(outcome) for outcome in outcomes if outcome.error}
    rows = [
        (o.batch_no, o.table_name, o.kind, o.status, o.rows_processed, o.rows_after)
        for o in outcomes
    ]
    return create_literal_df(
        spark,
        "batch_no bigint, table_name string, outcome string, status string, rows_processed bigint, rows_after bigint,"
        " complete boolean",
        [
            (*row, get_batch_key(outcome) not in failed_batches)
            for row, outcome in zip(rows, outcomes)
        ],
    )


def _task_name(table_name: str) -> str:
    return (
        run_log.IMPORT_TASK
        if table_name == FORM_101_COPY.name
        else run_log.LOAD_TASK.format(table_name)
    )
