"""Build, resume and repair the daily turnover and balance marts.

Both are partitioned by day. A partition exists if and only if that day has been written, even if it has
no rows. ``Progress`` separately tracks whether each day's balances are up to date with their inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from ledgermart.functions.sql import is_in
from ledgermart.jobs.progress import changing_progress, next_run_no, read_progress
from ledgermart.marts.balances import daily_balances, join_turnover
from ledgermart.marts.ledger import Ledger
from ledgermart.marts.turnover import account_turnover
from ledgermart.periods import ONE_DAY, Period
from ledgermart.schemas import ACCOUNTS, BALANCES, TURNOVER, Table
from ledgermart.session import run_concurrently
from ledgermart.sources.run_log import (
    BALANCE_TASK,
    OPENING_TASK,
    TURNOVER_TASK,
    logged,
    logged_together,
)
from ledgermart.sources.snapshot import TableSource
from ledgermart.sources.warehouse import Warehouse


def build_account_marts(
    warehouse: Warehouse,
    period: Period,
    detail: TableSource | None = None,
    reseed: bool = False,
) -> None:
    """Write turnover and balances for every day in ``period``, overwriting existing partitions.

    Balances roll forward from the day before the period. That day is seeded from the reported balances only if the
    mart has no partition on or before it, or if ``reseed`` is set. ``detail`` overrides the stored postings and rates.
    """
    warehouse.prepare(TURNOVER, BALANCES)
    run_no = next_run_no(warehouse)
    upstream_tasks = [partial(store_turnover, warehouse, period.days(), detail)]
    if reseed or all(day > period.eve for day in list_stored_days(warehouse, BALANCES)):
        upstream_tasks.append(
            partial(store_opening_balances, warehouse, period.eve, run_no, detail)
        )
    for future in run_concurrently(warehouse.spark, upstream_tasks):
        future.result()
    store_balances(warehouse, period, run_no)


def advance_to(warehouse: Warehouse, day: date) -> None:
    """Run the nightly incremental load of turnover and balances for ``day``. Requires the previous day's balances."""
    store_turnover(warehouse, [day])
    store_balances(warehouse, Period.of_day(day))


def resume_account_marts(warehouse: Warehouse, period: Period) -> date | None:
    """Resume an interrupted build or rebuild of ``period``. Return the first day built, or None if already complete."""
    progress = read_progress(warehouse)
    completed_days = (
        set(list_stored_days(warehouse, TURNOVER))
        & set(list_stored_days(warehouse, BALANCES)) - progress.unfinished
    )
    restart_day = next(
        (day for day in period.days() if day not in completed_days), None
    )
    if restart_day:
        seed_interrupted = (
            restart_day - ONE_DAY in progress.seeded & progress.unfinished
        )
        build_account_marts(
            warehouse, Period(restart_day, period.last), reseed=seed_interrupted
        )
    return restart_day


def store_opening_balances(
    warehouse: Warehouse,
    day: date,
    run_no: int | None = None,
    detail: TableSource | None = None,
) -> None:
    """Seed the balance mart with the reported balances for ``day``."""
    with logged(warehouse, OPENING_TASK) as run:
        with changing_progress(warehouse) as progress:
            progress.seeded.add(day)
            progress.unfinished |= {day, day + ONE_DAY}
        opening_df = _with_run_no(
            warehouse, Ledger(detail or warehouse).opening(day), run_no
        )
        run.rows_processed = warehouse.replace_partitions(
            BALANCES, opening_df, [(day,)]
        )
        with changing_progress(warehouse) as progress:
            progress.unfinished.remove(day)


def store_turnover(
    warehouse: Warehouse, days: Sequence[date], detail: TableSource | None = None
) -> None:
    """Recompute turnover for ``days``, leaving an empty partition for any day that no longer has turnover."""
    if not days:
        return
    with logged_together(
        warehouse, {day: TURNOVER_TASK.format(day) for day in days}
    ) as row_counts:
        ledger = Ledger(detail or warehouse)
        postings_df = ledger.postings.filter(is_in("oper_date", days))
        turnover_df = account_turnover(
            postings_df, ledger.accounts, ledger.rates, Period.covering(days)
        )
        _invalidate_balances(warehouse, days)
        row_counts |= _overwrite_day_partitions(warehouse, TURNOVER, turnover_df, days)


def store_all_turnover(warehouse: Warehouse) -> None:
    """Rebuild the turnover mart for every date that has postings."""
    with logged(warehouse, TURNOVER_TASK.format("all")) as run:
        _invalidate_balances(warehouse, list_stored_days(warehouse, BALANCES))
        run.rows_processed = warehouse.replace(TURNOVER, Ledger(warehouse).turnover())


def store_balances(
    warehouse: Warehouse, period: Period, run_no: int | None = None
) -> None:
    """Roll the balance mart forward over ``period`` using the previous day's balances and the stored turnover."""
    days = period.days()
    with logged_together(
        warehouse, {day: BALANCE_TASK.format(day) for day in days}
    ) as row_counts:
        opening_df = read_days(warehouse, BALANCES, [period.eve])
        turnover_df = read_days(warehouse, TURNOVER, days)
        balances = daily_balances(
            warehouse.read(ACCOUNTS), opening_df, turnover_df, period
        )
        _invalidate_balances(warehouse, [period.last + ONE_DAY])
        row_counts |= _overwrite_day_partitions(
            warehouse, BALANCES, _with_run_no(warehouse, balances, run_no), days
        )
        with changing_progress(warehouse) as progress:
            progress.seeded -= set(days)
            progress.unfinished -= set(days)


def read_account_marts(warehouse: Warehouse) -> DataFrame:
    """Return each stored balance with its daily turnover and the number of the run that wrote it."""
    return join_turnover(warehouse.read(BALANCES), warehouse.read(TURNOVER))


def list_stored_days(warehouse: Warehouse, mart: Table) -> list[date]:
    return sorted(day for (day,) in warehouse.partitions(mart))


def read_days(warehouse: Warehouse, mart: Table, days: Sequence[date]) -> DataFrame:
    """Read the partitions for ``days``. Raise if one is missing, since it would silently be treated as zeros."""
    missing_days = sorted(set(days) - set(list_stored_days(warehouse, mart)))
    if missing_days:
        raise ValueError(
            f"{mart.name} lacks {len(missing_days)} needed day(s), the first being {missing_days[0]}"
        )
    return warehouse.read(mart, [(day,) for day in days])


def _invalidate_balances(warehouse: Warehouse, days: Sequence[date]) -> None:
    with changing_progress(warehouse) as progress:
        progress.unfinished |= set(days) - progress.seeded


def _overwrite_day_partitions(
    warehouse: Warehouse, mart: Table, rows: DataFrame, days: Sequence[date]
) -> dict[date, int]:
    """Overwrite the partitions and return row counts by day. Multi-day counts come from the new files' footers."""
    total_rows = warehouse.replace_partitions(
        mart, rows, [(day,) for day in days], balanced=True
    )
    if len(days) == 1:
        return {days[0]: total_rows}
    return dict(read_days(warehouse, mart, days).groupBy("on_date").count().collect())


def _with_run_no(
    warehouse: Warehouse, balances: DataFrame, run_no: int | None
) -> DataFrame:
    """Add a ``run_no`` column to ``balances``, using a new run number if none is given."""
    return balances.selectExpr("*", f"{run_no or next_run_no(warehouse)} AS run_no")
