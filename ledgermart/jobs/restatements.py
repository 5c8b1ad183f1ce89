"""Restate stored marts after late-arriving postings or rate corrections, and report the changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import from_double
from ledgermart.functions.sql import literal, is_in
from ledgermart.ingest.changes import create_change
from ledgermart.ingest.deliveries import LandingZone
from ledgermart.jobs.account_marts import (
    read_days,
    store_balances,
    store_opening_balances,
    store_turnover,
    list_stored_days,
)
from ledgermart.jobs.loads import load_tables
from ledgermart.jobs.progress import read_progress
from ledgermart.marts.dimensions import RATE_VERSIONS
from ledgermart.marts.legs import split_legs
from ledgermart.marts.turnover import join_valid_accounts
from ledgermart.operators.merge import merge_increments
from ledgermart.operators.temporal import build_timeline
from ledgermart.periods import ALL_TIME, ONE_DAY, Period
from ledgermart.schemas import ACCOUNTS, BALANCES, POSTINGS, RATES, TURNOVER
from ledgermart.sources.scratch import materialize
from ledgermart.sources.snapshot import TableOverride, TableSource
from ledgermart.sources.warehouse import Warehouse

_ROUBLE_TURNOVER = ("credit_amount_rub", "debet_amount_rub")


def filter_by_arrival_cutoff(detail: TableSource, cut_off: date) -> TableSource:
    """Return ``detail`` with only the postings that arrived by ``cut_off``. A null ``load_date`` counts as on time."""
    on_time_df = detail.read(POSTINGS).filter(
        f"load_date IS NULL OR load_date <= {literal(cut_off)}"
    )
    return TableOverride(detail, POSTINGS, on_time_df)


def restate_late_postings(warehouse: Warehouse, cut_off: date) -> DataFrame:
    """Restate the stored days with postings that arrived after ``cut_off`` and return the changed balances.

    Postings loaded from CSV files have no arrival date; for those, pass the changed days to ``restate_days``.
    """
    on_stored_day = is_in("oper_date", list_stored_days(warehouse, TURNOVER))
    late_df = warehouse.read(POSTINGS).filter(
        f"load_date > {literal(cut_off)} AND {on_stored_day}"
    )
    return restate_days(
        warehouse,
        _collect_distinct_days(late_df, "oper_date"),
        split_legs(late_df).select("account_rk").distinct(),
    )


def restate_days(
    warehouse: Warehouse, days: Sequence[date], accounts_df: DataFrame | None = None
) -> DataFrame:
    """Recompute the turnover for ``days`` and all downstream balances, and return the changed balances.

    If only some accounts can have changed, pass them as ``accounts_df`` to skip comparing the others.
    """
    stale_days = _find_downstream_balance_days(warehouse, days)
    old_df = read_days(warehouse, BALANCES, stale_days)
    old_df = materialize(
        old_df
        if accounts_df is None
        else old_df.join(accounts_df, "account_rk", "left_semi")
    )

    store_turnover(warehouse, days)
    for period in Period.runs_of(stale_days):
        store_balances(warehouse, period)
    return _diff_amounts(
        old_df,
        read_days(warehouse, BALANCES, stale_days),
        ["balance_out", "balance_out_rub"],
    )


def restate_corrected_rates(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Load the rate corrections in ``input_dir``, reconvert the affected days and return the changed turnover.

    Stored balances are recomputed from the first affected day onward. The rates are written last, so a
    retry after an interruption still detects the affected days.
    """
    deliveries = LandingZone(input_dir).read(warehouse.spark, [RATES])
    old_rates_df = warehouse.read(RATES)
    new_rates_df = materialize(
        create_change(RATES, deliveries).applied_to(old_rates_df)
    )
    corrected_source = TableOverride(warehouse, RATES, new_rates_df)
    turnover_days = list_stored_days(warehouse, TURNOVER)
    opening_days = read_progress(warehouse).seeded
    affected_days = _find_days_with_changed_rates(
        old_rates_df, new_rates_df, [*opening_days, *turnover_days]
    )
    days_to_restate = sorted(set(affected_days) & set(turnover_days))
    old_df = materialize(
        read_days(warehouse, TURNOVER, days_to_restate).selectExpr(
            *TURNOVER.key, *_ROUBLE_TURNOVER
        )
    )

    store_turnover(warehouse, days_to_restate, corrected_source)
    for opening_day in set(affected_days) & set(opening_days):
        store_opening_balances(warehouse, opening_day, detail=corrected_source)
    for period in Period.runs_of(
        _find_downstream_balance_days(warehouse, affected_days)
    ):
        store_balances(warehouse, period)
    load_tables(warehouse, deliveries, [RATES], skip_faulty=True)

    changed_df = _diff_amounts(
        old_df, read_days(warehouse, TURNOVER, days_to_restate), _ROUBLE_TURNOVER
    )
    amount_cols = [name for name in changed_df.columns if name not in TURNOVER.key]
    with_currency_df = join_valid_accounts(
        changed_df, warehouse.read(ACCOUNTS), ALL_TIME, "currency_rk"
    )
    return with_currency_df.selectExpr(*TURNOVER.key, "currency_rk", *amount_cols)


def _find_downstream_balance_days(
    warehouse: Warehouse, changed_days: Sequence[date]
) -> list[date]:
    """Return the stored days whose balances depend on any of ``changed_days``. Propagation stops at a seeded day."""
    stored_days = set(list_stored_days(warehouse, BALANCES))
    changed_days = set(changed_days)
    stale_days = []
    for day in sorted(stored_days - read_progress(warehouse).seeded):
        if day - ONE_DAY in stored_days and (
            changed_days & {day, day - ONE_DAY} or stale_days[-1:] == [day - ONE_DAY]
        ):
            stale_days.append(day)
    return stale_days


def _find_days_with_changed_rates(
    old_df: DataFrame, new_df: DataFrame, days: Sequence[date]
) -> list[date]:
    """Return the subset of ``days`` on which any currency's rate changed. A missing rate is treated as 1."""
    if not days:
        return []

    def compute_daily_excess(rates_df: DataFrame, sign: str) -> DataFrame:
        excess_expr = f"{sign}({from_double('reduced_cource')} - 1) AS excess"
        intervals_df = build_timeline(
            rates_df, RATE_VERSIONS, [excess_expr], Period.covering(days)
        )
        return intervals_df.selectExpr(
            "currency_rk", "explode(sequence(valid_from, valid_to)) AS day", "excess"
        )

    deltas_df = merge_increments(
        compute_daily_excess(new_df, "+"),
        compute_daily_excess(old_df, "-"),
        ["currency_rk", "day"],
    )
    return _collect_distinct_days(
        deltas_df.filter(f"excess <> 0 AND {is_in('day', days)}"), "day"
    )


def _collect_distinct_days(rows: DataFrame, day: str) -> list[date]:
    return sorted(row[day] for row in rows.select(day).distinct().collect())


def _diff_amounts(
    old_df: DataFrame, new_df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Return the account-days where any of ``amount_cols`` differs, with the old values followed by the new."""
    join_keys = list(BALANCES.key)
    old_amounts_df = old_df.selectExpr(
        *join_keys, *(f"{name} AS old_{name}" for name in amount_cols)
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in amount_cols)
    return old_amounts_df.join(
        new_df.selectExpr(*join_keys, *amount_cols), join_keys
    ).filter(f"NOT ({is_unchanged})")
