"""Incremental turnover, balances and Form 101 from a stream of postings that may arrive out of order.

Each stream stores running totals per account and day, because the rouble amount is rounded once on the
daily total. Balances and reports are linear in turnover, so a micro-batch's increment is derived from
the turnover *delta* alone and added to the existing values. Accounts and rates are treated as static:
after correcting either, restart the stream from scratch in a new warehouse folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from ledgermart.functions.money import cast_money
from ledgermart.functions.sql import columns, in_period
from ledgermart.marts import form_101
from ledgermart.marts.balances import (
    BALANCE_COLUMNS,
    build_carried_until_timeline,
    get_balances_on_dates,
    compute_intervals_from_postings,
)
from ledgermart.marts.dimensions import (
    dual_currency_columns,
    net_movement,
    with_exchange_rate,
)
from ledgermart.marts.ledger import Ledger
from ledgermart.marts.legs import SIDES
from ledgermart.marts.turnover import compute_daily_sums, convert_turnover
from ledgermart.operators.frames import create_literal_df, union_all
from ledgermart.operators.joins import join_where, semi_join
from ledgermart.operators.merge import merge_increments, substitute
from ledgermart.operators.sizes import fits_broadcast, repartition_if_needed, tasks_for
from ledgermart.operators.temporal import interval_contains
from ledgermart.periods import Period
from ledgermart.schemas import (
    CURRENT_BALANCES,
    FORM_101,
    POSTINGS,
    TURNOVER,
    TURNOVER_AMOUNTS,
    Field,
    Table,
)
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import (
    StreamBatch,
    Warehouse,
    get_candidate_partitions,
)
from ledgermart.streaming.state import StreamState

_AMOUNT_COLUMNS = [f"{side}_amount" for side in SIDES]
_ACCOUNT_KEY = ["account_rk"]
_SUMS_TABLE = replace(
    TURNOVER,
    name="sums",
    fields=(
        *TURNOVER.fields[:2],
        *(Field(n, DecimalType(38, 8)) for n in _AMOUNT_COLUMNS),
    ),
)


def maintain_turnover(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Incrementally update the turnover mart, upserting only the account-days with postings in each micro-batch."""
    ledger = Ledger(warehouse)
    warehouse.prepare(TURNOVER)

    def upsert_turnover(
        batch_sums_df: DataFrame,
        totals_df: DataFrame,
        batch_period: Period,
        batch: StreamBatch,
    ) -> None:
        accounts_df = semi_join(ledger.accounts, batch_sums_df, _ACCOUNT_KEY)
        new_totals_df = totals_df.selectExpr(
            *_SUMS_TABLE.key, *(f"new_{name} AS {name}" for name in _AMOUNT_COLUMNS)
        )
        turnover_df = convert_turnover(
            new_totals_df, accounts_df, ledger.rates, batch_period
        )
        warehouse.amend(
            TURNOVER,
            batch_sums_df,
            lambda existing_df: substitute(
                existing_df, batch_sums_df, turnover_df, TURNOVER.key
            ),
            batch,
            balanced=True,
        )

    return _build_sums_writer(
        warehouse,
        StreamState(warehouse, TURNOVER.name),
        postings,
        TURNOVER,
        upsert_turnover,
    )


def maintain_closing_balances(
    warehouse: Warehouse, postings: DataFrame, period: Period
) -> DataStreamWriter:
    """Incrementally update each account's closing balance for ``period``, starting from the opening balances.

    Each micro-batch upserts only the accounts it has postings for.
    """
    table = CURRENT_BALANCES

    def get_closing_balances(intervals_df: DataFrame) -> DataFrame:
        return get_balances_on_dates(intervals_df, [period.last]).selectExpr(
            *BALANCE_COLUMNS
        )

    def apply_deltas(
        intervals_df: DataFrame, accounts_df: DataFrame, batch: StreamBatch
    ) -> None:
        delta_df = materialize(get_closing_balances(intervals_df))
        warehouse.amend(
            table,
            delta_df,
            lambda existing_df: merge_increments(existing_df, delta_df, table.key),
            batch,
        )

    return _build_steps_writer(
        warehouse,
        _get_stream_state(warehouse, table, period),
        postings,
        period,
        table,
        get_closing_balances,
        apply_deltas,
    )


def maintain_form_101(
    warehouse: Warehouse, postings: DataFrame, months: Sequence[Period]
) -> DataStreamWriter:
    """Incrementally update the Form 101 reports for ``months``. A backdated posting also corrects later months.

    Accounts are mapped to report lines once, on the first start. Each micro-batch overwrites the reports, whose
    size depends only on the chart of accounts.
    """
    ledger = Ledger(warehouse)
    period = Period(min(months).first, max(months).last)
    state = _get_stream_state(warehouse, FORM_101, period)
    partitions = [(month.first, month.last) for month in months]
    classified_df = state.static(
        "counted", form_101.classify_accounts(ledger.accounts, months)
    )

    def build_report(
        intervals_df: DataFrame, accounts_df: DataFrame = classified_df
    ) -> DataFrame:
        figures_df = form_101.compute_figures_from_intervals(
            accounts_df, intervals_df, months
        )
        return form_101.to_report_layout(
            form_101.ledger_figures(figures_df, ledger.chart, months)
        )

    def apply_deltas(
        intervals_df: DataFrame, accounts_df: DataFrame, batch: StreamBatch
    ) -> None:
        delta_df = build_report(
            intervals_df, semi_join(classified_df, accounts_df, _ACCOUNT_KEY)
        )
        totals_df = merge_increments(
            warehouse.read(FORM_101, partitions), delta_df, (*FORM_101.key, "chapter")
        )
        warehouse.replace_partitions(FORM_101, totals_df, batch=batch)

    return _build_steps_writer(
        warehouse, state, postings, period, FORM_101, build_report, apply_deltas
    )


def _get_stream_state(
    warehouse: Warehouse, table: Table, period: Period
) -> StreamState:
    return StreamState(warehouse, f"{table.name}_{period.first}_{period.last}")


def _build_sums_writer(
    warehouse: Warehouse,
    state: StreamState,
    postings: DataFrame,
    table: Table,
    update_table: Callable[[DataFrame, DataFrame, Period, StreamBatch], None],
) -> DataStreamWriter:
    """Build a writer that calls ``update_table`` with each micro-batch's sums, old and new totals, and date range."""
    state_table = state.table(_SUMS_TABLE)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if warehouse.has_applied(state_table, batch):
            return
        batch_sums_df = materialize(
            compute_daily_sums(batch_df).selectExpr(*state_table.columns)
        )
        if partitions := get_candidate_partitions(state_table, batch_sums_df):
            # Commit the state table last, so a replay that still has to update the target sees the pre-batch totals.
            if not warehouse.has_applied(table, batch):
                totals_df = _compute_old_and_new_sums(
                    warehouse.read(state_table, partitions), batch_sums_df
                )
                update_table(
                    batch_sums_df,
                    totals_df,
                    Period.covering(day for (day,) in partitions),
                    batch,
                )
            warehouse.amend(
                state_table,
                batch_sums_df,
                lambda existing_df: merge_increments(
                    existing_df, batch_sums_df, state_table.key
                ),
                batch,
                balanced=True,
            )

    return state.writer(postings, process_batch)


def _compute_old_and_new_sums(
    existing_df: DataFrame, batch_sums_df: DataFrame
) -> DataFrame:
    """Compute ``old_`` and ``new_`` totals for the batch's keys. A later join on account can reuse the shuffle."""
    previous_df = (
        semi_join(existing_df, batch_sums_df, _SUMS_TABLE.key)
        if fits_broadcast(batch_sums_df)
        else existing_df
    )
    combined_df = union_all(
        [batch_sums_df, previous_df.selectExpr("*", "true AS is_old")]
    ).repartition(*_ACCOUNT_KEY)
    num_tasks = tasks_for(combined_df if previous_df is existing_df else batch_sums_df)
    totals_df = (
        repartition_if_needed(combined_df, _ACCOUNT_KEY, num_tasks)
        .groupBy(*_SUMS_TABLE.key)
        .agg(
            *columns(
                *(f"sum({name}) AS new_{name}" for name in _AMOUNT_COLUMNS),
                *(
                    f"sum(if(is_old, {name}, NULL)) AS old_{name}"
                    for name in _AMOUNT_COLUMNS
                ),
                "any(is_old IS NULL) AS touched",
            )
        )
    )
    return totals_df.filter("touched").drop("touched")


def _build_steps_writer(
    warehouse: Warehouse,
    state: StreamState,
    postings: DataFrame,
    period: Period,
    table: Table,
    build_from_intervals: Callable[[DataFrame], DataFrame],
    apply_deltas: Callable[[DataFrame, DataFrame, StreamBatch], None],
) -> DataStreamWriter:
    """Initialize ``table`` from the opening balances and build a writer that updates it incrementally.

    ``build_from_intervals`` produces the initial rows. ``apply_deltas`` receives each micro-batch's delta
    intervals and affected accounts.
    """
    ledger = Ledger(warehouse)

    def initialize_table() -> None:
        empty_postings_df = create_literal_df(warehouse.spark, POSTINGS.schema, [])
        intervals_df = compute_intervals_from_postings(
            empty_postings_df, ledger.reported, ledger.accounts, ledger.rates, period
        )
        warehouse.replace_partitions(table, build_from_intervals(intervals_df))

    def update_table(
        batch_sums_df: DataFrame,
        totals_df: DataFrame,
        batch_period: Period,
        batch: StreamBatch,
    ) -> None:
        apply_deltas(
            _compute_delta_steps(
                totals_df,
                semi_join(versions_df, batch_sums_df, _ACCOUNT_KEY),
                ledger.rates,
                batch_period,
            ),
            batch_sums_df,
            batch,
        )

    state.once("opening", initialize_table)
    versions_df = state.static(
        "versions", build_carried_until_timeline(ledger.accounts, period)
    )
    return _build_sums_writer(
        warehouse,
        state,
        postings.filter(in_period("oper_date", period)),
        table,
        update_table,
    )


def _compute_delta_steps(
    totals_df: DataFrame,
    versions_df: DataFrame,
    rates_df: DataFrame,
    batch_period: Period,
) -> DataFrame:
    """Compute each account-day's turnover and balance deltas, with the interval over which they carry forward."""
    amount_cols = [
        f"{prefix}_{name}" for prefix in ("new", "old") for name in _AMOUNT_COLUMNS
    ]
    totals_df = totals_df.selectExpr(
        *_SUMS_TABLE.key,
        *(f"{cast_money(f'coalesce({name}, 0)')} AS {name}" for name in amount_cols),
    )
    joined_df = join_where(
        totals_df, versions_df, _ACCOUNT_KEY, "inner", interval_contains("on_date")
    )
    converted_df = with_exchange_rate(
        joined_df, rates_df, "on_date", batch_period
    ).selectExpr(
        "account_rk",
        "on_date AS from_date",
        "greatest(on_date, carried_until) AS to_date",
        "char_type",
        *dual_currency_columns(*amount_cols),
    )
    delta_df = converted_df.selectExpr(
        "*",
        *(
            f"{cast_money(f'new_{name} - old_{name}')} AS {name}"
            for name in TURNOVER_AMOUNTS
        ),
    )
    balance_exprs = [
        f"{net_movement('char_type', f'debet_amount{suffix}', f'credit_amount{suffix}')} AS balance_out{suffix}"
        for suffix in ("", "_rub")
    ]
    return delta_df.selectExpr("*", *balance_exprs)
