"""Account statements: ordered entries with running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.money import ADDABLE_MONEY, cast_money
from ledgermart.functions.sql import (
    preceding_window,
    columns,
    comma_join,
    literal,
    over,
    cumulative_window,
    in_period,
)
from ledgermart.marts.balances import build_carried_since_timeline
from ledgermart.marts.dimensions import signed_amount
from ledgermart.marts.legs import split_legs
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import join_where
from ledgermart.operators.ordering import split_skewed_groups
from ledgermart.operators.sizes import repartition_if_needed, tasks_for
from ledgermart.operators.temporal import interval_contains
from ledgermart.periods import Period

# Sort order within a day: debits before credits, then by counterparty, then by amount with nulls last.
_INTRADAY_ORDER = ("side = 'credit'", "other_account_rk", "amount IS NULL", "amount")
_DAY_KEYS = ["account_rk", "oper_date"]
_PAGE_KEYS = [*_DAY_KEYS, "piece"]
_NET_DEBIT = "if(side = 'debet', amount, -amount)"


def account_statement(
    postings: DataFrame,
    accounts: DataFrame,
    opening_balances: DataFrame,
    period: Period,
) -> DataFrame:
    """Return every booked leg in ``period`` with its ``entry_no`` and ``balance_after``, in account currency.

    Entries are partitioned into pages: one per account and day, or several if a day is too large for one task.
    Only page totals are accumulated per account; they provide the offsets for each page's running totals.
    """
    entries = split_skewed_groups(
        split_legs(postings.filter(in_period("oper_date", period))),
        _DAY_KEYS,
        _INTRADAY_ORDER,
    )
    # A page's offset row has a null side, so it sorts before the entries.
    order_by = comma_join(_INTRADAY_ORDER)
    page_window = cumulative_window(_PAGE_KEYS, order_by)
    lines = union_all(
        [entries, _compute_page_offsets(entries, accounts, opening_balances, period)]
    )
    lines = repartition_if_needed(lines, _PAGE_KEYS, tasks_for(lines)).selectExpr(
        *entries.columns,
        f"first(entries_before) {page_window} + row_number() {over(_PAGE_KEYS, order_by)} - 1 AS entry_no",
        f"first(char_type) {page_window} AS char_type",
        f"sum(coalesce(net_debit_before, {_NET_DEBIT})) {page_window} AS net_debit",
    )
    return lines.filter("side IS NOT NULL AND entry_no IS NOT NULL").selectExpr(
        "account_rk",
        "entry_no",
        "oper_date",
        "side",
        "other_account_rk",
        "amount",
        f"{cast_money(signed_amount('char_type', 'net_debit'))} AS balance_after",
    )


def _compute_page_offsets(
    entries: DataFrame, accounts: DataFrame, opening_balances: DataFrame, period: Period
) -> DataFrame:
    """Compute each page's preceding entry count and starting balance (as a net debit), for days its account is valid."""
    pages = entries.groupBy(*_PAGE_KEYS).agg(
        *columns("count(*) AS entries", f"sum({_NET_DEBIT}) AS net_debit")
    )
    join_inputs = (
        pages,
        build_carried_since_timeline(accounts, period),
        opening_balances,
    )
    num_partitions = max(map(tasks_for, join_inputs))
    pages, versions, opening_balances = (
        repartition_if_needed(df, ["account_rk"], num_partitions) for df in join_inputs
    )
    booked_pages = join_where(
        pages, versions, ["account_rk"], "inner", interval_contains("oper_date")
    )
    order_by = "oper_date, piece"
    initial_balance = (
        f"if(carried_since = {literal(period.first)}, coalesce(opening, 0), 0)"
    )
    prior_net_change = f"sum({signed_amount('char_type', 'net_debit')}) {preceding_window(['account_rk', 'carried_since'], order_by)}"
    balance = f"{initial_balance} + coalesce({cast_money(prior_net_change, ADDABLE_MONEY)}, 0)"
    return booked_pages.join(
        opening_balances.selectExpr("account_rk", "balance_out AS opening"),
        "account_rk",
        "left",
    ).selectExpr(
        *_PAGE_KEYS,
        "char_type",
        f"coalesce(sum(entries) {preceding_window(['account_rk'], order_by)}, 0) AS entries_before",
        f"{signed_amount('char_type', balance)} AS net_debit_before",
    )
