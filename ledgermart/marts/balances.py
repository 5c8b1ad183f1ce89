"""Closing balances per account and day.

Each day's balance is the previous day's balance plus the day's net movement, with a missing or null
balance treated as 0. This is computed as a running sum over the sparse turnover rows, which yields
*balance intervals*: date ranges with a constant balance. Only ``expand_to_daily_balances`` explodes
intervals into the dense mart; reports that need month ends or intervals never build it. An account has
at most a few events per day, so every window in this module is bounded by the number of days.

An interval spans ``from_date`` to ``to_date`` and holds ``balance_out``, ``balance_out_rub`` and the
account version's attributes. If it is ``active``, the turnover amounts are those of its first day.
The account has been continuously valid since ``valid_since``, and its balance carried forward since
``carried_since``. Opening balances are represented as one-day intervals on the day before the period.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import MONEY, from_double, cast_money
from ledgermart.functions.sql import (
    array_literal,
    literal,
    is_in,
    over,
    cumulative_window,
    in_period,
)
from ledgermart.marts.dimensions import (
    ASSET,
    LIABILITY,
    build_account_timeline,
    dual_currency_columns,
    net_movement,
    with_exchange_rate,
)
from ledgermart.marts.turnover import compute_daily_sums
from ledgermart.operators.frames import create_literal_df, union_all
from ledgermart.operators.sizes import repartition_if_needed, tasks_for
from ledgermart.periods import Period
from ledgermart.schemas import BALANCES, TURNOVER_AMOUNTS

BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")

_VERSION_ATTRIBUTES = ("ledger_account", "char_type", "currency_rk", "currency_code")
_VERSION_COLUMNS = ("valid_to", "valid_since", "carried_since", *_VERSION_ATTRIBUTES)
_ACCOUNT_KEY = ["account_rk"]
_EVENT_ORDER = "on_date, active NULLS FIRST"


def reported_on(reported: DataFrame, day: date) -> DataFrame:
    """Return the balances reported by the source system for ``day``, cast to decimal."""
    decimal_balance = f"{from_double('balance_out')} AS balance_out"
    return reported.filter(f"on_date = {literal(day)}").selectExpr(
        "on_date", "account_rk", decimal_balance
    )


def compute_opening_balance(
    reported: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the balances reported for ``day``, in account currency and in roubles at that day's rate."""
    period = Period.of_day(day)
    currencies = build_account_timeline(accounts, period, "currency_rk").selectExpr(
        "account_rk", "currency_rk"
    )
    with_rates = with_exchange_rate(
        reported_on(reported, day).join(currencies, "account_rk", "left"),
        rates,
        "on_date",
        period,
    )
    return with_rates.selectExpr(
        "on_date", "account_rk", *dual_currency_columns("balance_out")
    )


def compute_balance_intervals(
    accounts: DataFrame,
    opening: DataFrame | None,
    turnover: DataFrame,
    period: Period,
    amount_type: str = MONEY,
) -> DataFrame:
    """Compute the balance intervals for ``period`` from the turnover mart.

    ``opening`` holds the balances for the day before the period. If it is None, balances start from 0.
    """
    if opening is None:
        opening = create_literal_df(accounts.sparkSession, BALANCES.schema, [])
    movements = turnover.filter(in_period("on_date", period)).selectExpr(
        "on_date", "account_rk", *TURNOVER_AMOUNTS
    )
    return _compute_running_balances(
        _build_balance_events(
            accounts, opening.selectExpr(*BALANCE_COLUMNS), movements, period
        ),
        period,
        amount_type,
    )


def compute_intervals_from_postings(
    postings: DataFrame,
    reported: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the balance intervals for ``period`` directly from the detail tables.

    Account versions are forward-filled over the sorted events, so unlike ``account_turnover`` and
    ``compute_opening_balance`` this needs no join with the accounts before converting to roubles.
    """
    daily_sums = compute_daily_sums(
        postings.filter(in_period("oper_date", period))
    ).drop("credit_legs", "debet_legs")
    events = _build_balance_events(
        accounts, reported_on(reported, period.eve), daily_sums, period
    )
    amount_cols = ("balance_out", "credit_amount", "debet_amount")
    with_rates = with_exchange_rate(
        events, rates, "on_date", Period(period.eve, period.last)
    )
    converted = with_rates.selectExpr(
        *(name for name in events.columns if name not in amount_cols),
        *dual_currency_columns(*amount_cols),
    )
    return _compute_running_balances(converted, period, MONEY)


def drop_opening_intervals(intervals: DataFrame, period: Period) -> DataFrame:
    return intervals.filter(f"from_date >= {literal(period.first)}")


def expand_to_daily_balances(intervals: DataFrame) -> DataFrame:
    """Explode each balance interval into one row per day to build the dense mart."""
    return intervals.selectExpr(
        "explode(sequence(0, datediff(to_date, from_date))) AS days", "*"
    ).selectExpr("date_add(from_date, days) AS on_date", *BALANCE_COLUMNS[1:])


def get_balances_on_dates(intervals: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return one row per interval and date in ``days`` that it covers, with that date as ``on_date``."""
    return intervals.selectExpr(
        f"explode({array_literal(days)}) AS on_date", "*"
    ).filter("on_date BETWEEN from_date AND to_date")


def daily_balances(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute the closing balance of every valid account for each day of ``period``.

    Opening balances are read from ``balances`` for the day before the period. The rouble balance
    accumulates rouble turnover and is never revalued. An account that is neither asset nor liability
    has a null balance. After such a day, or a gap in validity, the balance restarts from 0.
    """
    opening = balances.filter(f"on_date = {literal(period.eve)}")
    return expand_to_daily_balances(
        drop_opening_intervals(
            compute_balance_intervals(accounts, opening, turnover, period), period
        )
    )


def join_turnover(balances: DataFrame, turnover: DataFrame) -> DataFrame:
    """Left join balances to turnover on date and account. Turnover amounts are null on days without any."""
    extra_cols = [name for name in balances.columns if name not in BALANCE_COLUMNS]
    joined = balances.join(turnover, ["on_date", "account_rk"], "left")
    return joined.selectExpr(*BALANCE_COLUMNS, *TURNOVER_AMOUNTS, *extra_cols)


def build_carried_since_timeline(accounts: DataFrame, period: Period) -> DataFrame:
    """Build the account timeline with the start dates of continuous validity and of balance carry-forward."""
    order_window = over(_ACCOUNT_KEY, "valid_from")
    running_window = cumulative_window(_ACCOUNT_KEY, "valid_from")
    flagged_versions = build_account_timeline(
        accounts, period, *_VERSION_ATTRIBUTES
    ).selectExpr(
        "*",
        f"datediff(valid_from, lag(valid_to) {order_window}) = 1 AS adjoins",
        f"{_is_asset_or_liability(f'lag(char_type) {order_window}')} AS had_balance",
    )
    return flagged_versions.selectExpr(
        "* EXCEPT (adjoins, had_balance)",
        f"max(if(adjoins, NULL, valid_from)) {running_window} AS valid_since",
        f"max(if(adjoins AND had_balance, NULL, valid_from)) {running_window} AS carried_since",
    )


def build_carried_until_timeline(accounts: DataFrame, period: Period) -> DataFrame:
    """Build the account timeline with ``carried_until``, the last day an interval's movements affect the balance."""
    last_day = f"max(if({_is_asset_or_liability('char_type')}, valid_to, NULL)) {over([*_ACCOUNT_KEY, 'carried_since'])}"
    return build_carried_since_timeline(accounts, period).selectExpr(
        "account_rk",
        "valid_from",
        "valid_to",
        "char_type",
        "currency_rk",
        f"{last_day} AS carried_until",
    )


def _is_asset_or_liability(account_type: str) -> str:
    return is_in(account_type, (ASSET, LIABILITY))


def _build_balance_events(
    accounts: DataFrame, opening: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Union version starts, opening balances and turnover into events, forward-filling the account version.

    ``active`` is null for version starts, false for opening balances and true for turnover. An event
    applies ``until`` the day before the account's next event. Turnover on days when the account is not
    valid is dropped.
    """
    first_day = literal(period.first)
    # A version that spans the period start gets two start events: one for the opening balance, one for the period.
    start_dates = f"if(valid_from < {first_day} AND valid_to >= {first_day}, array(valid_from, {first_day}), array(valid_from))"
    version_events = build_carried_since_timeline(
        accounts, Period(period.eve, period.last)
    ).selectExpr(
        "account_rk",
        f"explode({start_dates}) AS on_date",
        *_VERSION_COLUMNS,
    )
    amount_events = union_all(
        [
            opening.selectExpr("*", "false AS active"),
            movements.selectExpr("*", "true AS active"),
        ]
    )
    events = union_all([version_events, amount_events])
    filled_events = repartition_if_needed(
        events, _ACCOUNT_KEY, tasks_for(events)
    ).selectExpr(
        *amount_events.columns,
        f"date_sub(lead(on_date) {over(_ACCOUNT_KEY, _EVENT_ORDER)}, 1) AS until",
        *(
            f"last({name}, true) {cumulative_window(_ACCOUNT_KEY, _EVENT_ORDER)} AS {name}"
            for name in _VERSION_COLUMNS
        ),
    )
    return filled_events.filter(
        f"if(on_date < {first_day}, NOT active, on_date <= valid_to)"
    ).selectExpr(
        *amount_events.columns,
        f"if(on_date < {first_day}, on_date, least(until, valid_to)) AS until",
        *(
            f"greatest({name}, {first_day}) AS {name}"
            for name in ("valid_since", "carried_since")
        ),
        *(
            f"if(on_date <= valid_to, {name}, NULL) AS {name}"
            for name in _VERSION_ATTRIBUTES
        ),
    )


def _compute_running_balances(
    events: DataFrame, period: Period, amount_type: str
) -> DataFrame:
    is_opening = f"on_date < {literal(period.first)}"
    running_window = cumulative_window([*_ACCOUNT_KEY, "carried_since"], "on_date")

    def build_balance_expr(suffix: str) -> str:
        movement = net_movement(
            "char_type", f"debet_amount{suffix}", f"credit_amount{suffix}"
        )
        running_sum = (
            f"sum(if({is_opening}, balance_out{suffix}, {movement})) {running_window}"
        )
        return f"if({is_opening} OR {_is_asset_or_liability('char_type')}, {cast_money(running_sum, amount_type)}, NULL) AS balance_out{suffix}"

    return events.filter("on_date <= until").selectExpr(
        "account_rk",
        "on_date AS from_date",
        "until AS to_date",
        build_balance_expr(""),
        build_balance_expr("_rub"),
        "active IS TRUE AS active",
        *TURNOVER_AMOUNTS,
        *_VERSION_ATTRIBUTES,
        "valid_since",
        "carried_since",
    )
