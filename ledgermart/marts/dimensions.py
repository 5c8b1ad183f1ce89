"""Slowly changing dimensions: accounts, currencies, exchange rates and the chart of accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import MONEY, convert_currency, from_double, cast_money
from ledgermart.functions.sql import is_in
from ledgermart.operators.joins import lookup
from ledgermart.operators.temporal import (
    VersionColumns,
    get_versions_in_force,
    join_dense_timeline,
    build_timeline,
    get_versions_valid_at,
)
from ledgermart.periods import Period

# Account types are Cyrillic letters: asset (U+0410) and liability (U+041F).
ASSET, LIABILITY = "А", "П"
# The old and current numeric currency codes for the rouble.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT = "substring(account_number, 1, 5)"
IS_ROUBLE = is_in("currency_code", ROUBLE_CODES)

ACCOUNT_VERSIONS = VersionColumns(
    "account_rk", "data_actual_date", "data_actual_end_date"
)
CURRENCY_VERSIONS = VersionColumns(
    "currency_rk", "data_actual_date", "data_actual_end_date"
)
RATE_VERSIONS = VersionColumns(
    "currency_rk", "data_actual_date", "data_actual_end_date"
)
CHART_VERSIONS = VersionColumns("ledger_account", "start_date", "end_date")


def signed_amount(account_type: str, net_debit: str) -> str:
    """Return SQL for the balance change: ``net_debit`` for assets, negated for liabilities, otherwise null."""
    return f"CASE {account_type} WHEN '{ASSET}' THEN {net_debit} WHEN '{LIABILITY}' THEN -({net_debit}) END"


def net_movement(account_type: str, debit: str, credit: str) -> str:
    """Return SQL for the balance change from turnover, treating a null debit or credit as 0."""
    return signed_amount(
        account_type, f"coalesce({debit} - {credit}, {debit}, -{credit}, 0)"
    )


def build_account_timeline(
    accounts: DataFrame, period: Period, *attributes: str
) -> DataFrame:
    """Build each account's non-overlapping validity intervals within ``period``.

    ``attributes`` names the account columns to include and may contain the derived ``ledger_account``.
    """
    expressions = [
        f"{LEDGER_ACCOUNT} AS {name}" if name == "ledger_account" else name
        for name in attributes
    ]
    return build_timeline(
        accounts, ACCOUNT_VERSIONS, expressions or ["currency_rk"], period
    ).selectExpr("account_rk", "valid_from", "valid_to", *attributes)


def with_exchange_rate(
    rows: DataFrame,
    rates: DataFrame,
    date_col: str,
    period: Period,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exchange rate for ``currency_rk`` as of ``date_col`` to rows dated within ``period``.

    ``has_rate_row`` indicates whether a rate is in effect and ``quoted_rate`` is its value. Use ``rate``
    for conversion; it defaults to 1 when there is no quote.
    """
    quoted_rate_expr = f"{from_double('reduced_cource')} AS quoted_rate"
    rate_timeline = build_timeline(
        rates, RATE_VERSIONS, [quoted_rate_expr, "true AS _quoted"], period
    )
    return (
        join_dense_timeline(
            rows, rate_timeline, "currency_rk", date_col, period, spread_by
        )
        .selectExpr(
            "*",
            "_quoted IS NOT NULL AS has_rate_row",
            f"coalesce(quoted_rate, CAST(1 AS {MONEY})) AS rate",
        )
        .drop("_quoted")
    )


def dual_currency_columns(*amount_cols: str) -> list[str]:
    """Return SQL expressions for each amount in account currency, followed by its ``_rub`` equivalent.

    Requires the ``rate`` column added by ``with_exchange_rate``.
    """
    return [
        expression
        for name in amount_cols
        for expression in (
            f"{cast_money(name)} AS {name}",
            f"{convert_currency(cast_money(name), 'rate')} AS {name}_rub",
        )
    ]


def get_accounts_valid_at(
    accounts: DataFrame, currencies: DataFrame, day: date
) -> DataFrame:
    """Return the account versions valid on ``day``, with an ``in_force`` flag and the alphabetic currency code."""
    iso_codes = get_versions_in_force(currencies, CURRENCY_VERSIONS, day).selectExpr(
        "currency_rk", "code_iso_char"
    )
    return lookup(
        get_versions_valid_at(accounts, ACCOUNT_VERSIONS, day),
        iso_codes,
        ["currency_rk"],
    )
