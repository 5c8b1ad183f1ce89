"""Debit and credit legs of postings. Each posting moves money from the debit account to the credit account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.money import convert_currency, from_double
from ledgermart.functions.sql import array_literal, in_period
from ledgermart.marts.dimensions import build_account_timeline, with_exchange_rate
from ledgermart.operators.joins import lookup
from ledgermart.operators.temporal import interval_contains
from ledgermart.periods import ALL_TIME, Period

SIDES = ("debet", "credit")

_ATTRIBUTES = ("ledger_account", "currency_rk", "currency_code")
_AMOUNTS = ("amount", "rate", "amount_rub")
_VALUATION = ("booked", *_ATTRIBUTES, *_AMOUNTS)


def split_legs(postings: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Split each posting into one row per side.

    The output columns are ``oper_date``, ``side``, ``account_rk``, ``other_account_rk`` and ``amount``.
    """
    is_debit = (
        f"explode({array_literal(side == 'debet' for side in sides)})"
        if len(sides) > 1
        else sides[0] == "debet"
    )
    return postings.selectExpr("*", f"{is_debit} AS is_debit").selectExpr(
        "oper_date",
        "if(is_debit, 'debet', 'credit') AS side",
        "if(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "if(is_debit, credit_account_rk, debet_account_rk) AS other_account_rk",
        f"{from_double('if(is_debit, debet_amount, credit_amount)')} AS amount",
    )


def build_posting_legs(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period = ALL_TIME,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Build the legs for ``sides`` within ``period``, with the account version and rate as of the posting date.

    A leg is ``booked`` if its account has a version valid on that date. Other legs have a null ledger
    account and currency and are converted at a rate of 1.
    """
    legs = split_legs(
        (
            postings
            if period == ALL_TIME
            else postings.filter(in_period("oper_date", period))
        ),
        sides,
    )
    spread_by = "oper_date", "other_account_rk", "amount"
    enriched = _convert_to_roubles(
        _with_account_version(legs, accounts, period, legs, spread_by),
        rates,
        period,
        spread_by,
    )
    return enriched.selectExpr(
        "oper_date", "side", "account_rk", "other_account_rk", *_VALUATION
    )


def valued_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per posting with both legs' ``build_posting_legs`` values, prefixed ``debet_`` and ``credit_``."""
    enriched = postings
    spread_by = ("oper_date", *(f"{side}_account_rk" for side in SIDES))
    # Run both account joins first to avoid shuffling the wide decimal columns.
    for side in SIDES:
        enriched = _with_account_version(
            enriched,
            accounts,
            ALL_TIME,
            postings,
            (*spread_by, f"{side}_amount"),
            f"{side}_",
        )
    for side in SIDES:
        leg = enriched.selectExpr(
            "*",
            f"{side}_currency_rk AS currency_rk",
            f"{from_double(f'{side}_amount')} AS amount",
        )
        enriched = _convert_to_roubles(
            leg, rates, ALL_TIME, (*spread_by, "amount")
        ).selectExpr(
            *enriched.drop(f"{side}_amount").columns,
            *(f"{name} AS {side}_{name}" for name in _AMOUNTS),
        )
    passthrough_cols = postings.drop(*(f"{side}_amount" for side in SIDES)).columns
    return enriched.selectExpr(
        *passthrough_cols, *(f"{side}_{name}" for side in SIDES for name in _VALUATION)
    )


def _with_account_version(
    rows: DataFrame,
    accounts: DataFrame,
    period: Period,
    like: DataFrame,
    spread_by: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    versions = build_account_timeline(accounts, period, *_ATTRIBUTES)
    versions = versions.withColumnsRenamed(
        {name: prefix + name for name in ("account_rk", *_ATTRIBUTES)}
    )
    joined = lookup(
        rows,
        versions,
        [f"{prefix}account_rk"],
        "left",
        interval_contains("oper_date"),
        like,
        spread_by,
    )
    return joined.selectExpr("*", f"valid_from IS NOT NULL AS {prefix}booked").drop(
        "valid_from", "valid_to"
    )


def _convert_to_roubles(
    legs: DataFrame, rates: DataFrame, period: Period, spread_by: Sequence[str]
) -> DataFrame:
    return with_exchange_rate(legs, rates, "oper_date", period, spread_by).selectExpr(
        "*", f"{convert_currency('amount', 'rate')} AS amount_rub"
    )
