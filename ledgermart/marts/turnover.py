"""Credit and debit turnover per account and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.money import from_integer_parts, to_integer_parts
from ledgermart.functions.sql import columns, in_period
from ledgermart.marts.dimensions import (
    build_account_timeline,
    dual_currency_columns,
    with_exchange_rate,
)
from ledgermart.operators.joins import join_where
from ledgermart.operators.temporal import interval_contains
from ledgermart.periods import ALL_TIME, Period


def compute_daily_sums(postings: DataFrame) -> DataFrame:
    """Aggregate postings into credit and debit totals by ``on_date`` and ``account_rk``.

    Each side gets an exact sum (``_amount``) and a leg count (``_legs``). The sum is null if the
    side has no amounts. Aggregating before any join reduces even the busiest account to one row
    per day on the map side, which avoids account skew downstream.
    """
    hundredths, remainder = to_integer_parts("amount")
    legs = postings.selectExpr(
        "oper_date AS on_date",
        "stack(2, true, debet_account_rk, debet_amount, false, credit_account_rk, credit_amount)"
        " AS (is_debit, account_rk, amount)",
    ).selectExpr("*", f"{hundredths} AS hundredths", f"{remainder} AS rest")

    def build_side_aggregates(side: str, condition: str) -> tuple[str, str]:
        amount = from_integer_parts(
            f"sum(if({condition}, hundredths, NULL))",
            f"sum(if({condition}, rest, NULL))",
        )
        return f"{amount} AS {side}_amount", f"count_if({condition}) AS {side}_legs"

    agg_exprs = (
        *build_side_aggregates("credit", "NOT is_debit"),
        *build_side_aggregates("debet", "is_debit"),
    )
    return legs.groupBy("on_date", "account_rk").agg(*columns(*agg_exprs))


def join_valid_accounts(
    sums: DataFrame, accounts: DataFrame, period: Period, *attributes: str
) -> DataFrame:
    """Inner join daily ``sums`` in ``period`` to the account version valid that day, adding its ``attributes``."""
    versions = build_account_timeline(accounts, period, *attributes)
    return join_where(
        sums, versions, ["account_rk"], "inner", interval_contains("on_date")
    ).drop("valid_from", "valid_to")


def convert_turnover(
    sums: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Convert daily sums to dual-currency mart rows. Converting after aggregation rounds each sum only once."""
    sums_with_rates = with_exchange_rate(
        join_valid_accounts(sums, accounts, period, "currency_rk"),
        rates,
        "on_date",
        period,
    )
    return sums_with_rates.selectExpr(
        "on_date", "account_rk", *dual_currency_columns("credit_amount", "debet_amount")
    )


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Compute turnover in account currency and roubles for ``period``, or for all dates if omitted.

    Returns one row per account and day with at least one posting leg. Legs whose account is not
    valid on that day are dropped.
    """
    if period:
        postings = postings.filter(in_period("oper_date", period))
    return convert_turnover(
        compute_daily_sums(postings), accounts, rates, period or ALL_TIME
    )
