"""Entry points for exact ledger analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import balance_history, statements, trial_balance
from ledgermart.functions.sql import literal
from ledgermart.marts.ledger import Ledger
from ledgermart.periods import Period
from ledgermart.plans.dates import QUARTER
from ledgermart.sources.snapshot import TableSourceLike


def ledger_rollup(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Roll up the first month's report into subtotals at each level of the chart of accounts."""
    return trial_balance.ledger_rollup(
        Ledger.at(spark, data).ledger_figures(period.months()[:1])
    )


def daily_trial_balance(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Compute daily turnover and closing balance per ledger account."""
    return trial_balance.daily_trial_balance(
        Ledger.at(spark, data).steps(period), period
    )


def ledger_correspondence(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Aggregate postings by month and debit/credit ledger account pair."""
    return trial_balance.ledger_correspondence(Ledger.at(spark, data).valued_postings())


def top_accounts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the top ten accounts by turnover for each ledger account and month."""
    return trial_balance.top_accounts(Ledger.at(spark, data).legs())


def account_statement(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Return each account's entries in order, with a running balance."""
    ledger = Ledger.at(spark, data)
    return statements.account_statement(
        ledger.postings, ledger.accounts, ledger.opening(period.eve), period
    )


def average_balances(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Compute the average, minimum and maximum rouble balance per account and month."""
    return balance_history.average_balances(Ledger.at(spark, data).steps(period))


def currency_revaluation(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Revalue foreign-currency balances at each month end."""
    ledger = Ledger.at(spark, data)
    month_ends = [month.last for month in period.months()]
    return balance_history.currency_revaluation(
        ledger.steps(period), ledger.rates, month_ends
    )


def negative_balance_spells(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Find the ranges of consecutive days on which an account's balance was negative."""
    return balance_history.negative_balance_spells(Ledger.at(spark, data).steps(period))


def dormant_accounts(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Find open accounts with no postings in the period's last month."""
    ledger = Ledger.at(spark, data)
    prior_postings = ledger.postings.filter(f"oper_date < {literal(period.first)}")
    return balance_history.dormant_accounts(
        ledger.steps(period), prior_postings, ledger.accounts, period.months()[-1]
    )


def balance_intervals(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Collapse each account's consecutive days with the same balance into intervals."""
    return balance_history.balance_intervals(Ledger.at(spark, data).steps(period))
