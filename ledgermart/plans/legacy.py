"""Plans that reproduce the legacy system's output for migration reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.marts.ledger import Ledger, LegacyLedger
from ledgermart.periods import Period
from ledgermart.plans.dates import JANUARY
from ledgermart.quality.balances import compare_with_legacy
from ledgermart.sources.snapshot import TableSourceLike


def account_turnover(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return legacy turnover for all dates, inflated by join fan-out on opposite legs and overlapping rates."""
    return LegacyLedger.at(spark, data).turnover()


def opening_balance(
    spark: SparkSession, data: TableSourceLike, period: Period = JANUARY
) -> DataFrame:
    """Return the legacy opening balances, repeated once per account version."""
    return LegacyLedger.at(spark, data).opening(period.eve)


def daily_balances(
    spark: SparkSession, data: TableSourceLike, period: Period = JANUARY
) -> DataFrame:
    """Return the legacy daily balances."""
    return LegacyLedger.at(spark, data).daily_balances(period)


def form_101(
    spark: SparkSession, data: TableSourceLike, period: Period = JANUARY
) -> DataFrame:
    """Return the legacy Form 101 report for the first month of ``period``."""
    return LegacyLedger.at(spark, data).form_101(period.months()[0])


def form_101_differences(
    spark: SparkSession, data: TableSourceLike, period: Period = JANUARY
) -> DataFrame:
    """Return the differences between the legacy and correct Form 101 totals for the first month of ``period``."""
    correct_report = Ledger.at(spark, data).form_101(period.months()[:1])
    return compare_with_legacy(correct_report, form_101(spark, data, period))
