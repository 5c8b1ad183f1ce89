"""Entry points for the account marts: posting legs, turnover and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.sql import literal
from ledgermart.jobs import account_marts, restatements
from ledgermart.marts import dimensions
from ledgermart.marts.ledger import Ledger
from ledgermart.periods import Period
from ledgermart.plans.dates import JANUARY, JANUARY_REPORT_DATE, QUARTER
from ledgermart.schemas import ACCOUNTS, BALANCES, CURRENCIES
from ledgermart.sources.snapshot import TableSourceLike, open_tables
from ledgermart.sources.warehouse import Warehouse


def accounts_valid_at(
    spark: SparkSession, data: TableSourceLike, period: Period = JANUARY
) -> DataFrame:
    """Return the account versions valid on the last day of the period."""
    tables = open_tables(spark, data)
    return dimensions.get_accounts_valid_at(
        tables.read(ACCOUNTS), tables.read(CURRENCIES), period.last
    )


def posting_legs(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the debit and credit legs of every posting, with amounts converted to roubles."""
    return Ledger.at(spark, data).legs()


def account_turnover(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute daily turnover per account for all dates."""
    return Ledger.at(spark, data).turnover()


def opening_balance(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Return the balances reported for the day before the period, in account currency and roubles."""
    return Ledger.at(spark, data).opening(period.eve)


def daily_balances(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Compute each valid account's closing balance for every day of the period."""
    return Ledger.at(spark, data).daily_balances(period)


def balance_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year-end balances, roll the mart forward one day and return that day's balances."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    account_marts.store_opening_balances(warehouse, QUARTER.eve)
    account_marts.advance_to(warehouse, QUARTER.first)
    return (
        warehouse.read(BALANCES)
        .filter(f"on_date = {literal(QUARTER.first)}")
        .drop("run_no")
    )


def build_account_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the turnover and balance marts for January and return them joined."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    account_marts.build_account_marts(warehouse, JANUARY)
    return account_marts.read_account_marts(warehouse).drop("run_no")


def restate_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build January's marts as of its report date, apply late-arriving postings and return the changed balances."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    account_marts.build_account_marts(
        warehouse,
        JANUARY,
        restatements.filter_by_arrival_cutoff(warehouse, JANUARY_REPORT_DATE),
    )
    return restatements.restate_late_postings(warehouse, JANUARY_REPORT_DATE)


def restate_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all turnover, apply the incoming exchange rate corrections and return the changed rouble amounts."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    account_marts.store_all_turnover(warehouse)
    return restatements.restate_corrected_rates(warehouse, data_dir)
