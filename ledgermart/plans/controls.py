"""Entry points for data quality checks on the ledger and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.marts.dimensions import (
    ACCOUNT_VERSIONS,
    CHART_VERSIONS,
    CURRENCY_VERSIONS,
    RATE_VERSIONS,
)
from ledgermart.marts.ledger import Ledger
from ledgermart.periods import Period
from ledgermart.plans.dates import QUARTER
from ledgermart.quality import balances, dimensions, postings, runs
from ledgermart.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    POSTINGS,
    RATES,
    RUN_LOG,
)
from ledgermart.sources.snapshot import TableSourceLike, open_tables


def version_interval_audit(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find gaps, overlaps and inverted intervals in the four versioned dimensions."""
    tables = open_tables(spark, data)
    versioned_tables = {
        ACCOUNTS: ACCOUNT_VERSIONS,
        CURRENCIES: CURRENCY_VERSIONS,
        RATES: RATE_VERSIONS,
        CHART_OF_ACCOUNTS: CHART_VERSIONS,
    }
    audit_inputs = {
        table.name: (tables.read(table), version_cols)
        for table, version_cols in versioned_tables.items()
    }
    return dimensions.audit_version_intervals(audit_inputs)


def account_dictionary_check(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find account versions that are inconsistent with the chart of accounts or the currency dimension."""
    return dimensions.validate_accounts(
        *map(open_tables(spark, data).read, (ACCOUNTS, CURRENCIES, CHART_OF_ACCOUNTS))
    )


def repeated_postings(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find duplicate postings, which may have been loaded more than once."""
    return postings.find_duplicate_postings(open_tables(spark, data).read(POSTINGS))


def reversal_matching(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Match each reversal to the latest posting that it could cancel."""
    return postings.match_reversals(open_tables(spark, data).read(POSTINGS))


def dropped_posting_legs(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarize the posting legs excluded from the turnover mart, by account and reason."""
    return postings.find_dropped_legs(
        *map(open_tables(spark, data).read, (POSTINGS, ACCOUNTS))
    )


def missing_rates(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find foreign-currency turnover whose exchange rate was missing and defaulted to 1."""
    return postings.find_missing_rates(
        *map(open_tables(spark, data).read, (POSTINGS, ACCOUNTS, RATES))
    )


def double_entry_check(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compare daily debit and credit totals in roubles."""
    return postings.check_double_entry(Ledger.at(spark, data).valued_postings())


def form_101_controls(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Find accounts whose balances and turnover do not reconcile in the first month's Form 101 report."""
    return balances.form_101_controls(
        Ledger.at(spark, data).account_figures(period.months()[:1])
    )


def snapshot_reconciliation(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Reconcile the balances reported during the period with the computed balances."""
    ledger = Ledger.at(spark, data)
    return balances.snapshot_reconciliation(
        ledger.reported, ledger.steps(period), period
    )


def stale_mart_days(
    spark: SparkSession, data: TableSourceLike, period: Period = QUARTER
) -> DataFrame:
    """Use the run log to find days after the opening date whose balances are missing or older than their inputs."""
    return runs.find_stale_mart_days(open_tables(spark, data).read(RUN_LOG), period)


def load_run_summary(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarize the run log by task type and day."""
    return runs.summarize_runs(open_tables(spark, data).read(RUN_LOG))
