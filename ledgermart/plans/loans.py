"""Plans for loan source data quality checks, the loan-holiday mart and loan portfolio analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import loans as studies
from ledgermart.jobs import loans as jobs
from ledgermart.marts.loans import build_loan_holiday_info
from ledgermart.periods import Period
from ledgermart.plans.dates import LOAN_HISTORY
from ledgermart.quality import loans as controls
from ledgermart.schemas import CLIENTS, DEALS, HOLIDAYS, LOAN_MART, PRODUCTS
from ledgermart.sources.snapshot import TableSourceLike, open_tables
from ledgermart.sources.warehouse import Warehouse

_SOURCES = (DEALS, HOLIDAYS, PRODUCTS)


def refresh_loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the loan-holiday mart and return the stored result."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    jobs.refresh_loan_holiday_info(warehouse)
    return warehouse.read(LOAN_MART).drop("deal_from_date")


def repair_loan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the loan sources from the delivered files and return the rebuilt mart."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    jobs.repair_loan_mart(warehouse, data_dir)
    return warehouse.read(LOAN_MART).drop("deal_from_date")


def period_profile(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count rows per effective period in the three source tables and in the mart built from them."""
    sources = {table: open_tables(spark, data).read(table) for table in _SOURCES}
    return controls.period_profile(
        {**sources, LOAN_MART: build_loan_holiday_info(*sources.values())}
    )


def duplicate_keys(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find duplicate holiday and product versions."""
    return controls.find_duplicate_versions(
        {table: open_tables(spark, data).read(table) for table in (HOLIDAYS, PRODUCTS)}
    )


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and delivered row counts for deals and products per effective period."""
    return jobs.compare_with_deliveries(
        open_tables(spark, data_dir), jobs.read_loan_deliveries(spark, data_dir)
    )


def deal_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal versions that loading the deliveries would add, remove or change."""
    return jobs.preview_deal_reload(
        open_tables(spark, data_dir), jobs.read_loan_deliveries(spark, data_dir)
    )


def loan_source_gaps(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find deal and product versions that are referenced but missing."""
    return controls.find_source_gaps(*map(open_tables(spark, data).read, _SOURCES))


def deal_client_as_of(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Join each deal version to the client version in effect on the deal version's start date."""
    return studies.deal_client_as_of(
        *map(open_tables(spark, data).read, (DEALS, CLIENTS))
    )


def holiday_spells(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Merge each deal's overlapping or adjacent repayment holidays into continuous intervals."""
    return studies.holiday_spells(open_tables(spark, data).read(HOLIDAYS))


def holiday_exposure(
    spark: SparkSession, data: TableSourceLike, period: Period = LOAN_HISTORY
) -> DataFrame:
    """Return month-end exposure per product, in total and for deals on a repayment holiday."""
    deals, holidays = map(open_tables(spark, data).read, (DEALS, HOLIDAYS))
    return studies.holiday_exposure(
        deals, holidays, [month.last for month in period.months()]
    )
