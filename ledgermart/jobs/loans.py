"""Rebuild and repair the loan-holiday mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.sql import literal
from ledgermart.ingest.changes import ReplacePartitions, create_change
from ledgermart.ingest.deliveries import Deliveries, LandingZone
from ledgermart.jobs.loads import load_tables
from ledgermart.marts.loans import build_loan_holiday_info
from ledgermart.operators.sizes import get_shuffle_partitions
from ledgermart.quality.loans import diff_deal_versions, compare_periods
from ledgermart.schemas import (
    DEALS,
    HOLIDAYS,
    LOAN_GAPS,
    LOAN_MART,
    LOAN_SOURCES,
    PRODUCTS,
)
from ledgermart.sources.csv_export import write_export
from ledgermart.sources.run_log import logged
from ledgermart.sources.scratch import materialize_measured
from ledgermart.sources.snapshot import TableSource
from ledgermart.sources.warehouse import Warehouse


def refresh_loan_holiday_info(warehouse: Warehouse) -> None:
    """Rebuild the whole mart from the three loan source tables."""
    with logged(warehouse, "refresh_loan_holiday_info") as run:
        mart_df = build_loan_holiday_info(
            *map(warehouse.read, (DEALS, HOLIDAYS, PRODUCTS))
        )
        run.rows_processed = warehouse.replace(LOAN_MART, mart_df)


def read_loan_deliveries(spark: SparkSession, input_dir: str) -> Deliveries:
    return LandingZone(input_dir).read(spark, LOAN_SOURCES)


def compare_with_deliveries(source: TableSource, deliveries: Deliveries) -> DataFrame:
    """Compare the stored deals and products with their accepted deliveries, by period."""
    existing_dfs = {table: source.read(table) for table in LOAN_SOURCES}
    delivered_dfs = {
        table: create_change(table, deliveries).applied_to(df.limit(0))
        for table, df in existing_dfs.items()
    }
    return compare_periods(existing_dfs, delivered_dfs)


def preview_deal_reload(source: TableSource, deliveries: Deliveries) -> DataFrame:
    """Return the deal versions that ``deliveries`` would add, remove or change. Only delivered start dates are read."""
    change = ReplacePartitions(deliveries, DEALS)
    affected_df = source.read(DEALS).filter(change.replaced)
    return diff_deal_versions(affected_df, change.applied_to(affected_df.limit(0)))


def repair_loan_mart(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Reload deals and products from ``input_dir`` and rebuild the mart.

    Returns the missing or incomplete periods. These are first appended to ``logs.loan_period_gaps``, because they
    cannot be detected once the sources are reloaded.
    """
    with logged(warehouse, "report_loan_period_gaps") as run:
        deliveries = read_loan_deliveries(warehouse.spark, input_dir)
        gaps_df = compare_with_deliveries(warehouse, deliveries).filter(
            "verdict IN ('absent', 'short')"
        )
        gaps_df, metrics = materialize_measured(gaps_df, "count(*) AS periods")
        warehouse.append(
            LOAN_GAPS, gaps_df.selectExpr("*", f"{literal(run.start_time)} AS found_at")
        )
        run.rows_processed = metrics["periods"]
    load_tables(warehouse, deliveries, LOAN_SOURCES, skip_faulty=True)
    refresh_loan_holiday_info(warehouse)
    return gaps_df


def export_deals(warehouse: Warehouse, output_dir: str) -> None:
    """Export the deals as a single delivery, one file per task, that another warehouse can load with ``multiline``.

    Deals without a start date are excluded, since they are not valid in a delivery.
    """
    with logged(warehouse, "export_deals_to_csv") as run:
        deals_df = warehouse.read(DEALS).filter("effective_from_date IS NOT NULL")
        run.rows_processed = write_export(
            deals_df, DEALS, output_dir, get_shuffle_partitions(warehouse.spark)
        )
