"""Data quality checks for the loan sources: missing periods, duplicate keys and changes a reload would make."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from ledgermart.functions.sql import columns, literal
from ledgermart.operators.dedup import find_duplicate_keys
from ledgermart.operators.frames import union_all
from ledgermart.operators.merge import merge_increments
from ledgermart.schemas import DEALS, PRODUCTS, Table

_PERIOD_KEY = ["table_name", "effective_from_date", "effective_to_date"]


def period_profile(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows per table and effective period, sorted by table and start date. Missing periods appear as gaps."""
    counts = (
        _union_periods(tables)
        .groupBy(*_PERIOD_KEY)
        .agg(*columns("count(*) AS cnt_rows"))
    )
    return counts.orderBy(*map(asc_nulls_last, _PERIOD_KEY))


def find_duplicate_versions(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's duplicate version keys, which cause join fan-out in the loan mart."""
    version_keys = union_all(
        df.selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{table.key[0]} AS key_rk",
            "effective_from_date",
        )
        for table, df in tables.items()
    )
    return find_duplicate_keys(version_keys, version_keys.columns)


def compare_periods(
    stored_tables: Mapping[Table, DataFrame], incoming_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Reconcile stored and incoming row counts per effective period. ``verdict`` classifies the stored data."""
    counts = merge_increments(
        _union_periods(stored_tables).selectExpr(
            "*", "1 AS stored_rows", "0 AS delivered_rows"
        ),
        _union_periods(incoming_tables).selectExpr(
            "*", "0 AS stored_rows", "1 AS delivered_rows"
        ),
        _PERIOD_KEY,
    )
    verdict = """CASE
        WHEN stored_rows = 0 THEN 'absent'
        WHEN delivered_rows = 0 THEN 'undelivered'
        WHEN stored_rows < delivered_rows THEN 'short'
        WHEN stored_rows > delivered_rows THEN 'surplus'
        ELSE 'equal'
    END AS verdict"""
    return counts.selectExpr("*", verdict)


def diff_deal_versions(stored_deals: DataFrame, new_deals: DataFrame) -> DataFrame:
    """Return deal versions that differ between two snapshots of the table, including in their duplicate counts."""
    row_counts = merge_increments(
        stored_deals.selectExpr(*DEALS.columns, "1 AS stored_rows", "0 AS new_rows"),
        new_deals.selectExpr(*DEALS.columns, "0 AS stored_rows", "1 AS new_rows"),
        DEALS.columns,
    )
    versions = row_counts.groupBy(*DEALS.key).agg(
        *columns(
            "bool_or(stored_rows <> new_rows) AS differs",
            "sum(stored_rows) AS stored_rows",
            "sum(new_rows) AS new_rows",
        )
    )
    change_type = "CASE WHEN stored_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return versions.filter("differs").selectExpr(
        *DEALS.key, f"{change_type} AS change_type", "stored_rows", "new_rows"
    )


def find_source_gaps(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Return missing deal versions referenced by holidays and missing product versions referenced by deals."""
    return _find_missing_versions(holidays, deals, DEALS).unionByName(
        _find_missing_versions(deals, products, PRODUCTS)
    )


def _find_missing_versions(
    child_df: DataFrame, parent_df: DataFrame, table: Table
) -> DataFrame:
    key_col, start_col = table.key
    versions = merge_increments(
        child_df.dropna(subset=[key_col, start_col]).selectExpr(
            key_col, start_col, "1 AS cnt_rows", "0 AS found"
        ),
        parent_df.dropna(subset=[key_col]).selectExpr(
            key_col, start_col, "0 AS cnt_rows", "1 AS found"
        ),
        table.key,
    )
    return (
        versions.selectExpr(
            "*", f"max(found) OVER (PARTITION BY {key_col}) > 0 AS key_known"
        )
        .filter("found = 0")
        .selectExpr(
            f"{literal(table.name)} AS missing_from",
            f"{key_col} AS key_rk",
            start_col,
            "cnt_rows",
            "key_known",
        )
    )


def _union_periods(tables: Mapping[Table, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.selectExpr("*", f"{literal(table.name)} AS table_name")
        for table, df in tables.items()
    )
    return union_all(df.selectExpr(*_PERIOD_KEY) for df in tagged_dfs)
