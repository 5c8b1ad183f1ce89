"""Data quality checks for the versioned dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.sql import preceding_window, comma_join, literal, is_in
from ledgermart.marts.dimensions import ASSET, LEDGER_ACCOUNT, LIABILITY
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import lookup
from ledgermart.operators.temporal import VersionColumns

_ACCOUNT_CHECKS = {
    "bad_number": r"account_number NOT RLIKE r'^\d{20}\z'",
    "bad_char_type": f"NOT {is_in('char_type', (ASSET, LIABILITY))}",
    "unknown_ledger": "ledger_known IS NULL",
    "side_mismatch": "ledger_known AND side_known IS NULL",
    "unknown_currency": "currency_known IS NULL",
    "code_mismatch": "currency_known AND code_known IS NULL",
}


def audit_version_intervals(
    dimensions: Mapping[str, tuple[DataFrame, VersionColumns]],
) -> DataFrame:
    """Return versions whose validity interval is inverted, overlaps earlier versions or leaves a gap after them."""
    versions = union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{version_cols.key} AS key_rk",
            f"{version_cols.start} AS start_date",
            f"coalesce({version_cols.end}, {literal(date.max)}) AS end_date",
        )
        for name, (df, version_cols) in dimensions.items()
    )
    covered_to = f"max(if(end_date >= start_date, end_date, NULL)) {preceding_window(['table_name', 'key_rk'], 'start_date')}"
    problem = """CASE
        WHEN end_date < start_date THEN 'inverted'
        WHEN start_date <= covered_to THEN 'overlap'
        WHEN datediff(start_date, covered_to) > 1 THEN 'gap'
    END AS problem"""
    return (
        versions.selectExpr("*", f"{covered_to} AS covered_to")
        .selectExpr("*", problem)
        .filter("problem IS NOT NULL")
    )


def validate_accounts(
    accounts: DataFrame, currencies: DataFrame, chart_of_accounts: DataFrame
) -> DataFrame:
    """Return one row per account version and failed format, chart of accounts or currency check."""
    ledger_accounts = chart_of_accounts.selectExpr(
        "string(ledger_account) AS ledger_account", "characteristic AS char_type"
    )
    flagged_accounts = accounts.selectExpr("*", f"{LEDGER_ACCOUNT} AS ledger_account")
    for flag_col, lookup_df, join_keys in (
        ("ledger_known", ledger_accounts, ["ledger_account"]),
        ("side_known", ledger_accounts, ["ledger_account", "char_type"]),
        ("currency_known", currencies, ["currency_rk"]),
        ("code_known", currencies, ["currency_rk", "currency_code"]),
    ):
        flagged_accounts = lookup(
            flagged_accounts,
            lookup_df.selectExpr(*join_keys, f"true AS {flag_col}").distinct(),
            join_keys,
        )
    problems = comma_join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _ACCOUNT_CHECKS.items()
    )
    check_results = flagged_accounts.selectExpr(
        "account_rk", "data_actual_date", f"explode(array({problems})) AS problem"
    )
    return check_results.filter("problem IS NOT NULL")
