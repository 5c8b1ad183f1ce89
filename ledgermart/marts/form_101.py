"""Form 101, the monthly trial balance by ledger account.

All figures are in roubles. The ``_rub`` suffix covers rouble accounts, ``_val`` foreign currency accounts
and ``_total`` both. The ``r_``-prefixed columns are part of the report layout and are always null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.money import MONEY, cast_money, total
from ledgermart.functions.sql import columns, comma_join, literal, is_in, in_period
from ledgermart.marts.dimensions import (
    ACCOUNT_VERSIONS,
    CHART_VERSIONS,
    IS_ROUBLE,
    LEDGER_ACCOUNT,
)
from ledgermart.operators.frames import union_all
from ledgermart.operators.temporal import get_latest_per_period
from ledgermart.periods import Period
from ledgermart.schemas import FORM_101, FORM_101_FIGURES

# Maps each column suffix to the predicate that selects its accounts.
CURRENCY_CLASSES = {"rub": "is_rouble", "val": "NOT is_rouble", "total": "true"}


def account_figures(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Compute the report figures per account and month, treating missing values as 0.

    Each account is counted once per month, using its latest version valid in that month. Both marts are
    aggregated to one row per account and month before the join to avoid fan-out.
    """
    openings = balances.filter(is_in("on_date", [month.eve for month in months]))
    closings = balances.filter(is_in("on_date", [month.last for month in months]))
    movements = turnover.filter(
        " OR ".join(in_period("on_date", month) for month in months)
    )
    month_start = "trunc(on_date, 'month') AS from_date"
    contributions = [
        openings.selectExpr(
            "account_rk",
            "date_add(on_date, 1) AS from_date",
            "balance_out_rub AS balance_in",
        ),
        movements.selectExpr(
            "account_rk",
            month_start,
            "debet_amount_rub AS turn_deb",
            "credit_amount_rub AS turn_cre",
        ),
        closings.selectExpr(
            "account_rk", month_start, "balance_out_rub AS balance_out"
        ),
    ]
    return _aggregate_by_account(
        classify_accounts(accounts, months), union_all(contributions)
    )


def compute_figures_from_intervals(
    classified_accounts: DataFrame, intervals: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Compute ``account_figures`` from balance intervals instead of the stored marts.

    ``classified_accounts`` is the output of ``classify_accounts``. ``intervals`` must include the opening intervals.
    """
    month_bounds = comma_join(
        f"struct({literal(m.eve)} AS eve, {literal(m.last)} AS last_day)"
        for m in sorted(set(months))
    )
    contributions = (
        intervals.selectExpr("*", f"inline(array({month_bounds}))")
        .filter("from_date <= last_day AND to_date >= eve")
        .selectExpr(
            "account_rk",
            "date_add(eve, 1) AS from_date",
            "if(from_date <= eve, balance_out_rub, NULL) AS balance_in",
            "if(from_date > eve, debet_amount_rub, NULL) AS turn_deb",
            "if(from_date > eve, credit_amount_rub, NULL) AS turn_cre",
            "if(to_date >= last_day, balance_out_rub, NULL) AS balance_out",
        )
    )
    return _aggregate_by_account(classified_accounts, contributions)


def ledger_figures(
    figures: DataFrame, chart: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Sum ``account_figures`` by ledger account and characteristic, adding the chapter and section from ``chart``."""
    measures = [
        f"{total(f'if({predicate}, {figure}, NULL)')} AS {figure}_{suffix}"
        for figure in FORM_101_FIGURES
        for suffix, predicate in CURRENCY_CLASSES.items()
    ]
    report_lines = figures.groupBy(*FORM_101.key).agg(*columns(*measures))
    chart_sections = get_latest_per_period(
        chart, CHART_VERSIONS, sorted(set(months))
    ).selectExpr(
        "from_date",
        "string(ledger_account) AS ledger_account",
        "chapter",
        "section_number",
    )
    return report_lines.join(chart_sections, ["from_date", "ledger_account"], "left")


def to_report_layout(report_lines: DataFrame, amount_type: str = MONEY) -> DataFrame:
    return report_lines.selectExpr(
        *(
            f"CAST(NULL AS {amount_type}) AS {name}" if name.startswith("r_") else name
            for name in FORM_101.columns
        )
    )


def form_101(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    months: Sequence[Period],
) -> DataFrame:
    """Build the reports for ``months`` from the balance and turnover marts, reading only the required dates."""
    return to_report_layout(
        ledger_figures(
            account_figures(accounts, balances, turnover, months), chart, months
        )
    )


def classify_accounts(accounts: DataFrame, months: Sequence[Period]) -> DataFrame:
    """Assign each account to a report line and currency class for each month."""
    if any(month != Period.month_of(month.first) for month in months):
        raise ValueError("Form 101 covers whole calendar months")
    return get_latest_per_period(
        accounts, ACCOUNT_VERSIONS, sorted(set(months))
    ).selectExpr(
        "from_date",
        "to_date",
        "account_rk",
        f"{LEDGER_ACCOUNT} AS ledger_account",
        "char_type AS characteristic",
        f"{IS_ROUBLE} AS is_rouble",
    )


def _aggregate_by_account(
    classified_accounts: DataFrame, contributions: DataFrame
) -> DataFrame:
    key_cols = ["account_rk", "from_date"]
    sums = contributions.groupBy(*key_cols).agg(
        *columns(*(f"sum({name}) AS {name}" for name in FORM_101_FIGURES))
    )
    return classified_accounts.join(sums, key_cols, "left").selectExpr(
        *classified_accounts.columns,
        *(
            f"{cast_money(f'coalesce({name}, 0)')} AS {name}"
            for name in FORM_101_FIGURES
        ),
    )
