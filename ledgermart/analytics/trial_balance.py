"""Rollups, drill-downs and ledger account correspondence for Form 101."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.money import cast_money, total
from ledgermart.functions.sql import columns, literal, over, cumulative_window
from ledgermart.periods import Period
from ledgermart.schemas import FORM_101_FIGURES


def ledger_rollup(lines: DataFrame) -> DataFrame:
    """Roll up one month's ``ledger_figures`` per characteristic, from first-order account to bank-wide total."""
    hierarchy = ["characteristic", "chapter", "section_number", "ledger1_account"]
    amount_columns = [f"{figure}_total" for figure in FORM_101_FIGURES]
    level = "element_at(array('first_order', 'section', 'chapter', 'all'), bit_count(grouping_id()) + 1) AS level"
    return (
        lines.selectExpr("*", "substring(ledger_account, 1, 3) AS ledger1_account")
        .groupingSets(
            [hierarchy[:depth] for depth in range(len(hierarchy), 0, -1)], *hierarchy
        )
        .agg(*columns(level, *(f"{total(name)} AS {name}" for name in amount_columns)))
        .selectExpr("level", *hierarchy, *amount_columns)
    )


def daily_trial_balance(steps: DataFrame, period: Period) -> DataFrame:
    """Compute the daily account count, rouble turnover and closing balance per ledger account and characteristic.

    Each step emits a delta on its first day and a reversing delta the day after its last. A running sum of
    those deltas per group avoids building a row for every account and day.
    """
    group_keys = ["ledger_account", "characteristic"]
    deltas_expr = """stack(2,
        from_date, 1, balance_out_rub, debet_amount_rub, credit_amount_rub,
        date_add(to_date, 1), -1, -balance_out_rub, NULL, NULL) AS (day, accounts, balance_out, turn_deb, turn_cre)"""
    daily_deltas = (
        steps.selectExpr("ledger_account", "char_type AS characteristic", deltas_expr)
        .groupBy(*group_keys, "day")
        .agg(
            *columns(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("accounts", "balance_out", "turn_deb", "turn_cre")
                )
            )
        )
    )
    running_totals = daily_deltas.selectExpr(
        *group_keys,
        "day",
        f"least(date_sub(lead(day) {over(group_keys, 'day')}, 1), {literal(period.last)}) AS until",
        "turn_deb",
        "turn_cre",
        *(
            f"sum({name}) {cumulative_window(group_keys, 'day')} AS {name}"
            for name in ("accounts", "balance_out")
        ),
    )
    daily_totals = running_totals.filter("accounts > 0").selectExpr(
        "explode(sequence(day, until)) AS on_date", "*"
    )
    return daily_totals.selectExpr(
        "on_date",
        *group_keys,
        "accounts",
        *(
            f"{cast_money(f'coalesce(if(on_date = day, {name}, NULL), 0)')} AS {name}"
            for name in ("turn_deb", "turn_cre")
        ),
        f"{cast_money('coalesce(balance_out, 0)')} AS balance_out",
    )


def ledger_correspondence(valued_postings: DataFrame) -> DataFrame:
    """Aggregate postings by month and debit/credit ledger account pair. Unbooked legs have a null ledger account."""
    return valued_postings.groupBy(
        *columns(
            "trunc(oper_date, 'month') AS month_start",
            "debet_ledger_account AS debet_ledger",
            "credit_ledger_account AS credit_ledger",
        )
    ).agg(
        *columns(
            "count(*) AS postings",
            f"{total('debet_amount_rub')} AS debet_rub",
            f"{total('credit_amount_rub')} AS credit_rub",
        )
    )


def top_accounts(legs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by rouble turnover per ledger account and month, with that group's total turnover.

    Filtering on ``row_number`` lets Spark limit each group to ``top_n`` rows per task before the shuffle.
    Totals are aggregated separately so that a skewed ledger account is never processed by a single task.
    """
    group_keys = ["month_start", "ledger_account"]
    account_turnover = (
        legs.filter("booked AND ledger_account IS NOT NULL")
        .selectExpr(
            "trunc(oper_date, 'month') AS month_start",
            "ledger_account",
            "account_rk",
            "amount_rub",
        )
        .groupBy(*group_keys, "account_rk")
        .agg(*columns(f"{total('amount_rub')} AS turnover_rub"))
    )
    rank_expr = (
        f"row_number() {over(group_keys, 'turnover_rub DESC, account_rk')} AS place"
    )
    top_ranked = account_turnover.selectExpr(
        *group_keys, rank_expr, "account_rk", "turnover_rub"
    ).filter(f"place <= {top_n}")
    totals = account_turnover.groupBy(*group_keys).agg(
        *columns(f"{total('turnover_rub')} AS ledger_turnover_rub")
    )
    return top_ranked.join(totals, group_keys)
