"""Bug-compatible versions of the legacy system's marts, used to reconcile a migration with filed reports.

The legacy system ran one-to-many joins before aggregating, so each amount was counted once per matching
row. This module reproduces that join fan-out by multiplying sums by row counts, without materializing
the joined rows. The inflated amounts require ``DECIMAL(38,8)``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import (
    ADDABLE_MONEY,
    WIDE_MONEY,
    from_double,
    cast_money,
    multiply_money,
    multiply_by_count,
)
from ledgermart.functions.sql import (
    columns,
    literal,
    over,
    cumulative_window,
    in_period,
)
from ledgermart.marts import balances
from ledgermart.marts.dimensions import (
    IS_ROUBLE,
    LEDGER_ACCOUNT,
    dual_currency_columns,
    with_exchange_rate,
)
from ledgermart.marts.form_101 import CURRENCY_CLASSES, to_report_layout
from ledgermart.marts.legs import SIDES
from ledgermart.marts.turnover import join_valid_accounts, compute_daily_sums
from ledgermart.operators.frames import add_optimization_barrier, union_all
from ledgermart.operators.joins import join_where
from ledgermart.operators.temporal import get_date_span, join_dense_timeline
from ledgermart.periods import Period
from ledgermart.schemas import FORM_101_FIGURES, FORM_101_MEASURES, TURNOVER_AMOUNTS


def compute_account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Compute turnover, counting each side once per leg on the opposite side and once per matching rate.

    Rate intervals exclude both endpoints. Days without a positive debit or credit total are dropped.
    """
    if period:
        postings = postings.filter(in_period("oper_date", period))
    period = period or get_date_span(postings, "oper_date")
    daily_sums = join_valid_accounts(
        compute_daily_sums(postings).filter("credit_amount > 0 OR debet_amount > 0"),
        accounts,
        period,
        "currency_rk",
    )
    inflated = join_dense_timeline(
        daily_sums,
        _sum_overlapping_rates(rates, period),
        "currency_rk",
        "on_date",
        period,
    ).selectExpr(
        "on_date",
        "account_rk",
        f"{multiply_by_count('credit_amount', 'greatest(debet_legs, 1)')} AS credit",
        f"{multiply_by_count('debet_amount', 'greatest(credit_legs, 1)')} AS debet",
        "coalesce(matches, 1) AS matches",
        "coalesce(rate_sum, 1) AS rate_sum",
    )
    for side in SIDES:
        inflated = add_optimization_barrier(inflated).selectExpr(
            "*",
            f"{cast_money(multiply_by_count(side, 'matches'), WIDE_MONEY)} AS {side}_amount",
            f"{cast_money(multiply_money(side, 'rate_sum'), WIDE_MONEY)} AS {side}_amount_rub",
        )
    return inflated.selectExpr("on_date", "account_rk", *TURNOVER_AMOUNTS)


def opening_balance(
    reported: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return each reported balance once per account version, regardless of validity. Open-ended rates are ignored."""
    currencies = accounts.selectExpr("account_rk", "currency_rk")
    per_version = balances.reported_on(reported, day).join(
        currencies, "account_rk", "left"
    )
    with_rates = with_exchange_rate(
        per_version,
        rates.filter("data_actual_end_date IS NOT NULL"),
        "on_date",
        Period.of_day(day),
    )
    return with_rates.selectExpr(
        "on_date", "account_rk", *dual_currency_columns("balance_out")
    )


def balance_steps(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute balance intervals, carrying duplicate opening rows forward until the account's first validity gap."""
    first_day = literal(period.first)

    def build_balance_expr(suffix: str) -> str:
        brought_forward = (
            f"if(carried_since = {first_day}, coalesce(opening{suffix}, 0), 0)"
        )
        return f"{cast_money(f'{brought_forward} + balance_out{suffix}', WIDE_MONEY)} AS balance_out{suffix}"

    cast_turnover = turnover.selectExpr(
        "on_date",
        "account_rk",
        *(f"{cast_money(name, ADDABLE_MONEY)} AS {name}" for name in TURNOVER_AMOUNTS),
    )
    running_totals = balances.compute_balance_intervals(
        accounts, None, cast_turnover, period, ADDABLE_MONEY
    )
    openings = opening.selectExpr(
        "account_rk", "balance_out AS opening", "balance_out_rub AS opening_rub"
    )
    joined = join_where(
        running_totals, openings, ["account_rk"], "left", f"valid_since = {first_day}"
    )
    return joined.selectExpr(
        "account_rk",
        "from_date",
        "to_date",
        build_balance_expr(""),
        build_balance_expr("_rub"),
    )


def form_101(
    accounts: DataFrame,
    chart: DataFrame,
    opening: DataFrame,
    closing: DataFrame,
    turnover: DataFrame,
    month: Period,
) -> DataFrame:
    """Build the report by summing over every combination of account version, chart version, balance and turnover row.

    Validity dates are ignored, accounts missing from the chart are dropped, and an all-null sum stays null.
    """
    per_version = accounts.join(
        _compute_fanout_figures(opening, closing, turnover, month), "account_rk", "left"
    ).selectExpr(
        f"{LEDGER_ACCOUNT} AS ledger_account",
        "char_type AS characteristic",
        f"{IS_ROUBLE} AS is_rouble",
        "if(has_balances, balance_in, 0) AS balance_in",
        "turn_deb",
        "turn_cre",
        "if(has_balances, balance_out, 0) AS balance_out",
    )
    measures = [
        f"sum(if({predicate}, {figure}, 0)) AS {figure}_{suffix}"
        for figure in FORM_101_FIGURES
        for suffix, predicate in CURRENCY_CLASSES.items()
    ]
    report_lines = per_version.groupBy("ledger_account", "characteristic").agg(
        *columns(*measures)
    )
    chapter_counts = chart.groupBy(
        *columns("string(ledger_account) AS ledger_account", "chapter")
    ).count()
    report = report_lines.join(chapter_counts, "ledger_account").selectExpr(
        f"{literal(month.first)} AS from_date",
        f"{literal(month.last)} AS to_date",
        "chapter",
        "ledger_account",
        "characteristic",
        *(
            f"{cast_money(multiply_by_count(name, 'count'), WIDE_MONEY)} AS {name}"
            for name in FORM_101_MEASURES
        ),
    )
    return to_report_layout(report, WIDE_MONEY)


def _compute_fanout_figures(
    opening: DataFrame, closing: DataFrame, turnover: DataFrame, month: Period
) -> DataFrame:
    """Aggregate by account, counting balances once per turnover row and turnover once per balance row."""
    contributions = [
        opening.selectExpr(
            "account_rk",
            "balance_out_rub AS balance_in",
            "0 AS balance_out",
            "true AS is_balance",
        ),
        closing.selectExpr(
            "account_rk",
            "0 AS balance_in",
            "balance_out_rub AS balance_out",
            "true AS is_balance",
        ),
        turnover.filter(in_period("on_date", month)).selectExpr(
            "account_rk",
            "debet_amount_rub AS turn_deb",
            "credit_amount_rub AS turn_cre",
            "false AS is_balance",
        ),
    ]

    def build_fanout_expr(figure: str) -> str:
        match_count = (
            "count_if(NOT is_balance)"
            if figure.startswith("balance")
            else "count_if(is_balance)"
        )
        return f"{multiply_by_count(f'sum({figure})', f'greatest({match_count}, 1)')} AS {figure}"

    aggregates = columns(
        "bool_or(is_balance) AS has_balances", *map(build_fanout_expr, FORM_101_FIGURES)
    )
    return union_all(contributions).groupBy("account_rk").agg(*aggregates)


def _sum_overlapping_rates(rates: DataFrame, period: Period) -> DataFrame:
    """Build a timeline of the count (``matches``) and sum of the rates matching each day, treating null rates as 1."""
    rate_intervals = rates.filter("data_actual_end_date IS NOT NULL").selectExpr(
        "currency_rk",
        f"greatest(date_add(data_actual_date, 1), {literal(period.first)}) AS first_day",
        f"least(date_sub(data_actual_end_date, 1), {literal(period.last)}) AS last_day",
        f"coalesce({from_double('reduced_cource')}, 1) AS rate",
    )
    boundaries = rate_intervals.filter("first_day <= last_day").selectExpr(
        "currency_rk",
        "stack(2, first_day, 1, rate, date_add(last_day, 1), -1, -rate) AS (valid_from, matches, rate)",
    )
    deltas = boundaries.groupBy("currency_rk", "valid_from").agg(
        *columns("sum(matches) AS matches", "sum(rate) AS rate")
    )
    running_window = cumulative_window(["currency_rk"], "valid_from")
    return deltas.selectExpr(
        "currency_rk",
        "valid_from",
        f"date_sub(lead(valid_from) {over(['currency_rk'], 'valid_from')}, 1) AS valid_to",
        f"sum(matches) {running_window} AS matches",
        f"sum(rate) {running_window} AS rate_sum",
    ).filter("matches > 0")
