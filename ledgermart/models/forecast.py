"""A forecast of daily debit turnover per ledger account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.functions.money import cast_money, total
from ledgermart.functions.sql import columns, literal, over, in_period
from ledgermart.periods import Period
from ledgermart.sources.scratch import materialize

# Leg count at which a ledger account's own weekly seasonality gets the same weight as the bank-wide one.
_LEGS_FOR_OWN_PATTERN = 20_000


def forecast_turnover(legs: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return the actual, mean baseline and forecast per day of ``horizon`` and ledger account active in ``history``.

    The forecast is the ledger account's level times a weekday factor. Factors blend bank-wide and per-account
    seasonality, weighting the latter more as its leg count grows. Levels and factors are medians over days,
    so they are robust to holidays and single large payments. Postings are aggregated to daily values first,
    so downstream data size is bounded by the chart of accounts and the calendar.
    """
    days = _build_daily_series(legs, history, horizon)
    factors = _compute_weekday_factors(days.filter(in_period("on_date", history)))
    bank_factors = factors.filter("ledger_account IS NULL").selectExpr(
        "weekday", "factor AS common"
    )
    account_weight = f"known_legs / (known_legs + {_LEGS_FOR_OWN_PATTERN})"
    with_seasonality = (
        days.join(factors, ["ledger_account", "weekday"], "left")
        .join(bank_factors, "weekday", "left")
        .selectExpr(
            "*",
            f"coalesce(common + {account_weight} * (factor - common), common, 1) AS season",
        )
    )
    level = f"median(if({in_period('on_date', history)}, try_divide(value, season), NULL)) {over(['ledger_account'])}"
    return (
        with_seasonality.selectExpr(
            "*", f"coalesce({level}, 0) * season AS forecast_rub"
        )
        .filter(in_period("on_date", horizon))
        .selectExpr(
            "ledger_account", "on_date", "actual_rub", "baseline_rub", "forecast_rub"
        )
    )


def _build_daily_series(legs: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Build a zero-filled daily series over both periods for each ledger account with a debit leg in ``history``."""
    full_period = Period(history.first, horizon.last)
    in_history = in_period("on_date", history)
    daily_totals = materialize(
        legs.filter(
            f"booked AND side = 'debet' AND {in_period('oper_date', full_period)}"
        )
        .groupBy(*columns("ledger_account", "oper_date AS on_date"))
        .agg(*columns(f"{total('amount_rub')} AS amount", "count(*) AS legs"))
    )
    ledger_stats = (
        daily_totals.filter(in_history)
        .groupBy("ledger_account")
        .agg(
            *columns(
                "sum(legs) AS known_legs",
                f"double(sum(amount)) / {history.length} AS baseline_rub",
            )
        )
    )
    date_spine = ledger_stats.selectExpr(
        "*",
        f"explode(sequence({literal(full_period.first)}, {literal(full_period.last)})) AS on_date",
    )
    return date_spine.join(
        daily_totals, ["ledger_account", "on_date"], "left"
    ).selectExpr(
        *date_spine.columns,
        "weekday(on_date) AS weekday",
        f"{cast_money('coalesce(amount, 0)')} AS actual_rub",
        "double(coalesce(amount, 0)) AS value",
    )


def _compute_weekday_factors(days: DataFrame) -> DataFrame:
    """Divide each weekday's median by the mean of those medians, per ledger account and bank-wide (null account)."""
    date_cols = ["on_date", "weekday"]
    grouped = days.groupingSets(
        [[*date_cols, "ledger_account"], date_cols], *date_cols, "ledger_account"
    )
    daily_totals = grouped.agg(*columns("sum(value) AS value"))
    medians = daily_totals.groupBy("ledger_account", "weekday").agg(
        *columns("greatest(median(value), 0) AS typical")
    )
    factor = f"try_divide(typical, avg(typical) {over(['ledger_account'])}) AS factor"
    return medians.selectExpr("ledger_account", "weekday", factor)
