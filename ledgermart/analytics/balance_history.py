"""Account balance history analytics, computed on balance steps without exploding them into daily rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import convert_currency, mean, cast_money
from ledgermart.functions.sql import columns, literal
from ledgermart.marts.balances import get_balances_on_dates
from ledgermart.marts.dimensions import IS_ROUBLE, with_exchange_rate
from ledgermart.marts.turnover import join_valid_accounts, compute_daily_sums
from ledgermart.operators.temporal import assign_spell_ids
from ledgermart.periods import Period

_INTERVAL_BOUND_AGGS = ("min(from_date) AS from_date", "max(to_date) AS to_date")


def balance_intervals(steps: DataFrame) -> DataFrame:
    """Merge each account's consecutive steps into maximal intervals over which both balances are unchanged."""
    balance_columns = ["balance_out", "balance_out_rub"]
    spells = assign_spell_ids(steps, "account_rk", unchanged=balance_columns).groupBy(
        "account_rk", "spell", *balance_columns
    )
    return spells.agg(*columns(*_INTERVAL_BOUND_AGGS)).selectExpr(
        "account_rk", "from_date", "to_date", *balance_columns
    )


def negative_balance_spells(steps: DataFrame) -> DataFrame:
    """Return each contiguous negative-balance interval with its lowest balance and the date that was first reached."""
    spells = assign_spell_ids(steps.filter("balance_out < 0"), "account_rk").groupBy(
        "account_rk", "spell"
    )
    return spells.agg(
        *columns(*_INTERVAL_BOUND_AGGS, "min(struct(balance_out, from_date)) AS lowest")
    ).selectExpr(
        "account_rk",
        "from_date",
        "to_date",
        "datediff(to_date, from_date) + 1 AS n_days",
        "lowest.balance_out AS lowest_balance",
        "lowest.from_date AS lowest_date",
    )


def average_balances(steps: DataFrame) -> DataFrame:
    """Compute the mean, min and max daily rouble balance per account and month, over the days the account is valid."""
    month_offsets = "sequence(0, 12 * (year(to_date) - year(from_date)) + month(to_date) - month(from_date))"
    days_in_month = "datediff(least(to_date, last_day(month_start)), greatest(from_date, month_start)) + 1"
    monthly_steps = (
        steps.selectExpr("*", f"explode({month_offsets}) AS month_offset")
        .selectExpr(
            "*", "add_months(trunc(from_date, 'month'), month_offset) AS month_start"
        )
        .selectExpr("*", f"{days_in_month} AS days")
    )
    weighted_average = mean(
        "sum(balance_out_rub * days)", "sum(if(balance_out_rub IS NULL, 0, days))"
    )
    return monthly_steps.groupBy("account_rk", "month_start").agg(
        *columns(
            "int(sum(days)) AS valid_days",
            "int(count_if(active AND from_date >= month_start)) AS active_days",
            f"{weighted_average} AS avg_balance_rub",
            "min(balance_out_rub) AS min_balance_rub",
            "max(balance_out_rub) AS max_balance_rub",
        )
    )


def currency_revaluation(
    steps: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Revalue foreign-currency balances on ``days`` at each day's rate and compare with their booked rouble value.

    The revaluation is null when no rate is quoted, because defaulting to 1 would report a spurious loss.
    """
    foreign_balances = get_balances_on_dates(steps.filter(f"NOT {IS_ROUBLE}"), days)
    revalued = with_exchange_rate(
        foreign_balances, rates, "on_date", Period.covering(days)
    ).selectExpr(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "balance_out_rub",
        "quoted_rate AS rate",
        f"{convert_currency('balance_out', 'quoted_rate')} AS revalued_rub",
    )
    return revalued.selectExpr(
        "*", f"{cast_money('revalued_rub - balance_out_rub')} AS difference_rub"
    )


def dormant_accounts(
    steps: DataFrame, prior_postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the accounts open at the end of ``period`` that had no turnover during it, with their closing balances.

    ``prior_postings`` predate ``steps`` and supply the last activity date for accounts with no activity since.
    """
    last_day = literal(period.last)
    covers_last_day = f"to_date >= {last_day}"
    aggregations = columns(
        "max(if(active, from_date, NULL)) AS recent_activity",
        f"any({covers_last_day}) AS is_open",
        *(
            f"max(if({covers_last_day}, {name}, NULL)) AS {name}"
            for name in ("balance_out", "balance_out_rub")
        ),
    )
    dormant = (
        steps.filter(f"from_date <= {last_day}")
        .groupBy("account_rk")
        .agg(*aggregations)
        .filter(f"is_open AND (recent_activity >= {literal(period.first)}) IS NOT TRUE")
    )
    prior_daily_sums = join_valid_accounts(
        compute_daily_sums(prior_postings), accounts, Period(date.min, period.last)
    )
    prior_activity = prior_daily_sums.groupBy("account_rk").agg(
        *columns("max(on_date) AS earlier_activity")
    )
    last_active = "coalesce(recent_activity, earlier_activity)"
    return dormant.join(prior_activity, "account_rk", "left").selectExpr(
        "account_rk",
        f"{last_active} AS last_active_date",
        f"datediff({last_day}, {last_active}) AS idle_days",
        "balance_out",
        "balance_out_rub",
    )
