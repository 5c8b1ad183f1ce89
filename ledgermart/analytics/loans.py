"""Loan portfolio analytics: borrower attributes and repayment holiday exposure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.money import WIDE_MONEY, total
from ledgermart.functions.sql import array_literal, columns
from ledgermart.marts.clients import CLIENT_VERSIONS, keep_latest
from ledgermart.operators.joins import lookup
from ledgermart.operators.temporal import (
    VersionColumns,
    interval_contains,
    get_date_span,
    build_timeline,
    assign_spell_ids,
)

_DEAL_VERSIONS = VersionColumns("deal_rk", "effective_from_date", "effective_to_date")
_CLIENT_ATTRIBUTES = ("client_id", "counterparty_type_cd", "black_list_flag")


def deal_client_as_of(deals: DataFrame, clients: DataFrame) -> DataFrame:
    """Join each deal row to the client version valid on its start date, deduplicating clients to avoid fan-out."""
    versions = keep_latest(
        clients.selectExpr(
            "row_no",
            "client_rk",
            "effective_from_date",
            "effective_to_date",
            *_CLIENT_ATTRIBUTES,
        )
    )
    attributes = ["effective_from_date AS client_from_date", *_CLIENT_ATTRIBUTES]
    client_timeline = build_timeline(
        versions,
        CLIENT_VERSIONS,
        attributes,
        get_date_span(deals, "effective_from_date"),
    )
    deal_versions = deals.selectExpr(
        "deal_rk", "effective_from_date", "client_rk", "deal_sum"
    )
    with_client = lookup(
        deal_versions,
        client_timeline,
        ["client_rk"],
        "left",
        interval_contains("effective_from_date"),
    )
    return with_client.drop("valid_from", "valid_to")


def holiday_spells(holidays: DataFrame) -> DataFrame:
    """Merge each deal's overlapping and adjacent holidays, counting the distinct ``periods`` in each merged interval.

    A holiday's end date is the first non-null of its actual finish, planned finish and last possible date.
    Holidays are pre-aggregated per deal and start date, so a window partition has at most one row per day.
    """
    end_date = "coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, loan_holiday_last_possible_date)"
    holidays_by_start = (
        holidays.selectExpr(
            "deal_rk", "loan_holiday_start_date AS from_date", f"{end_date} AS to_date"
        )
        .filter("deal_rk IS NOT NULL AND from_date <= to_date")
        .groupBy("deal_rk", "from_date")
        .agg(*columns("max(to_date) AS to_date", "count(DISTINCT to_date) AS periods"))
    )
    return (
        assign_spell_ids(holidays_by_start, "deal_rk")
        .groupBy("deal_rk", "spell")
        .agg(
            *columns(
                "min(from_date) AS from_date",
                "max(to_date) AS to_date",
                "sum(periods) AS periods",
            )
        )
        .selectExpr(
            "deal_rk",
            "from_date",
            "to_date",
            "datediff(to_date, from_date) + 1 AS n_days",
            "periods",
        )
    )


def holiday_exposure(
    deals: DataFrame, holidays: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute deal counts and amounts per product on each of ``days``, in total and on repayment holiday.

    Each deal is counted once, using its valid version with the latest start date. Ties are broken by the
    highest ``deal_sum``, then ``product_rk``.
    """
    explode_dates = f"explode({array_literal(days)}) AS on_date"
    portfolio = (
        deals.selectExpr("*", explode_dates)
        .filter(
            f"deal_rk IS NOT NULL AND {_DEAL_VERSIONS.valid_between('on_date', 'on_date')}"
        )
        .groupBy("deal_rk", "on_date")
        .agg(
            *columns(
                "max(struct(effective_from_date, deal_sum, product_rk)) AS version"
            )
        )
        .selectExpr("deal_rk", "on_date", "version.deal_sum", "version.product_rk")
    )
    deals_on_holiday = (
        holiday_spells(holidays)
        .selectExpr("*", explode_dates)
        .filter("on_date BETWEEN from_date AND to_date")
        .selectExpr("deal_rk", "on_date", "true AS on_holiday")
    )
    return (
        portfolio.join(deals_on_holiday, ["deal_rk", "on_date"], "left")
        .groupBy("on_date", "product_rk")
        .agg(
            *columns(
                "count(*) AS deals",
                f"{total('deal_sum', WIDE_MONEY)} AS deal_sum",
                "count(on_holiday) AS holiday_deals",
                f"{total('if(on_holiday, deal_sum, NULL)', WIDE_MONEY)} AS holiday_sum",
            )
        )
    )
