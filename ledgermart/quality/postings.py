"""Data quality checks for the postings table, which has no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermart.functions.money import from_double, cast_money, total
from ledgermart.functions.sql import columns, cumulative_window
from ledgermart.marts.dimensions import (
    IS_ROUBLE,
    RATE_VERSIONS,
    build_account_timeline,
    with_exchange_rate,
)
from ledgermart.marts.turnover import join_valid_accounts, compute_daily_sums
from ledgermart.operators.joins import join_where, lookup
from ledgermart.operators.merge import merge_increments
from ledgermart.operators.temporal import (
    interval_contains,
    get_date_span,
    join_dense_timeline,
    build_timeline,
)
from ledgermart.sources.scratch import materialize

_ACCOUNTS = ["credit_account_rk", "debet_account_rk"]
_AMOUNTS = ["credit_amount", "debet_amount"]
_TRANSFER_KEY = [*_ACCOUNTS, *_AMOUNTS]
_IS_REVERSAL = "credit_amount < 0 AND debet_amount < 0"


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return duplicate postings with their occurrence count and first and last load dates."""
    return (
        _with_decimal_amounts(postings)
        .groupBy("oper_date", *_TRANSFER_KEY)
        .agg(
            *columns(
                "count(*) AS copies",
                "min(load_date) AS first_load_date",
                "max(load_date) AS last_load_date",
            )
        )
        .filter("copies > 1")
    )


def find_dropped_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize, by account and reason, the legs the turnover mart drops for having no account version on their date."""
    account_timeline = build_account_timeline(
        accounts, get_date_span(postings, "oper_date")
    )
    joined_sums = join_where(
        compute_daily_sums(postings),
        account_timeline,
        ["account_rk"],
        "left",
        interval_contains("on_date"),
    )
    unmatched_sums = joined_sums.filter("valid_from IS NULL")
    version_starts = accounts.groupBy("account_rk").agg(
        *columns(
            "min(data_actual_date) AS first_start",
            "max(data_actual_date) AS last_start",
        )
    )
    reason = """CASE
        WHEN first_start IS NULL THEN 'unknown'
        WHEN first_start > on_date THEN 'not_yet_open'
        WHEN last_start <= on_date THEN 'closed'
        ELSE 'between_versions'
    END AS reason"""
    return (
        unmatched_sums.join(version_starts, "account_rk", "left")
        .groupBy(*columns("account_rk", reason))
        .agg(
            *columns(
                "sum(debet_legs + credit_legs) AS legs",
                "min(on_date) AS first_date",
                "max(on_date) AS last_date",
                f"{total('debet_amount')} AS debet_amount",
                f"{total('credit_amount')} AS credit_amount",
            )
        )
    )


def find_missing_rates(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return daily turnover per foreign currency where the exchange rate defaulted to 1, with the last known rate."""
    period = get_date_span(postings, "oper_date")
    fx_turnover = join_valid_accounts(
        compute_daily_sums(postings), accounts, period, "currency_rk", "currency_code"
    ).filter(f"NOT {IS_ROUBLE}")
    daily_totals = fx_turnover.groupBy(
        *columns("currency_rk", "on_date AS oper_date")
    ).agg(
        *columns(
            "sum(debet_legs + credit_legs) AS legs",
            "count(*) AS accounts",
            f"{total('coalesce(debet_amount, 0) + coalesce(credit_amount, 0)')} AS amount",
        )
    )
    totals_without_rate = with_exchange_rate(
        daily_totals, rates, "oper_date", period
    ).filter("quoted_rate IS NULL")
    open_ended_rates = rates.selectExpr(
        "currency_rk",
        "data_actual_date",
        "date(NULL) AS data_actual_end_date",
        f"{from_double('reduced_cource')} AS quote",
    ).filter("quote IS NOT NULL")
    last_known_rates = build_timeline(
        open_ended_rates, RATE_VERSIONS, ["quote AS last_known_rate"], period
    )
    return join_dense_timeline(
        totals_without_rate, last_known_rates, "currency_rk", "oper_date", period
    ).selectExpr(
        "currency_rk",
        "oper_date",
        "if(has_rate_row, 'null_rate', 'no_rate_row') AS reason",
        "legs",
        "accounts",
        "amount",
        "last_known_rate",
    )


def check_double_entry(valued_postings: DataFrame) -> DataFrame:
    """Reconcile daily debits and credits in roubles, and count the postings that can cause an imbalance."""
    daily_totals = valued_postings.groupBy("oper_date").agg(
        *columns(
            "count(*) AS postings",
            f"{total('debet_amount_rub')} AS debet_rub",
            f"{total('credit_amount_rub')} AS credit_rub",
            "count_if(debet_amount IS NULL OR credit_amount IS NULL) AS incomplete",
            "count_if(NOT (debet_booked AND credit_booked)) AS unbooked",
            "count_if(debet_currency_rk = credit_currency_rk AND debet_amount <> credit_amount) AS mismatched",
        )
    )
    difference = f"{cast_money('debet_rub - credit_rub')} AS difference_rub"
    return daily_totals.selectExpr(
        "oper_date",
        "postings",
        "debet_rub",
        "credit_rub",
        difference,
        "incomplete",
        "unbooked",
        "mismatched",
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match each reversal (a posting with both amounts negative) to candidate originals on or before its date.

    Only transfers that have a reversal are considered. Their originals are counted per day and summed
    cumulatively, which avoids a many-to-many join however often a transfer repeats.
    """
    reversals = _with_decimal_amounts(
        postings.filter(_IS_REVERSAL).selectExpr("oper_date", *_TRANSFER_KEY)
    )
    reversals = materialize(reversals.filter(_IS_REVERSAL))
    distinct_reversals = reversals.distinct().selectExpr(
        "*", "0 AS originals", "1 AS reversed"
    )
    negated_postings = postings.filter(
        "credit_amount > 0 AND debet_amount > 0"
    ).selectExpr("oper_date", *_ACCOUNTS, *(f"-{name} AS {name}" for name in _AMOUNTS))
    originals = lookup(
        _with_decimal_amounts(negated_postings),
        reversals.selectExpr(*_TRANSFER_KEY).distinct(),
        _TRANSFER_KEY,
        "inner",
    )
    daily_counts = merge_increments(
        distinct_reversals,
        originals.selectExpr("*", "1 AS originals", "0 AS reversed"),
        reversals.columns,
    )
    running_window = cumulative_window(_TRANSFER_KEY, "oper_date")
    matches = daily_counts.selectExpr(
        "*",
        f"sum(originals) {running_window} AS candidates",
        f"max(if(originals > 0, oper_date, NULL)) {running_window} AS original_date",
    ).filter("reversed > 0")
    enriched_reversals = lookup(
        reversals,
        materialize(matches.drop("originals", "reversed")),
        reversals.columns,
        "inner",
    )
    return enriched_reversals.selectExpr(
        "*", "datediff(oper_date, original_date) AS lag_days"
    )


def _with_decimal_amounts(postings: DataFrame) -> DataFrame:
    return postings.withColumns({name: expr(from_double(name)) for name in _AMOUNTS})
