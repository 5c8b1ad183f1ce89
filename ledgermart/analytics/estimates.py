"""Approximate statistics from mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgermart.functions.money import cast_money
from ledgermart.functions.sql import array_literal, columns, comma_join, literal
from ledgermart.marts.legs import split_legs
from ledgermart.marts.turnover import join_valid_accounts, compute_daily_sums
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import lookup
from ledgermart.operators.temporal import get_date_span
from ledgermart.sources.scratch import materialize_measured

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_QUANTILES = {"p50_rub": 0.5, "p90_rub": 0.9, "p99_rub": 0.99}
_PERCENTILE_ACCURACY = 10_000
# Below this magnitude, an amount with eight decimal places round-trips through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 2**25
_SKETCH_MERGE_GROUPS = 256


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        def build_stats_expr(name: str) -> str:
            sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_HLL_PRECISION})"
            return f"""struct({literal(name)} AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
                hll_sketch_estimate({sketch}) AS n_distinct)"""

        summary = df.selectExpr(
            f"array({comma_join(map(build_stats_expr, df.columns))}) AS profiles"
        )
        return summary.selectExpr(
            f"{literal(table_name)} AS table_name", "inline(profiles)"
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def active_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute exact leg counts and approximate distinct accounts per ledger account by day, month and quarter.

    Only the daily sketches are built from rows; they are merged for the monthly and quarterly estimates.
    """
    sketch = f"hll_sketch_agg(account_rk, {_HLL_PRECISION}) AS sketch"
    daily_sketches = (
        join_valid_accounts(
            compute_daily_sums(postings),
            accounts,
            get_date_span(postings, "oper_date"),
            "ledger_account",
        )
        .groupBy("on_date", "ledger_account")
        .agg(*columns("sum(debet_legs + credit_legs) AS legs", sketch))
    )
    grains = """stack(3, 'day', on_date, 'month', trunc(on_date, 'month'), 'quarter', trunc(on_date, 'quarter'))
        AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr(grains, "*")
        .groupBy("grain", "period_start", "ledger_account")
        .agg(
            *columns(
                "sum(legs) AS legs",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS active_accounts",
            )
        )
    )


def amount_quantiles(legs: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of booked rouble amounts per ledger account and side.

    The sketch uses doubles. When an estimate exceeds double precision, a second pass looks up the
    original decimal value, so every quantile is an actual posted amount.
    """
    group_keys = ["ledger_account", "side"]
    amounts = legs.filter("booked AND amount_rub IS NOT NULL").selectExpr(
        *group_keys, "amount_rub"
    )
    approx_stats = amounts.groupBy(*group_keys).agg(
        *columns(
            "count(*) AS legs",
            "min(amount_rub) AS min_rub",
            "max(amount_rub) AS max_rub",
            f"percentile_approx(double(amount_rub), {array_literal(_QUANTILES.values())}, {_PERCENTILE_ACCURACY}) AS estimates",
        )
    )
    is_inexact = f"exists(estimates, estimate -> abs(estimate) >= {_EXACT_DOUBLE_LIMIT} AND estimate < double(max_rub))"
    summary, metrics = materialize_measured(
        approx_stats, f"count_if({is_inexact}) AS inexact"
    )
    quantiles = {
        name: f"if(estimates[{index}] < double(max_rub), {cast_money(f'estimates[{index}]')}, max_rub)"
        for index, name in enumerate(_QUANTILES)
    }
    if metrics["inexact"]:
        candidates = lookup(
            amounts,
            summary.filter(is_inexact).selectExpr(*group_keys, "estimates"),
            group_keys,
            "inner",
        )
        exact_amount_aggs = [
            f"min(if(double(amount_rub) = estimates[{index}], amount_rub, NULL)) AS {name}"
            for index, name in enumerate(_QUANTILES)
        ]
        summary = summary.join(
            candidates.groupBy(*group_keys).agg(*columns(*exact_amount_aggs)),
            group_keys,
            "left",
        )
        quantiles = {
            name: f"coalesce({name}, {estimate})"
            for name, estimate in quantiles.items()
        }
    quantile_columns = [f"{quantile} AS {name}" for name, quantile in quantiles.items()]
    return summary.selectExpr(
        *group_keys, "legs", "min_rub", *quantile_columns, "max_rub"
    )


def busiest_accounts(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every account with at least ``min_share`` of all legs, and none below half that share.

    Each task builds a frequent-items sketch. The sketches are merged into a fixed number of groups, each truncated
    to its top accounts, which avoids shuffling a row per account. Sketching and truncation each add an error of at
    most a tenth of ``min_share``.
    """
    top_k_agg = f"approx_top_k(account_rk, {round(10 / min_share)}, {round(40 / min_share)}) AS leaders"
    counts = (
        split_legs(postings)
        .selectExpr(
            "account_rk", f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merger"
        )
        .groupBy("merger")
        .agg(*columns(top_k_agg))
        .selectExpr("inline(leaders)")
        .groupBy(*columns("item AS account_rk"))
        .agg(*columns("sum(count) AS legs"))
    )
    total_legs = postings.selectExpr("2 * count(*)").scalar()
    return counts.withColumn("total_legs", total_legs).filter(
        f"legs >= {0.75 * min_share} * total_legs"
    )
