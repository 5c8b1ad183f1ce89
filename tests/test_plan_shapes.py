"""Check the physical plan properties required to scale on a large cluster."""

import re

import pytest

from ledgermart.marts.dimensions import with_exchange_rate
from ledgermart.models import forecast
from ledgermart.periods import Period
from ledgermart.plans import analyses, controls, estimates, ledger, loads
from ledgermart.sources.scratch import materialize
from tests.helpers import day, get_query_plan


@pytest.fixture
def physical_plan(spark, sample_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    return lambda plan: get_query_plan(plan(spark, sample_dir))


def test_daily_balances_explodes_dates_after_last_shuffle(physical_plan):
    plan = physical_plan(ledger.daily_balances)
    assert plan.index("Generate explode(sequence(0, datediff") < plan.index("Exchange")


def test_top_accounts_applies_group_limit_before_shuffle(physical_plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", physical_plan(analyses.top_accounts)
    )


def test_predicates_are_pushed_down_through_salted_join(
    spark, data_root, as_if_large, settings, monkeypatch
):
    settings("spark.sql.maxMetadataStringLength", "2000")
    settings("spark.sql.shuffle.partitions", "40")
    plans = [
        get_query_plan(
            ledger.posting_legs(spark, f"{data_root}/sf0.01").filter(
                "oper_date <= '2018-03-31'"
            )
        )
    ]
    monkeypatch.setattr(
        forecast, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    estimates.turnover_forecast(spark, f"{data_root}/sf0.01")
    assert len(plans) == 2 and "_salt" in plans[0]
    for plan in plans:
        (scan,) = [line for line in plan.splitlines() if "ft_posting_f" in line]
        assert (
            "LessThanOrEqual(oper_date,2018-03-31)" in scan and "load_date" not in scan
        )
    assert "credit_amount" not in scan


def test_ten_years_of_daily_rates_are_broadcast_without_scanning_facts(spark):
    rate_date_expr = "date_add('2009-01-01', int(id DIV 30))"
    rates_df = spark.range(30 * 3650).selectExpr(
        f"{rate_date_expr} AS data_actual_date",
        f"{rate_date_expr} AS data_actual_end_date",
        "id % 30 AS currency_rk",
        "round(rand(1) * 90, 4) AS reduced_cource",
    )
    fail_on_read_expr = "if(id < 0, id, raise_error('read')) AS currency_rk"
    facts_df = spark.range(10**9).selectExpr(
        fail_on_read_expr, f"{rate_date_expr} AS day"
    )
    plan = get_query_plan(
        with_exchange_rate(
            facts_df,
            materialize(rates_df),
            "day",
            Period(day("2009-01-01"), day("2018-12-31")),
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
