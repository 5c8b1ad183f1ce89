"""Tests that money arithmetic matches exact results from Python's decimal module."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import ArithmeticException

from ledgermart.functions import money
from tests.helpers import collect_rows

EXACT_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def round_amount(value):
    return value.quantize(Decimal("1e-8"), context=EXACT_CONTEXT)


def generate_decimal(rng, integer_digits):
    return Decimal(
        rng.randint(-(10 ** (integer_digits + 8)) + 1, 10 ** (integer_digits + 8) - 1)
    ).scaleb(-8, EXACT_CONTEXT)


def test_doubles_convert_via_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [
        0.1 + 0.2,
        5e-9,
        -5e-9,
        4.9e-9,
        1.000000005,
        -0.0,
        1e13,
        999999999999999.9,
    ]
    values += [1e15, math.nan, -math.inf, None]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 14), rng.choice((2, 2, 9, 20)))
        for _ in range(3000)
    ]
    conversion_exprs = money.from_double("x"), money.from_integer_parts(
        *money.to_integer_parts("x")
    )
    df = spark.createDataFrame(zip(values), "x double").selectExpr(
        "x", *conversion_exprs
    )
    for value, direct, via_integer_parts in collect_rows(df):
        expected = (
            round_amount(Decimal(repr(value)))
            if value is not None and abs(value) < 1e15
            else None
        )
        assert (direct, via_integer_parts) == (expected, expected), value


def test_currency_conversion_rounds_once_at_any_magnitude(spark):
    rng = random.Random(2)
    pairs = [
        (Decimal("0.00000001"), Decimal(rate))
        for rate in ("0.5", "0.49999999", "-0.5", "1")
    ]
    pairs += [
        (generate_decimal(rng, n), generate_decimal(rng, 15 - n))
        for n in range(16)
        for _ in range(40)
    ]
    df = spark.createDataFrame(pairs, f"amount {money.MONEY}, rate {money.MONEY}")
    for amount, rate, result in collect_rows(
        df.selectExpr("*", money.convert_currency("amount", "rate"))
    ):
        assert result == round_amount(EXACT_CONTEXT.multiply(amount, rate))


def test_large_products_and_means_preserve_precision(spark):
    rng = random.Random(3)
    cases = [
        (
            generate_decimal(rng, digits),
            generate_decimal(rng, 27 - digits),
            rng.randint(1, 10 ** min(18, 27 - digits)),
        )
        for digits in range(7, 28)
        for _ in range(20)
    ]
    df = spark.createDataFrame(
        cases, "amount decimal(38,8), factor decimal(28,8), n bigint"
    ).selectExpr(
        "*",
        money.multiply_money("amount", "factor"),
        money.multiply_by_count("amount", "n"),
        money.mean("factor % 1e15BD", "n % 31 + 1"),
    )
    for amount, factor, n, product, count_product, mean in collect_rows(df):
        assert product == round_amount(EXACT_CONTEXT.multiply(amount, factor))
        assert count_product == EXACT_CONTEXT.multiply(amount, n)
        assert mean == round_amount(
            EXACT_CONTEXT.divide(EXACT_CONTEXT.remainder(factor, 10**15), n % 31 + 1)
        )


def test_currency_conversion_raises_on_overflow(spark):
    large_amount = money.cast_money("1e14")
    with pytest.raises(ArithmeticException):
        spark.range(1).selectExpr(
            money.convert_currency(large_amount, money.cast_money("id + 10"))
        ).collect()
