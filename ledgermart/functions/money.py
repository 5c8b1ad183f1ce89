"""Exact money arithmetic at scale 8, with HALF_UP rounding (ties away from zero).

Spark silently reduces the scale when a result's precision would exceed 38: multiplying two
``DECIMAL(23,8)`` values yields scale 7. The types below are chosen to avoid this precision loss.
"""

from __future__ import annotations

MONEY = "DECIMAL(23,8)"
WIDE_MONEY = "DECIMAL(38,8)"
# The widest type that allows adding three values without reducing the scale.
ADDABLE_MONEY = "DECIMAL(36,8)"

# Multiplying ``MONEY`` by this type yields DECIMAL(38,8), so the exact product is rounded only once.
_NARROW_FACTOR = "DECIMAL(22,8)"


def from_double(value: str) -> str:
    """Cast a double to ``MONEY``, returning null for NaN, infinities and magnitudes of 1e15 or more."""
    return f"try_cast({value} AS {MONEY})"


def to_integer_parts(value: str) -> tuple[str, str]:
    """Split ``from_double(value)`` into integer cents and remainder, which sum much faster than a wide decimal."""
    cents = f"rint({value} * 100)"
    decimal_value = from_double(value)
    # A decimal of at most 15 digits that round-trips to this double is its shortest representation.
    use_fast_path = f"abs({value}) < 1e13 AND {cents} / 100 = {value}"
    return (
        f"if({use_fast_path}, bigint({cents}), bigint({decimal_value} * 100))",
        f"if({use_fast_path}, 0L, bigint({decimal_value} % 0.01 * 100000000))",
    )


def from_integer_parts(cents: str, remainder: str) -> str:
    """Reconstruct an amount from the summed outputs of ``to_integer_parts``."""
    return f"if({remainder} = 0, {cents} * 0.01, {cents} * 0.01 + {remainder} * 0.00000001)"


def cast_money(value: str, result_type: str = MONEY) -> str:
    """Cast ``value`` to ``result_type``, rounding to eight decimal places. Overflow fails the job."""
    return f"CAST({value} AS {result_type})"


def total(value: str, result_type: str = MONEY) -> str:
    """Return an aggregate expression that sums ``value``, defaulting to 0 for empty or all-null input."""
    return cast_money(f"coalesce(sum({value}), 0)", result_type)


def multiply_money(amount: str, factor: str) -> str:
    """Multiply ``amount`` (up to 28 integer digits) by ``factor`` (up to 20), rounding once.

    Operands too wide to multiply directly are split into integer and fractional parts. All partial products
    have the same sign and only one exceeds scale 8, so rounding it is equivalent to rounding the sum.
    """
    direct_product = cast_money(
        f"try_cast({amount} AS {MONEY}) * try_cast({factor} AS {_NARROW_FACTOR})",
        ADDABLE_MONEY,
    )
    amount, factor = cast_money(amount, ADDABLE_MONEY), cast_money(
        factor, "DECIMAL(28,8)"
    )
    amount_fraction, factor_fraction = (
        cast_money(f"{value} % 1", "DECIMAL(8,8)") for value in (amount, factor)
    )
    amount_integer = cast_money(f"{amount} - {amount_fraction}", "DECIMAL(28,0)")
    factor_integer = cast_money(f"{factor} - {factor_fraction}", "DECIMAL(20,0)")
    terms = (
        f"{amount_integer} * {factor_integer}",
        f"{amount_integer} * {factor_fraction}",
        f"{amount_fraction} * {factor}",
    )
    return (
        f"if({amount} IS NULL, NULL, coalesce({direct_product}, {_sum_money(terms)}))"
    )


def multiply_by_count(amount: str, count: str) -> str:
    """Multiply ``amount`` by an integer, generating much less code than ``multiply_money``."""
    direct_product = cast_money(
        f"try_cast({amount} AS {MONEY}) * try_cast({count} AS DECIMAL(14,0))",
        ADDABLE_MONEY,
    )
    amount = cast_money(amount, ADDABLE_MONEY)
    terms = (
        f"floor({amount}) * {count}",
        f"CAST({amount} - floor({amount}) AS DECIMAL(8,8)) * {count}",
    )
    return f"if({count} = 1 OR {amount} IS NULL, {amount}, coalesce({direct_product}, {_sum_money(terms)}))"


def convert_currency(amount: str, rate: str) -> str:
    """Multiply a ``MONEY`` amount by a ``MONEY`` exchange rate, returning null if either is null.

    If the product fits ``MONEY``, at least one operand fits the narrow type.
    """
    product = f"coalesce({amount} * try_cast({rate} AS {_NARROW_FACTOR}), {rate} * CAST({amount} AS {_NARROW_FACTOR}))"
    return f"if({rate} = 1, {amount}, {cast_money(product)})"


def mean(amount_sum: str, count: str) -> str:
    """Return ``amount_sum / count`` rounded once, or null if ``count`` is 0. Supports counts up to 99,999."""
    return cast_money(
        f"try_divide(CAST({amount_sum} AS DECIMAL(28,8)), CAST({count} AS DECIMAL(5,0)))"
    )


def _sum_money(terms: tuple[str, ...]) -> str:
    return cast_money(
        " + ".join(cast_money(term, ADDABLE_MONEY) for term in terms), ADDABLE_MONEY
    )
