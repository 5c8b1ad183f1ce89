"""Helpers for building Spark SQL literals, window clauses and expression lists."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgermart.periods import Period

Scalar = str | int | float | date | None


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal. Strings that would need escaping are hex-encoded instead."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    if isinstance(value, str):
        is_safe = value.isprintable() and not set(value) & set("'\\$")
        return (
            f"'{value}'"
            if is_safe
            else f"CAST(X'{value.encode(errors='replace').hex()}' AS STRING)"
        )
    return str(value)


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def array_literal(values: Iterable[Scalar]) -> str:
    return f"array({comma_join(map(literal, values))})"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an IN predicate for ``value``. ``choices`` may be empty or include None."""
    choices = list(choices)
    non_null_literals = [literal(choice) for choice in choices if choice is not None]
    predicate = (
        f"{value} IN ({comma_join(non_null_literals)})"
        if non_null_literals
        else "false"
    )
    return f"({predicate} OR {value} IS NULL)" if None in choices else f"({predicate})"


def in_period(date_expr: str, period: Period) -> str:
    return f"({date_expr} >= {literal(period.first)} AND {date_expr} <= {literal(period.last)})"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause partitioned by ``keys``."""
    return f"OVER (PARTITION BY {comma_join(keys)} {'ORDER BY ' + order_by if order_by else ''} {frame})"


def cumulative_window(keys: Sequence[str], order_by: str) -> str:
    """Build a window from the start of the partition through the current row."""
    return over(keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")


def preceding_window(keys: Sequence[str], order_by: str) -> str:
    """Build a window from the start of the partition through the previous row."""
    return over(keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
