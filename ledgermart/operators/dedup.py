"""Find, rank and remove rows with duplicate keys.

``order_by`` is a list of sort expressions; the first row in ascending order is preferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.sql import preceding_window, columns, comma_join, over
from ledgermart.operators.ordering import split_skewed_groups


def latest_first(date_col: str) -> list[str]:
    """Return sort expressions that order ``date_col`` descending, nulls first."""
    return [f"{date_col} IS NOT NULL", f"-unix_date({date_col})"]


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count as ``cnt_rows``. Null keys compare equal."""
    return (
        rows.groupBy(*keys).agg(*columns("count(*) AS cnt_rows")).filter("cnt_rows > 1")
    )


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep each key's first row by ``order_by``, summing ``sum_cols`` over all its rows. Null keys compare equal.

    Uses an aggregate rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *sum_cols)]
    first_row_expr = f"min_by(struct({comma_join(value_cols)}), struct({comma_join(order_by)})) AS _best"
    aggregated = rows.groupBy(*keys).agg(
        *columns(first_row_expr, *(f"sum({name}) AS {name}" for name in sum_cols))
    )
    return aggregated.selectExpr(
        *(f"_best.{name}" if name in value_cols else name for name in rows.columns)
    )


def rank_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate non-null key, numbered per key as ``dup_num`` in ``order_by`` order."""
    chunks = split_skewed_groups(rows.dropna(subset=list(keys)), keys, order_by)
    chunk_keys = [*keys, "piece"]
    offsets = (
        chunks.groupBy(*chunk_keys)
        .count()
        .selectExpr(
            *chunk_keys,
            f"sum(count) {preceding_window(keys, 'piece')} AS _before",
            f"sum(count) {over(keys)} AS _total",
        )
        .filter("_total > 1")
    )
    row_number_expr = (
        f"coalesce(_before, 0) + row_number() {over(chunk_keys, comma_join(order_by))}"
    )
    return chunks.join(offsets, chunk_keys).selectExpr(
        *rows.columns, f"{row_number_expr} AS dup_num"
    )
