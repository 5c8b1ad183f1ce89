"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgermart.functions.sql import comma_join
from ledgermart.operators.sizes import (
    find_skewed_keys,
    count_fits_broadcast,
    fits_broadcast,
    repartition_if_needed,
    tasks_for,
)

_EXPLODE_SALTS = "explode(sequence(0, coalesce(_ways, 1) - 1))"


def join_where(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Inner or left join on ``keys`` and an extra ``condition``, keeping one copy of the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_condition), how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` with a null-safe key match in ``other``, which is broadcast if small to avoid a shuffle."""
    return join_null_safe(rows, _select_join_keys(other, keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` with no null-safe key match in ``other`` (the complement of ``semi_join``)."""
    return join_null_safe(rows, _select_join_keys(other, keys), keys, "left_anti")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
    like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, broadcasting it if small and salting otherwise."""
    if fits_broadcast(dimension):
        return join_where(facts, broadcast(dimension), keys, how, condition)
    return salted_join(facts, dimension, keys, how, condition, like, spread_by)


def lookup_with_row_count(
    facts: DataFrame,
    dimension: DataFrame,
    row_count: int,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Like ``lookup``, but estimate the size of a fixed-width ``dimension`` from its ``row_count``.

    This is more accurate than file size when the dimension is stored in many files.
    """
    if count_fits_broadcast(dimension, row_count):
        return join_where(facts, broadcast(dimension), keys, how)
    return salted_join(facts, dimension, keys, how, like=like)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
    like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts the facts of skewed keys and replicates their dimension rows for each salt.

    If given, ``like`` is used for skew detection: a DataFrame with the same keys as ``facts`` but cheaper to compute.
    ``spread_by`` names a few columns that vary within a skewed key. Salting on those alone preserves predicate
    pushdown; if omitted, even identical rows are spread across tasks.
    """
    skewed_keys = find_skewed_keys(facts if like is None else like, keys)
    if skewed_keys is None:
        return join_where(facts, dimension, keys, how, condition)
    facts = _add_salt(facts, keys, skewed_keys, "_salt", spread_by)
    dimension = _replicate_per_salt(dimension, keys, skewed_keys, "_salt")
    return join_where(facts, dimension, [*keys, "_salt"], how, condition).drop("_salt")


def salted_lookup_for_window(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    like: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like a left ``salted_join``, but keep ``_salt`` so a window over ``keys`` and ``_salt`` needs no extra shuffle.

    The partition count is derived from ``like``, and the facts are not sorted.
    """
    skewed_keys = find_skewed_keys(like, keys)
    num_partitions = tasks_for(like)
    join_keys = [*keys, "_salt"]
    if skewed_keys is None:
        facts = facts.selectExpr("*", "0 AS _salt")
        join_keys = keys
    else:
        facts = _add_salt(facts, keys, skewed_keys, "_salt", spread_by)
        dimension = _replicate_per_salt(dimension, keys, skewed_keys, "_salt")
    facts = repartition_if_needed(facts, join_keys, num_partitions)
    dimension = repartition_if_needed(dimension, join_keys, num_partitions)
    return join_where(facts, dimension.hint("shuffle_hash"), join_keys, "left")


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two tables where either side may have any number of rows per key."""
    if fits_broadcast(right):
        return join_where(left, broadcast(right), keys, "left")
    right = right.dropna(subset=list(keys))
    skewed_keys = find_skewed_keys(right, keys)
    if skewed_keys is None:
        return salted_join(left, right, keys)
    right = _add_salt(right, keys, skewed_keys, "_share").selectExpr(
        "*", "true AS _matched"
    )
    left = with_salt_counts(left, keys, skewed_keys).selectExpr(
        "*", f"{_EXPLODE_SALTS} AS _share"
    )
    joined = salted_join(
        left.withColumnRenamed("_ways", "_shares"), right, [*keys, "_share"]
    )
    # A skewed key always has matches, so drop replicas whose salt matched nothing instead of treating them as unmatched.
    return joined.filter("_shares IS NULL OR _matched").drop(
        "_share", "_shares", "_matched"
    )


def with_salt_counts(
    rows: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Add the salt count ``_ways`` from ``find_skewed_keys`` to ``rows``; it is null for non-skewed keys."""
    return join_null_safe(rows, broadcast(skewed_keys), keys, "left")


def _select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return broadcast(rows.select(*keys)) if fits_broadcast(rows) else rows.select(*keys)


def _add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
    salt_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Salt by ``spread_by``, or by row content and input partition if empty. Both are stable across task retries."""
    hash_expr = (
        f"xxhash64({comma_join(spread_by or ['spark_partition_id()', *rows.columns])})"
    )
    return with_salt_counts(rows, keys, skewed_keys).selectExpr(
        *rows.columns, f"int(pmod({hash_expr}, coalesce(_ways, 1))) AS {salt_col}"
    )


def _replicate_per_salt(
    rows: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt_col: str
) -> DataFrame:
    return with_salt_counts(rows, keys, skewed_keys).selectExpr(
        *rows.columns, f"{_EXPLODE_SALTS} AS {salt_col}"
    )
