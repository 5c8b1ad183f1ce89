"""Upsert and merge operations for keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.sql import Scalar, columns, literal
from ledgermart.operators.joins import anti_join


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: str,
    update_conditions: Mapping[str, str] | None = None,
    defaults: Mapping[str, Scalar] | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` in one pass, as if applied sequentially in ``order_by`` order.

    A change overwrites a column, even with null, unless the column's entry in ``update_conditions`` is false
    for that change. A column that no change sets keeps its stored value, or takes its entry in ``defaults``
    for a new key. Keys must be non-null, and unique in ``stored``.
    """
    update_conditions, defaults = update_conditions or {}, defaults or {}
    value_cols = [name for name in stored.columns if name not in keys]
    # The struct distinguishes an explicit null from a column that was never set.
    latest_value_exprs = [
        f"max_by(struct({name} AS value), if({update_conditions.get(name, 'true')}, {order_by}, NULL)) AS _new_{name}"
        for name in value_cols
    ]
    final_changes = changes.groupBy(*keys).agg(*columns(*latest_value_exprs))

    def build_merge_expr(name: str) -> str:
        default = literal(defaults.get(name))
        return f"CASE WHEN _new_{name} IS NOT NULL THEN _new_{name}.value WHEN _stored THEN {name} ELSE {default} END"

    joined = stored.selectExpr("*", "true AS _stored").join(
        final_changes, list(keys), "full"
    )
    return joined.selectExpr(
        *(
            name if name in keys else f"{build_merge_expr(name)} AS {name}"
            for name in stored.columns
        )
    )


def substitute(
    stored: DataFrame, changed: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the ``stored`` rows with a null-safe key match in ``changed``, then append ``rows``."""
    return anti_join(stored, changed, keys).unionByName(rows)


def merge_increments(
    stored: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row per key, null equalling null, with every other column summed over both inputs."""
    sum_exprs = [
        f"sum({name}) AS {name}" for name in stored.columns if name not in keys
    ]
    return stored.unionByName(increments).groupBy(*keys).agg(*columns(*sum_exprs))
