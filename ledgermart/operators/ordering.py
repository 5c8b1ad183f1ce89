"""Support for row numbers and running sums over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns
from ledgermart.operators.joins import with_salt_counts
from ledgermart.operators.sizes import find_skewed_keys, get_shuffle_partitions
from ledgermart.sources.scratch import materialize


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each skewed group by the ``order_by`` expressions into consecutive task-sized chunks.

    The added chunk ID, ``piece``, is non-decreasing in that order and 0 for non-skewed groups. A window per group
    and chunk, plus the totals of the group's earlier chunks, then equals a window over the whole group.
    Ties are broken by input partition, so even large runs of identical rows are split. The chunks are
    materialized because Spark resamples the range boundaries on every evaluation.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return rows.selectExpr("*", "0 AS piece")
    flagged = with_salt_counts(rows, keys, skewed_keys)
    skewed_rows = flagged.filter("_ways IS NOT NULL").selectExpr(
        *rows.columns, "spark_partition_id() AS origin"
    )
    partitioned = skewed_rows.repartitionByRange(
        2 * get_shuffle_partitions(rows.sparkSession),
        *columns(*keys, *order_by, "origin"),
    )
    chunks = materialize(
        partitioned.selectExpr(*rows.columns, "spark_partition_id() AS piece")
    )
    return (
        flagged.filter("_ways IS NULL")
        .selectExpr(*rows.columns, "0 AS piece")
        .unionByName(chunks)
    )
