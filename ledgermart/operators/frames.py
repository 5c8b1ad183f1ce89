"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.functions.sql import Scalar, comma_join, literal


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, with one partition, a known size and no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def as_struct(row: Sequence[Scalar]) -> str:
        values = (
            f"CAST({literal(value)} AS {f.dataType.simpleString()}) AS {f.name}"
            for value, f in zip(row, schema)
        )
        return f"struct({comma_join(values)})"

    structs = comma_join(map(as_struct, rows or [[None] * len(schema)]))
    return spark.range(1 if rows else 0, numPartitions=1).selectExpr(
        f"inline(array({structs}))"
    )


def add_optimization_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows, forcing their columns to be evaluated before downstream operators.

    Spark otherwise inlines expressions into later filters, and fuses wide projections into one generated
    method that is too long for the JVM to compile. A one-row generator prevents both without a shuffle.
    """
    return rows.selectExpr("inline(array(struct(*)))")
