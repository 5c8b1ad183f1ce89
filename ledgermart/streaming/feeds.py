"""Streaming Parquet file sources, and helpers for replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgermart.functions.sql import literal
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import create_scratch_folder


def read_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively. Files moved in as one folder share a micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Run a stream from its checkpoint until all available input is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    build_writer: Callable[..., DataStreamWriter],
    *sources: tuple[DataFrame, str],
    num_batches: int = 3,
) -> None:
    """Replay stored rows through a stream in batches, to bootstrap its table or reconcile it with a full rebuild.

    Each source pairs a DataFrame with a numeric expression for its arrival order, and becomes one
    streaming argument of ``build_writer``. The query is stopped and resumed between batches.
    """
    spark = sources[0][0].sparkSession
    folders = [create_scratch_folder(spark, "feed") for _ in sources]
    fs = HadoopFileSystem(spark, folders[0])
    stream_dfs = []
    for folder, (df, order_expr) in zip(folders, sources):
        _with_arrival_index(df, order_expr, num_batches).write.partitionBy(
            "arrival"
        ).parquet(f"{folder}/waiting")
        fs.make_folder(f"{folder}/arrived")
        stream_dfs.append(read_feed(spark, f"{folder}/arrived", df.schema))
    writer = build_writer(*stream_dfs)
    for arrival_index in range(1, num_batches + 1):
        for folder in folders:
            if fs.exists(f"{folder}/waiting/arrival={arrival_index}"):
                fs.move(
                    f"{folder}/waiting/arrival={arrival_index}",
                    f"{folder}/arrived/{arrival_index}",
                )
        run_until_caught_up(writer)


def _with_arrival_index(
    rows: DataFrame, order_expr: str, num_batches: int
) -> DataFrame:
    """Add an ``arrival`` column that splits ``order_expr`` into equal-width buckets. Nulls go in the first bucket."""
    min_value, max_value = map(
        literal,
        rows.selectExpr(
            f"double(min({order_expr}))", f"double(max({order_expr}))"
        ).first(),
    )
    bucket_expr = f"width_bucket(double({order_expr}), double({min_value}), double({max_value}), {num_batches})"
    return rows.selectExpr(
        "*", f"least(greatest({bucket_expr}, 1), {num_batches}) AS arrival"
    )
