"""Table size estimation and skewed key detection. These affect only execution plans, never query results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgermart.functions.sql import comma_join
from ledgermart.sources.scratch import discard, is_stored, materialize_measured

_KEY_SAMPLE = 0.02
# Tables and sampled keys below these thresholds are too small to benefit from salting.
_MIN_BYTES = 32 * 1024
_MIN_SAMPLED_ROWS = 20
# Use extra salt buckets because several may hash to the same partition.
_OVERSPLIT = 4
# Compressed columnar data takes roughly 30x its file size after a task decodes it to rows and sorts it a few times.
_FILE_BYTES_PER_TASK = 8 * 1024 * 1024
# Cap the task count because file sizes ignore filters. Only spark.sql.shuffle.partitions can raise the cap.
_MAX_SIZED_TASKS = 4096

_skewed_keys_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], DataFrame | None]
] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def tasks_for(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to sort ``rows`` in memory, based on the input file sizes."""
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    sizes = (
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    num_tasks = math.ceil(
        sum(size for size in sizes if size < unknown_size) / _FILE_BYTES_PER_TASK
    )
    return max(1, min(num_tasks, max(_MAX_SIZED_TASKS, get_shuffle_partitions(spark))))


def repartition_if_needed(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` for a window or join, unless Spark would already use ``num_partitions`` or more.

    By default, Spark uses the session's shuffle partition count and coalesces partitions by compressed size.
    """
    spark = rows.sparkSession
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def fits_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Whether ``copies`` times ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return copies * estimate_size_bytes(rows) <= _get_broadcast_threshold(
        rows.sparkSession
    )


def count_fits_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows with the schema of ``rows`` fit within the broadcast threshold."""
    return row_count * rows._jdf.schema().defaultSize() <= _get_broadcast_threshold(
        rows.sparkSession
    )


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with their salt bucket counts (``_ways``), or None if there are none.

    A key is skewed if sampling shows it would fill over half an average shuffle partition. There are at most two
    such keys per partition, so the result is safe to broadcast. It is cached for the lifetime of ``rows``, so
    multiple joins on the same DataFrame sample it only once.
    """
    cache = _skewed_keys_cache.setdefault(rows, {})
    keys = tuple(keys)
    if keys not in cache or not (cache[keys] is None or is_stored(cache[keys])):
        cache[keys] = _sample_skewed_keys(rows, keys)
    return cache[keys]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _sample_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    if estimate_size_bytes(rows) < _MIN_BYTES:
        return None
    max_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sampled = (
        rows.selectExpr(*keys)
        .sample(_KEY_SAMPLE, seed=0)
        .selectExpr(f"struct({comma_join(keys)}) AS key")
    )
    # The rollup's grand total row has a null key and the highest count.
    counts = (
        sampled.rollup("key").count().orderBy(desc("count"), "key").limit(max_keys + 1)
    )
    shares = counts.selectExpr(
        "collect_list(struct(key, count)) AS top", "max(count) AS total"
    )
    shares = shares.selectExpr("inline(top)", "total").selectExpr(
        "*", f"count * {max_keys} / total AS share"
    )
    skewed_keys = shares.filter(
        f"key IS NOT NULL AND count >= {_MIN_SAMPLED_ROWS} AND share > 1"
    )
    salt_buckets_expr = f"int({_OVERSPLIT} * ceil(share)) AS _ways"
    materialized, metrics = materialize_measured(
        skewed_keys.selectExpr("key.*", salt_buckets_expr), "count(*) AS keys"
    )
    if metrics["keys"]:
        return materialized
    discard(materialized)
    return None
