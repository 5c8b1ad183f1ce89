"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Fail the job on numeric overflow instead of turning the amount into null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's stages share more generated code than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgermart").config(
        map={**SETTINGS, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, conf_overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, so per-job tuning does not affect the caller."""
    child = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - child.conf.getAll.items())
        | dict(conf_overrides)
    ).items():
        child.conf.set(key, value)
    return child


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], object]]
) -> list[Future]:
    """Run ``jobs`` concurrently and return their completed futures. A failed job does not stop the others."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
