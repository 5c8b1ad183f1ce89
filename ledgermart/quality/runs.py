"""Job health metrics and freshness checks based on the run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns, is_in
from ledgermart.operators.frames import create_literal_df
from ledgermart.periods import ONE_DAY, Period
from ledgermart.sources.run_log import (
    BALANCE_TASK,
    FAILED,
    OPENING_TASK,
    SUCCESS,
    TURNOVER_TASK,
)

_RUN_COUNTS = (
    "count(*) AS runs",
    f"count_if(status = '{FAILED}') AS failed",
    "count_if(end_time IS NULL) AS unfinished",
    f"coalesce(sum(if(status = '{SUCCESS}', rows_processed, NULL)), 0) AS rows_processed",
)


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Count runs and failures per task type and day, with row counts and durations for successful runs."""
    task = r"regexp_replace(task_name, r'_\d{4}-\d\d-\d\d\z', '') AS task"
    success_duration = f"if(status = '{SUCCESS}', duration_seconds, NULL)"
    return run_log.groupBy(*columns(task, "date(start_time) AS run_date")).agg(
        *columns(
            *_RUN_COUNTS,
            f"median({success_duration}) AS median_seconds",
            f"max({success_duration}) AS max_seconds",
        )
    )


def aggregate_hourly_runs(run_log: DataFrame) -> DataFrame:
    """Count runs, failures and rows per clock hour, with the last failed task. Supports streaming DataFrames."""
    hour_start = "make_timestamp_ntz(year(start_time), month(start_time), day(start_time), hour(start_time), 0, 0)"
    last_failed = f"max_by(task_name, if(status = '{FAILED}', struct(start_time, id), NULL)) AS last_failed_task"
    return run_log.groupBy(*columns(f"{hour_start} AS hour_start")).agg(
        *columns(*_RUN_COUNTS, last_failed)
    )


def find_stale_mart_days(run_log: DataFrame, period: Period) -> DataFrame:
    """Check that each day's balances were built after their upstream tasks, and flag the days to ``rerun``.

    ``period`` starts on the day after the opening balances. Each day's balances depend on the previous
    day's, so everything from the first stale day onward must be rebuilt.
    """
    dependencies = [
        (day, role, task)
        for day in period.days()
        for role, task in _get_dependency_tasks(day, period).items()
    ]
    task_filter = is_in("task_name", sorted({task for _, _, task in dependencies}))
    latest_runs = (
        run_log.filter(
            f"status = '{SUCCESS}' AND end_time IS NOT NULL AND {task_filter}"
        )
        .groupBy("task_name")
        .agg(*columns("max(struct(end_time, id, start_time)) AS run"))
    )
    roles = _get_dependency_tasks(period.first, period)
    state = """CASE
        WHEN turnover IS NULL THEN 'no_turnover'
        WHEN balance IS NULL THEN 'no_balance'
        WHEN balance.start_time < turnover.end_time THEN 'before_turnover'
        WHEN previous IS NULL OR previous.end_time > balance.start_time THEN 'before_previous'
        ELSE 'fresh'
    END AS state"""
    daily_states = (
        create_literal_df(
            run_log.sparkSession,
            "on_date date, role string, task_name string",
            dependencies,
        )
        .join(latest_runs, "task_name", "left")
        .groupBy("on_date")
        .agg(
            *columns(
                *(f"max(if(role = '{role}', run, NULL)) AS {role}" for role in roles)
            )
        )
        .selectExpr(
            "on_date", "turnover.id AS turnover_run", "balance.id AS balance_run", state
        )
    )
    first_stale_date = (
        daily_states.filter("state <> 'fresh'").selectExpr("min(on_date)").scalar()
    )
    needs_rerun = "(on_date >= first_stale) IS TRUE AS rerun"
    return daily_states.withColumn("first_stale", first_stale_date).selectExpr(
        *daily_states.columns, needs_rerun
    )


def _get_dependency_tasks(day: date, period: Period) -> dict[str, str]:
    return {
        "turnover": TURNOVER_TASK.format(day),
        "balance": BALANCE_TASK.format(day),
        "previous": (
            OPENING_TASK if day == period.first else BALANCE_TASK.format(day - ONE_DAY)
        ),
    }
