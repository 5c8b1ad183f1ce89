"""The append-only log of task runs."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from itertools import accumulate, pairwise

from ledgermart.functions.sql import is_in
from ledgermart.operators.frames import create_literal_df
from ledgermart.schemas import RUN_LOG
from ledgermart.sources.warehouse import Warehouse

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Task names match those used by existing run log records.
OPENING_TASK = "insert_initial_balance"
EXPORT_TASK = "export_f101_to_csv"
IMPORT_TASK = "import_f101_from_csv"
LOAD_TASK = "load_table_{}"
TURNOVER_TASK = "fill_account_turnover_f_{}"
BALANCE_TASK = "fill_account_balance_f_{}"
FORM_101_TASK = "fill_f101_round_f_{}"

_logger = logging.getLogger(__name__)
_id_lock = threading.Lock()
_last_id = 0


def now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the run log."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


@dataclass
class Run:
    """A run log record. Setting ``error`` marks the run as failed; a missing ``id`` is generated on write."""

    task_name: str
    start_time: datetime = field(default_factory=now)
    end_time: datetime | None = None
    rows_processed: int | None = None
    error: str | None = None
    id: int | None = None


def log_runs(warehouse: Warehouse, runs: Sequence[Run]) -> None:
    """Append ``runs`` to the run log, skipping IDs that are already logged.

    Logging errors are reported but not raised, so they never fail the task itself.
    """
    try:
        logged_ids = _get_logged_ids(
            warehouse, [run.id for run in runs if run.id is not None]
        )
        rows = [_to_log_row(run) for run in runs if run.id not in logged_ids]
        if rows:
            warehouse.append(
                RUN_LOG, create_literal_df(warehouse.spark, RUN_LOG.schema, rows)
            )
    except Exception:
        _logger.exception("could not append to the run log")


@contextmanager
def logged(warehouse: Warehouse, task_name: str) -> Iterator[Run]:
    """Log the block as one run, on which the caller may set ``rows_processed``. Exceptions are re-raised."""
    run = Run(task_name)
    with _track_run(warehouse, run, lambda: [run]):
        yield run


@contextmanager
def logged_together(
    warehouse: Warehouse, task_names: Mapping[date, str]
) -> Iterator[dict[date, int]]:
    """Log one run per day for a block that processes several days at once. Yields a dict for the daily row counts.

    All runs share the same status. The elapsed time is split into consecutive intervals weighted by row count,
    so the durations add up to the total.
    """
    overall_run, row_counts = Run(""), {}

    def build_daily_runs() -> list[Run]:
        offsets = list(
            accumulate((1 + row_counts.get(day, 0) for day in task_names), initial=0)
        )
        boundaries = [
            overall_run.start_time
            + (overall_run.end_time - overall_run.start_time) * (n / offsets[-1])
            for n in offsets
        ]
        return [
            Run(
                name,
                start,
                end,
                None if overall_run.error else row_counts.get(day, 0),
                overall_run.error,
            )
            for (day, name), (start, end) in zip(
                task_names.items(), pairwise(boundaries)
            )
        ]

    with _track_run(warehouse, overall_run, build_daily_runs):
        yield row_counts


@contextmanager
def _track_run(
    warehouse: Warehouse, run: Run, entries: Callable[[], list[Run]]
) -> Iterator[None]:
    try:
        yield
    except BaseException as error:
        run.error = format_error(error)
        raise
    finally:
        run.end_time = now()
        log_runs(warehouse, entries())


def _get_logged_ids(warehouse: Warehouse, run_ids: Sequence[int]) -> set[int]:
    if not run_ids:
        return set()
    return {
        row.id
        for row in warehouse.read(RUN_LOG)
        .filter(is_in("id", run_ids))
        .select("id")
        .collect()
    }


def _to_log_row(run: Run) -> tuple:
    end_time = max(run.start_time, run.end_time or now())
    duration_seconds = int((end_time - run.start_time).total_seconds())
    status = SUCCESS if run.error is None else FAILED
    run_id = _generate_run_id() if run.id is None else run.id
    return (
        run_id,
        run.task_name,
        run.start_time,
        end_time,
        status,
        run.rows_processed,
        run.error,
        duration_seconds,
    )


def _generate_run_id() -> int:
    """Generate a monotonically increasing ID from the nanosecond clock, avoiding a scan of the run log."""
    global _last_id
    with _id_lock:
        _last_id = max(_last_id + 1, time.time_ns())
        return _last_id
