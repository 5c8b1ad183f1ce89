"""Track account mart build progress in a small state file so that a later run can resume."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from threading import Lock

from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.warehouse import Warehouse

_progress_lock = Lock()


@dataclass
class Progress:
    """Build state. ``runs`` counts the builds, and ``seeded`` days have reported rather than computed balances.

    A day is marked ``unfinished`` just before its turnover or the previous day's balances change, and stays so
    until its own balances have been rewritten.
    """

    runs: int
    seeded: set[date]
    unfinished: set[date]


def read_progress(warehouse: Warehouse) -> Progress:
    state = HadoopFileSystem(warehouse.spark, warehouse.root).read_json(
        _path(warehouse), {}
    )
    seeded, unfinished = (
        set(map(date.fromisoformat, state.get(name, [])))
        for name in ("seeded", "unfinished")
    )
    return Progress(state.get("runs", 0), seeded, unfinished)


@contextmanager
def changing_progress(warehouse: Warehouse) -> Iterator[Progress]:
    """Yield the current progress and save the block's changes in a single write."""
    with _progress_lock:
        progress = read_progress(warehouse)
        yield progress
        days = {
            name: sorted(map(str, getattr(progress, name)))
            for name in ("seeded", "unfinished")
        }
        HadoopFileSystem(warehouse.spark, warehouse.root).write_json(
            _path(warehouse), {"runs": progress.runs, **days}
        )


def next_run_no(warehouse: Warehouse) -> int:
    """Increment and return the run counter. The first run is 1."""
    with changing_progress(warehouse) as progress:
        progress.runs += 1
    return progress.runs


def _path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_progress/account_marts.json"
