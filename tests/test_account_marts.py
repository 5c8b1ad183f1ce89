"""Tests for incremental builds of the daily marts and for resuming interrupted builds and rebuilds."""

from itertools import pairwise

import pytest

from ledgermart.jobs import account_marts, restatements
from ledgermart.periods import Period
from ledgermart.schemas import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    REPORTED_BALANCES,
    RUN_LOG,
    TURNOVER,
)
from ledgermart.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    day,
    list_table_files,
    create_df,
    collect_rows,
    write_tables,
)

PERIOD = Period(day("2018-01-01"), day("2018-01-03"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with one asset account that opens at 1000 and is debited 5 on the second day."""
    tables = {
        ACCOUNTS: [(day("2017-01-01"), day("2050-12-31"), 1, "3" * 20, "А", 1, "810")],
        REPORTED_BALANCES: [(PERIOD.eve, 1, 1, 1000.0)],
        POSTINGS: [(day("2018-01-02"), 2, 1, 5.0, 5.0)],
    }
    return Warehouse.rehearsal(spark, write_tables(tmp_path / "snapshot", tables))


def read_balances(warehouse):
    return [
        balance
        for (balance,) in collect_rows(
            warehouse.read(BALANCES).orderBy("on_date").select("balance_out")
        )
    ]


def overwrite_posting(warehouse):
    warehouse.replace(
        POSTINGS,
        create_df(warehouse.spark, POSTINGS, [(day("2018-01-02"), 2, 1, 500.0, 500.0)]),
    )


def stop(*arguments):
    raise KeyboardInterrupt


@pytest.mark.parametrize(
    ("stored_day", "job", "expected"),
    [
        (
            PERIOD.first,
            lambda warehouse: account_marts.advance_to(warehouse, day("2018-01-02")),
            [777, 782],
        ),
        (
            PERIOD.eve,
            lambda warehouse: account_marts.advance_to(warehouse, PERIOD.first),
            [777, 777],
        ),
        (
            PERIOD.eve,
            lambda warehouse: account_marts.build_account_marts(warehouse, PERIOD),
            [777, 777, 782, 782],
        ),
    ],
    ids=[
        "advance_without_snapshot",
        "advance_despite_snapshot",
        "build_despite_snapshot",
    ],
)
def test_reuses_previous_day_balances_without_rewriting_them(
    spark, warehouse, stored_day, job, expected
):
    warehouse.replace(
        BALANCES, create_df(spark, BALANCES, [(stored_day, 1, 777, 777, 1)])
    )
    files_before = list_table_files(warehouse, BALANCES)
    job(warehouse)
    assert read_balances(warehouse) == expected and files_before < list_table_files(
        warehouse, BALANCES
    )


def test_nightly_run_rejects_uninitialized_mart(warehouse):
    with pytest.raises(ValueError, match="the first being 2017-12-31"):
        account_marts.advance_to(warehouse, PERIOD.first)


def test_resumes_interrupted_rebuild(warehouse, monkeypatch):
    account_marts.build_account_marts(warehouse, PERIOD)
    overwrite_posting(warehouse)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(account_marts, "store_balances", stop)
        account_marts.build_account_marts(warehouse, PERIOD)
    assert account_marts.resume_account_marts(warehouse, PERIOD) == PERIOD.first
    assert read_balances(warehouse) == [1000, 1000, 1500, 1500]
    assert account_marts.resume_account_marts(warehouse, PERIOD) is None


def test_rebuilding_a_day_invalidates_later_days(warehouse):
    account_marts.build_account_marts(warehouse, PERIOD)
    overwrite_posting(warehouse)
    account_marts.advance_to(warehouse, day("2018-01-02"))
    assert account_marts.resume_account_marts(warehouse, PERIOD) == PERIOD.last
    assert read_balances(warehouse) == [1000, 1000, 1500, 1500]


def test_restate_days_handles_postings_without_arrival_date(warehouse):
    account_marts.build_account_marts(warehouse, PERIOD)
    overwrite_posting(warehouse)
    changed_df = restatements.restate_days(warehouse, [day("2018-01-02")])
    assert_same_rows(
        changed_df.select("old_balance_out", "balance_out"), [(1005, 1500)] * 2
    )


def test_logs_row_count_and_timing_per_day(warehouse):
    account_marts.store_turnover(warehouse, PERIOD.days())
    runs = warehouse.read(RUN_LOG).orderBy("task_name").collect()
    assert [run.rows_processed for run in runs] == [0, 1, 0]
    assert all(
        run.start_time < run.end_time == next_run.start_time
        for run, next_run in pairwise(runs)
    )


def test_large_marts_are_not_rebalanced_on_write(warehouse, tiny_tasks, writes):
    account_marts.store_opening_balances(warehouse, PERIOD.eve)
    assert account_marts.resume_account_marts(warehouse, PERIOD) == PERIOD.first
    assert read_balances(warehouse) == [1000, 1000, 1005, 1005]
    for mart in TURNOVER, BALANCES:
        plans = [
            write.plan for write in writes if write.path == warehouse.location(mart)
        ]
        assert plans and all(
            "Exchange" in plan and "REBALANCE" not in plan for plan in plans
        )
