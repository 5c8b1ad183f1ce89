"""Check that streams are idempotent when they crash after a write but before Spark commits the batch.

Also check that the cost of a micro-batch is proportional to the data it changes.
"""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermart import schemas
from ledgermart.periods import Period
from ledgermart.plans import ledger_sql, loans_sql, reports_sql, streams_sql
from ledgermart.plans.dates import MONTHS, QUARTER
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming import dimensions, ledger, loans, monitor
from ledgermart.streaming.feeds import run_until_caught_up, read_feed
from ledgermart.streaming.state import StreamState
from tests import plain_loader
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    list_table_files,
    read_table,
)

EARLY_JANUARY = Period(day("2018-01-01"), day("2018-01-12"))


@pytest.fixture
def warehouse(spark, odd_dir):
    return Warehouse.rehearsal(spark, odd_dir)


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams each table in two batches, crashes after applying the second, then replays it."""
    original_writer = StreamState.writer
    applied_batches = []

    def crashing_writer(self, stream, apply_batch):
        def apply_and_crash(batch_df, batch):
            apply_batch(batch_df, batch)
            applied_batches.append(batch)
            if len(applied_batches) == 2:
                raise ConnectionError("the stream's process is lost")

        return original_writer(self, stream, apply_and_crash)

    def run(stream, *tables, in_first_batch=lambda index, row: index % 2 == 0):
        def write_batch(is_first):
            for table in tables:
                rows = [
                    row
                    for n, row in enumerate(read_table(odd_dir, table))
                    if in_first_batch(n, row) == is_first
                ]
                (tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(
                    to_arrow_table(table, rows),
                    tmp_path / table.name / f"{is_first}.parquet",
                )

        def run_stream():
            run_until_caught_up(
                stream(
                    *(
                        read_feed(spark, f"{tmp_path}/{table.name}", table.schema)
                        for table in tables
                    )
                )
            )

        write_batch(is_first=True)
        run_stream()
        write_batch(is_first=False)
        with pytest.raises(StreamingQueryException, match="process is lost"):
            run_stream()
        run_stream()
        assert [batch.batch_id for batch in applied_batches] == [0, 1, 1]
        assert len({batch.stream_id for batch in applied_batches} - {None}) == 1

    monkeypatch.setattr(StreamState, "writer", crashing_writer)
    return run


def test_turnover(warehouse, odd_dir, run_with_a_crash):
    def maintain_pre_2018_turnover(postings_df):
        return ledger.maintain_turnover(
            warehouse, postings_df.filter("oper_date < '2018-01-01'")
        )

    run_with_a_crash(maintain_pre_2018_turnover, schemas.POSTINGS)
    sql = ledger_sql.build_query("SELECT * FROM turnover WHERE on_date < '2018-01-01'")
    assert_matches_sql(warehouse.read(schemas.TURNOVER), sql, odd_dir)


def test_large_batches_are_not_rebalanced_on_write(
    warehouse, odd_dir, run_with_a_crash, as_if_large, tiny_tasks, writes
):
    test_turnover(warehouse, odd_dir, run_with_a_crash)
    plans = [write.plan for write in writes if "slot" in write.columns]
    assert plans and all(
        "Exchange" in plan and "REBALANCE" not in plan for plan in plans
    )


def test_closing_balances(warehouse, odd_dir, run_with_a_crash):
    run_with_a_crash(
        partial(ledger.maintain_closing_balances, warehouse, period=EARLY_JANUARY),
        schemas.POSTINGS,
    )
    sql = ledger_sql.build_query(
        f"SELECT * FROM balances WHERE on_date = '{EARLY_JANUARY.last}'"
    )
    assert_matches_sql(warehouse.read(schemas.CURRENT_BALANCES), sql, odd_dir)


def test_form_101(warehouse, odd_dir, run_with_a_crash):
    run_with_a_crash(
        partial(ledger.maintain_form_101, warehouse, months=MONTHS), schemas.POSTINGS
    )
    assert_matches_sql(
        warehouse.read(schemas.FORM_101), reports_sql.BACKFILL_FORM_101, odd_dir
    )


def test_unique_clients(warehouse, odd_dir, run_with_a_crash):
    run_with_a_crash(
        partial(dimensions.maintain_unique_clients, warehouse), schemas.CLIENTS
    )
    clients_df = warehouse.read(schemas.CURRENT_CLIENTS).drop("from_quarter")
    assert_matches_sql(clients_df, streams_sql.UNIQUE_CLIENTS, odd_dir)


def test_loan_mart(warehouse, odd_dir, run_with_a_crash):
    run_with_a_crash(
        partial(loans.maintain_loan_mart, warehouse), schemas.DEALS, schemas.HOLIDAYS
    )
    mart_df = warehouse.read(schemas.LOAN_MART).drop("deal_from_date")
    assert_matches_sql(mart_df, loans_sql.REFRESH_LOAN_HOLIDAY_INFO, odd_dir)


def test_hourly_runs(warehouse, odd_dir, run_with_a_crash):
    run_with_a_crash(partial(monitor.maintain_hourly_runs, warehouse), schemas.RUN_LOG)
    assert_matches_sql(
        warehouse.read(schemas.HOURLY_RUNS), streams_sql.HOURLY_RUNS, odd_dir
    )


def test_extracts_are_loaded_and_logged_exactly_once(
    warehouse, odd_dir, run_with_a_crash
):
    stream = partial(dimensions.load_continuously, warehouse, table=schemas.ACCOUNTS)
    run_with_a_crash(
        stream,
        schemas.EXTRACT_LINES,
        in_first_batch=lambda index, row: row["batch_no"] < 10,
    )
    expected_rows, outcomes = plain_loader.load(odd_dir, schemas.ACCOUNTS)
    assert_same_rows(warehouse.read(schemas.ACCOUNTS), expected_rows)
    assert_same_rows(
        warehouse.read(schemas.RUN_LOG).select("status", "rows_processed"),
        [o[2:4] for o in outcomes],
    )


def test_monitor_session_does_not_modify_parent_config(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        monitor.create_monitor_session(spark).conf.get("spark.sql.shuffle.partitions")
        != original_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def prepare_single_row_batch(spark, tmp_path, stream, *tables_and_rows):
    """Stream all but the first row of each table and return a function that streams the remaining rows."""

    def process_batch(row_slice):
        for table, rows in tables_and_rows:
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(table, rows[row_slice]),
                tmp_path / table.name / f"{row_slice.start}.parquet",
            )
        run_until_caught_up(
            stream(
                *(
                    read_feed(spark, f"{tmp_path}/{table.name}", table.schema)
                    for table, _ in tables_and_rows
                )
            )
        )

    process_batch(slice(1, None))
    return partial(process_batch, slice(0, 1))


@pytest.mark.parametrize(
    ("stream", "sources", "target"),
    [
        (ledger.maintain_turnover, [schemas.POSTINGS], schemas.TURNOVER),
        (
            partial(ledger.maintain_closing_balances, period=QUARTER),
            [schemas.POSTINGS],
            schemas.CURRENT_BALANCES,
        ),
        (
            dimensions.maintain_unique_clients,
            [schemas.CLIENTS],
            schemas.CURRENT_CLIENTS,
        ),
        (
            loans.maintain_loan_mart,
            [schemas.DEALS, schemas.HOLIDAYS],
            schemas.LOAN_MART,
        ),
    ],
    ids=["turnover", "balances", "clients", "loans"],
)
def test_single_row_batch_does_not_rewrite_existing_files(
    spark, data_root, tmp_path, stream, sources, target
):
    warehouse = Warehouse.rehearsal(spark, f"{data_root}/sf0.01")
    rows_by_table = {
        table: read_table(f"{data_root}/sf0.01", table) for table in sources
    }
    inputs = [(table, rows[len(rows) // 2 :]) for table, rows in rows_by_table.items()]
    run_single_row_batch = prepare_single_row_batch(
        spark, tmp_path, partial(stream, warehouse), *inputs
    )
    files_before = list_table_files(warehouse, target)
    run_single_row_batch()
    files_after = list_table_files(warehouse, target)
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() <= 5
    )


def test_single_row_extract_does_not_rewrite_account_files(spark, data_root, tmp_path):
    warehouse = Warehouse.rehearsal(spark, f"{data_root}/sf0.01")
    table = schemas.ACCOUNTS
    warehouse.replace(table, warehouse.read(table))
    files_before = list_table_files(warehouse, table)
    lines = [";".join(table.columns), f"2018-01-01;2018-01-02;-1;{'3' * 20};П;1;810"]
    extract = to_arrow_table(
        schemas.EXTRACT_LINES,
        [(table.name, 1, 1, n, line.encode()) for n, line in enumerate(lines)],
    )
    pq.write_table(extract, tmp_path / "delivery.parquet")
    run_until_caught_up(
        dimensions.load_continuously(
            warehouse,
            read_feed(spark, str(tmp_path), schemas.EXTRACT_LINES.schema),
            table,
        )
    )
    files_after = list_table_files(warehouse, table)
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )


def test_incremental_form_101_batch_does_not_read_accounts(
    spark, warehouse, odd_dir, tmp_path
):
    postings = sorted(
        read_table(odd_dir, schemas.POSTINGS),
        key=lambda row: row["oper_date"] != day("2018-01-10"),
    )
    stream = partial(ledger.maintain_form_101, warehouse, months=MONTHS[:1])
    run_single_row_batch = prepare_single_row_batch(
        spark, tmp_path, stream, (schemas.POSTINGS, postings)
    )
    warehouse.replace(schemas.ACCOUNTS, warehouse.read(schemas.ACCOUNTS))
    for path in list_table_files(warehouse, schemas.ACCOUNTS):
        Path(path.removeprefix("file://")).write_text("made unreadable for the test")
    run_single_row_batch()
    assert_matches_sql(
        warehouse.read(schemas.FORM_101), reports_sql.BUILD_FORM_101, odd_dir
    )
