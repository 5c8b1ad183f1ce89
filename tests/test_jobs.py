"""Tests for job idempotency, incremental runs, failure recovery and chaining."""

import pytest

from ledgermart import schemas
from ledgermart.jobs import account_marts, loads, loans, restatements
from ledgermart.periods import Period
from ledgermart.plans import ledger_sql, loads_sql
from ledgermart.quality.runs import find_stale_mart_days
from ledgermart.schemas import (
    ACCOUNTS,
    BALANCES,
    FORM_101,
    PRODUCTS,
    RATES,
    REPORTED_BALANCES,
    RUN_LOG,
)
from ledgermart.sources.warehouse import Warehouse
from tests import plain_loader
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    list_table_files,
    write_tables,
)


def make_january_period(start_day, end_day):
    return Period(day(f"2018-01-{start_day:02d}"), day(f"2018-01-{end_day:02d}"))


def test_interrupted_build_resumes_without_rewriting_completed_days(spark, odd_dir):
    warehouse = Warehouse.rehearsal(spark, odd_dir)
    full_period = make_january_period(1, 9)
    account_marts.build_account_marts(warehouse, make_january_period(1, 4))
    account_marts.store_turnover(warehouse, make_january_period(5, 5).days())
    files_before = list_table_files(warehouse, BALANCES)

    assert account_marts.resume_account_marts(warehouse, full_period) == day(
        "2018-01-05"
    )
    assert account_marts.resume_account_marts(warehouse, full_period) is None
    assert files_before < list_table_files(warehouse, BALANCES)
    assert {
        row.state
        for row in find_stale_mart_days(warehouse.read(RUN_LOG), full_period).collect()
    } == {"fresh"}

    account_marts.advance_to(warehouse, day("2018-01-07"))
    run_no_expr = "CASE WHEN on_date < '2018-01-05' THEN 1 WHEN on_date = '2018-01-07' THEN 3 ELSE 2 END"
    sql = ledger_sql.build_query(
        f"SELECT *, {run_no_expr} AS run_no FROM both_marts WHERE on_date <= '{full_period.last}'"
    )
    assert_matches_sql(account_marts.read_account_marts(warehouse), sql, odd_dir)


def test_load_is_idempotent_and_raises_on_rejected_batches(spark, sample_dir):
    warehouse = Warehouse.rehearsal(spark, sample_dir)
    tables = schemas.DELIVERED_TABLES
    loads.load_tables(warehouse, sample_dir, tables, skip_faulty=True)
    with pytest.raises(
        loads.DeliveriesRejectedError,
        match=r"fault\(s\), the first in line \d+ of file",
    ) as exc_info:
        loads.load_tables(warehouse, sample_dir, tables)
    for table in tables:
        expected_rows, expected_outcomes = plain_loader.load(sample_dir, table)
        assert_same_rows(warehouse.read(table), expected_rows)
        assert [
            o.status for o in exc_info.value.outcomes if o.table_name == table.name
        ] == [o[2] for o in expected_outcomes]


def test_write_failure_does_not_block_other_tables(
    spark, tmp_path, warehouse, monkeypatch
):
    (tmp_path / "product_info.csv").write_text("product_rk\n1\n")
    (tmp_path / "ft_balance_f.csv").write_text("on_date;account_rk\n01.01.2018;1\n")

    def raise_disk_full(table, df):
        raise OSError("no space left")

    monkeypatch.setattr(warehouse, "replace", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        loads.load_tables(
            warehouse,
            str(tmp_path),
            [PRODUCTS, REPORTED_BALANCES, ACCOUNTS],
            skip_faulty=True,
        )
    with pytest.raises(FileNotFoundError):
        loads.import_form_101(warehouse, f"{tmp_path}/missing")
    assert warehouse.read(REPORTED_BALANCES).count() == 1
    assert_same_rows(
        warehouse.read(RUN_LOG).selectExpr(
            "task_name", "status", "substring_index(error_message, ':', 1)"
        ),
        [
            ("load_table_rd_product", "FAILED", "OSError"),
            ("load_table_ft_balance_f", "SUCCESS", None),
            ("import_f101_from_csv", "FAILED", "FileNotFoundError"),
        ],
    )


def test_rate_correction_propagates_to_balances_after_interruption(
    spark, tmp_path, monkeypatch
):
    start_date = day("2017-01-01")
    period = make_january_period(1, 2)
    tables = {
        ACCOUNTS: [(start_date, day("2050-12-31"), 1, "3" * 20, "А", 3, "840")],
        RATES: [(start_date, None, 3, 50.0)],
        REPORTED_BALANCES: [(period.eve, 1, 3, 10.0)],
        schemas.POSTINGS: [(period.last, 2, 1, 1.0, 1.0)],
    }
    warehouse = Warehouse.rehearsal(spark, write_tables(tmp_path / "snapshot", tables))
    account_marts.build_account_marts(warehouse, period)
    (tmp_path / "md_exchange_rate_d.csv").write_text(
        "data_actual_date;currency_rk;reduced_cource\n2017-01-01;3;60\n"
    )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(restatements, "store_balances", raise_interrupt)
        restatements.restate_corrected_rates(warehouse, str(tmp_path))
    restatements.restate_corrected_rates(warehouse, str(tmp_path))
    balances_df = warehouse.read(BALANCES).select("on_date", "balance_out_rub")
    assert_same_rows(
        balances_df, [(period.eve, 600), (period.first, 600), (period.last, 660)]
    )
    assert_same_rows(warehouse.read(RATES).select("reduced_cource"), [(60,)])


def test_gap_report_is_persisted_when_repair_fails(spark, odd_dir, monkeypatch):
    def raise_disk_full(warehouse):
        raise OSError("no space left")

    warehouse = Warehouse.rehearsal(spark, odd_dir)
    monkeypatch.setattr(loans, "refresh_loan_holiday_info", raise_disk_full)
    with pytest.raises(OSError):
        loans.repair_loan_mart(warehouse, odd_dir)
    sql = f"SELECT * FROM ({loads_sql.COMPARE_PERIODS}) WHERE verdict IN ('absent', 'short')"
    gaps = assert_matches_sql(
        warehouse.read(schemas.LOAN_GAPS).drop("found_at"), sql, odd_dir
    )
    first_run = warehouse.read(RUN_LOG).orderBy("id").first()
    assert gaps and (first_run.task_name, first_run.rows_processed) == (
        "report_loan_period_gaps",
        len(gaps),
    )
