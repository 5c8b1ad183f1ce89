"""Tests that the Spark loads match the plain Python reference loader and the reference SQL."""

import pytest

from ledgermart import schemas
from ledgermart.plans import loads, loads_sql
from tests import plain_loader
from tests.helpers import assert_matches_sql, assert_same_rows, read_table

LOADED_TABLES = {
    loads.reload_postings: schemas.POSTINGS,
    loads.upsert_accounts: schemas.ACCOUNTS,
    loads.upsert_balances: schemas.REPORTED_BALANCES,
    loads.upsert_exchange_rates: schemas.RATES,
    loads.upsert_currencies: schemas.CURRENCIES,
    loads.upsert_ledger_accounts: schemas.CHART_OF_ACCOUNTS,
    loads.reload_products: schemas.PRODUCTS,
    loads.replace_deal_dates: schemas.DEALS,
    loads.import_form_101: schemas.FORM_101_COPY,
}


def get_reference_sql(plan):
    return getattr(loads_sql, plan.__name__.upper())


def get_expected_outcomes(data_dir, tables):
    return [
        outcome for table in tables for outcome in plain_loader.load(data_dir, table)[1]
    ]


@pytest.mark.parametrize("plan", LOADED_TABLES, ids=lambda plan: plan.__name__)
def test_loaded_table_matches_reference(odd_results, odd_dir, plan):
    result = odd_results[plan].result()
    expected, _ = plain_loader.load(odd_dir, LOADED_TABLES[plan])
    assert_same_rows(result, [row[: len(result.columns)] for row in expected])
    assert_matches_sql(result, get_reference_sql(plan), odd_dir)


@pytest.mark.parametrize(
    ("plan", "tables"),
    [
        (loads.load_detail_layer, schemas.DETAIL_TABLES),
        (loads.reload_loan_sources, schemas.LOAN_SOURCES),
    ],
    ids=["detail_layer", "loan_sources"],
)
def test_batch_outcomes_match_reference(odd_results, odd_dir, plan, tables):
    outcomes = assert_matches_sql(
        odd_results[plan].result(), get_reference_sql(plan), odd_dir
    )
    assert_same_rows(outcomes, get_expected_outcomes(odd_dir, tables))


def test_each_batch_appends_one_run_log_row(spark, odd_dir):
    log_rows = loads.load_audit(spark, odd_dir).toArrow().to_pylist()
    new_rows = [row for row in log_rows if row["is_new"]]
    expected = get_expected_outcomes(
        odd_dir, (*schemas.DETAIL_TABLES, *schemas.LOAN_SOURCES)
    )
    assert len(log_rows) - len(new_rows) == len(read_table(odd_dir, schemas.RUN_LOG))
    assert_same_rows(
        [
            (row["task_name"], row["status"], row["rows_processed"], row["has_error"])
            for row in new_rows
        ],
        [
            (f"load_table_{name}", status, record_count, status == "FAILED")
            for name, _, status, record_count, _ in expected
        ],
    )
    assert all(
        0
        <= (row["end_time"] - row["start_time"]).total_seconds()
        - row["duration_seconds"]
        < 1
        for row in new_rows
    )
