"""Check that task count, not task size, grows with posting volume, regardless of the shuffle partition setting."""

from datetime import timedelta

import pytest

from ledgermart import schemas
from ledgermart.plans import analyses, analyses_sql
from tests.helpers import (
    assert_matches_sql,
    day,
    get_largest_partition_share,
    get_query_plan,
    write_tables,
)


@pytest.fixture
def bank(tmp_path, settings, tiny_tasks):
    """Return a function that writes a dataset with the given number of accounts and 20 January postings per account."""
    settings("spark.sql.shuffle.partitions", "2")

    def write_dataset(size):
        accounts = [
            (day("2017-01-01"), day("2050-12-31"), n, "3" * 20, "А", 1, "810")
            for n in range(size)
        ]
        postings = [
            (
                day("2018-01-01") + timedelta(n // size),
                n % size,
                (n + 1) % size,
                n / 4,
                n / 2,
            )
            for n in range(20 * size)
        ]
        return write_tables(
            tmp_path / str(size),
            {schemas.ACCOUNTS: accounts, schemas.POSTINGS: postings},
        )

    return write_dataset


def assert_task_size_bounded(spark, write_dataset, plan, sql):
    max_partition_rows = []
    for data_dir in map(write_dataset, (100, 400)):
        df = plan(spark, data_dir)
        max_partition_rows.append(
            len(assert_matches_sql(df, sql, data_dir)) * get_largest_partition_share(df)
        )
    assert max_partition_rows[1] < 2 * max_partition_rows[0]


def test_balance_intervals(spark, bank):
    assert_task_size_bounded(
        spark, bank, analyses.balance_intervals, analyses_sql.BALANCE_INTERVALS
    )


def test_account_statement(spark, bank):
    assert_task_size_bounded(
        spark, bank, analyses.account_statement, analyses_sql.ACCOUNT_STATEMENT
    )


def test_dormant_accounts_aggregates_activity_without_window_buffering(spark, bank):
    data_dir = bank(100)
    dormant_df = analyses.dormant_accounts(spark, data_dir)
    plan = get_query_plan(dormant_df)
    assert "REPARTITION_BY_NUM" in plan
    assert not any(
        "Window" in line and "recent_activity" in line for line in plan.splitlines()
    )
    assert (
        len(assert_matches_sql(dormant_df, analyses_sql.DORMANT_ACCOUNTS, data_dir))
        == 100
    )
