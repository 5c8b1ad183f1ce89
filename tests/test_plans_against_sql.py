"""Check that every plan with an exact result matches its reference SQL query."""

import pytest

from ledgermart.plans import (
    clients,
    controls,
    loads,
    loans,
    streams,
)
from tests.helpers import collect_rows


def get_plan_name(plan):
    return f"{plan.__module__.rpartition('.')[2]}.{plan.__name__}"


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (clients.client_duplicates, ["client_rk", "effective_from_date", "dup_num"]),
        (
            loans.period_profile,
            ["table_name", "effective_from_date", "effective_to_date"],
        ),
    ],
    ids=["client_duplicates", "period_profile"],
)
def test_results_are_sorted_with_nulls_last(spark, odd_dir, as_if_large, plan, order):
    result_df = plan(spark, odd_dir)
    column_indices = [result_df.columns.index(name) for name in order]
    sort_keys = [
        [(row[i] is None, row[i]) for i in column_indices]
        for row in collect_rows(result_df)
    ]
    assert len(sort_keys) > 10 and sort_keys == sorted(sort_keys)
