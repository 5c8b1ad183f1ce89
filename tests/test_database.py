"""Tests for round-tripping postings through a relational database."""

import math

from ledgermart.jobs.database import append_to_database, copy_from_database
from ledgermart.plans.loads import database_roundtrip
from ledgermart.schemas import CLIENTS, POSTINGS
from tests.helpers import day, collect_rows, write_tables


def test_roundtrip_preserves_exact_values(spark, tmp_path):
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
    ]
    dates = [day("0001-01-01"), day("2018-03-25"), day("9999-12-31")]
    postings = [
        (oper_date, 2**63 - 1, -(2**63), amount, 1.5)
        for oper_date in dates
        for amount in amounts
    ] * 3
    actual = collect_rows(
        database_roundtrip(spark, write_tables(tmp_path, {POSTINGS: postings}))
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, postings))
