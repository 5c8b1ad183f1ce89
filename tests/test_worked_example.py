"""Test a six-account ledger whose expected results can be verified by hand."""

import pytest

from ledgermart import schemas
from ledgermart.marts.ledger import Ledger, LegacyLedger
from ledgermart.periods import Period
from tests.helpers import assert_same_rows, day, write_tables

JANUARY = Period.reported_on(day("2018-02-01"))
OPEN_END_DATE = "2050-12-31"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    accounts = [
        ("2017-01-01", OPEN_END_DATE, 1, "30102", "А", 1, "810"),
        ("2017-01-01", OPEN_END_DATE, 2, "40702", "П", 2, "643"),
        ("2017-01-01", OPEN_END_DATE, 3, "30102", "А", 3, "840"),
        ("2017-01-01", "2018-01-10", 4, "42301", "П", 1, "810"),
        ("2018-01-20", OPEN_END_DATE, 4, "42301", "П", 1, "810"),
        ("2016-01-01", "2016-12-31", 5, "45201", "А", 1, "810"),
        ("2017-01-01", OPEN_END_DATE, 6, "99999", "A", 1, "810"),
    ]
    postings = [
        (9, 2, 1, 100, 100),
        (9, 2, 1, 50, 50),
        (9, 1, 2, 30, 30),
        (10, 2, 3, 120, 2),
    ]
    postings += [(15, 3, 1, 1, 60), (16, 2, 1, -20, -20), (17, 99, 98, 5, 5)]
    opening_balances = {1: 1000, 2: 500, 3: 10, 4: 70, 6: 5}
    tables = {
        schemas.ACCOUNTS: [
            (day(start), day(end), key, prefix + "0" * 15, *rest)
            for start, end, key, prefix, *rest in accounts
        ],
        schemas.CHART_OF_ACCOUNTS: [
            {
                "ledger_account": ledger_account,
                "chapter": "А",
                "start_date": day("2014-01-01"),
            }
            for ledger_account in (30102, 40702, 42301, 45201)
        ],
        schemas.RATES: [
            (day("2017-12-01"), day("2018-01-09"), 3, 57.5),
            (day("2018-01-10"), day(OPEN_END_DATE), 3, 60),
        ],
        schemas.REPORTED_BALANCES: [
            (JANUARY.eve, key, None, amount) for key, amount in opening_balances.items()
        ],
        schemas.POSTINGS: [
            (JANUARY.first.replace(day=day_of_month), *rest)
            for day_of_month, *rest in postings
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked_example"), tables)


def test_turnover(spark, folder):
    assert_same_rows(
        Ledger.at(spark, folder)
        .turnover()
        .selectExpr("day(on_date)", "* EXCEPT (on_date)"),
        [
            (9, 1, 30, 30, 150, 150),
            (9, 2, 150, 150, 30, 30),
            (10, 2, 120, 120, None, None),
            (10, 3, None, None, 2, 120),
            (15, 1, None, None, 60, 60),
            (15, 3, 1, 60, None, None),
            (16, 1, None, None, -20, -20),
            (16, 2, -20, -20, None, None),
        ],
    )


def test_form_101(spark, folder):
    assert_same_rows(
        Ledger.at(spark, folder)
        .form_101([JANUARY])
        .select("chapter", "ledger_account", *schemas.FORM_101_MEASURES),
        [
            ("А", "30102", 1000, 575, 1575, 190, 120, 310, 30, 60, 90, 1160, 635, 1795),
            ("А", "40702", 500, 0, 500, 30, 0, 30, 250, 0, 250, 720, 0, 720),
            ("А", "42301", 70, 0, 70, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            (None, "99999", 5, 0, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_legacy_form_101(spark, folder):
    assert_same_rows(
        LegacyLedger.at(spark, folder)
        .form_101(JANUARY)
        .select("ledger_account", *schemas.FORM_101_MEASURES),
        [
            ("30102", 2000, 1150, 3150, 420, 4, 424, 120, 120, 240, 2300, 1034, 3334),
            ("40702", 1000, 0, 1000, 120, 0, 120, 540, 0, 540, 1420, 0, 1420),
            ("42301", 280, 0, 280, None, 0, None, None, 0, None, 0, 0, 0),
            ("45201", 0, 0, 0, None, 0, None, None, 0, None, 0, 0, 0),
        ],
    )


def test_reporting_period_is_month_before_report_date():
    assert Period.reported_on(day("2016-03-17")) == Period(
        day("2016-02-01"), day("2016-02-29")
    )
    assert Period.reported_on(day("2018-01-01")) == Period(
        day("2017-12-01"), day("2017-12-31")
    )
    with pytest.raises(ValueError):
        Period(day("2018-01-02"), day("2018-01-01"))
