"""End-to-end tests for the command-line interface."""

import pytest

from ledgermart import cli
from ledgermart.plans import ledger_sql
from ledgermart.schemas import FORM_101, FORM_101_COPY, HOURLY_RUNS, RUN_LOG
from ledgermart.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, assert_same_rows, day, create_df


def test_month_end_close_from_csv_files(spark, tmp_path, capsys):
    # The input files are synthetic.
    csv_by_table = {
        "md_account_d": "ACCOUNT_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_NUMBER;"
        "CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE\n"
        "1;01.01.2017;31.12.2050;30102840000000000001;А;3;840\n",
        "md_exchange_rate_d": "data_actual_date;currency_rk;reduced_cource\n2017-12-01;3;57.5\n2018-01-10;3;60\n",
        "ft_balance_f": "on_date;account_rk;balance_out\n31.12.2017;1;10\n",
        "ft_posting_f": "oper_date;credit_account_rk;debet_account_rk;debet_amount\n10-01-2018;2;1;2\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="cp1251")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    december_row = (day("2017-12-01"), day("2017-12-31"), None, "30102", "А")
    warehouse.replace(FORM_101, create_df(spark, FORM_101, [december_row]))

    def run_cli(*arguments):
        return cli.main(["--warehouse", warehouse.root, *map(str, arguments)])

    assert run_cli("close-month", tmp_path, "2018-02-01", tmp_path / "out") == 0
    assert "ft_posting_f delivery 0: SUCCESS, 1 records" in capsys.readouterr().out
    (export_path,) = tmp_path.glob("out/*/*.csv")
    export_path.write_text(export_path.read_text().replace("695.00000000", "700"))
    assert run_cli("import-form-101", tmp_path / "out") == 0
    columns = ("from_date", "balance_in_val", "turn_deb_val", "balance_out_total")
    unchanged_row = (december_row[0], None, None, None)
    assert_same_rows(
        warehouse.read(FORM_101).select(*columns),
        [unchanged_row, (day("2018-01-01"), 575, 120, 695)],
    )
    assert_same_rows(
        warehouse.read(FORM_101_COPY).select(*columns),
        [unchanged_row, (day("2018-01-01"), 575, 120, 700)],
    )

    export_path.write_text(export_path.read_text().replace("700", "7OO"))
    assert run_cli("import-form-101", tmp_path / "out") == 1
    assert "the first in line 3 of file 1: bad_number" in capsys.readouterr().err

    assert run_cli("stream-run-log") == 0
    totals_df = warehouse.read(HOURLY_RUNS).selectExpr("sum(runs)", "sum(failed)")
    assert_same_rows(totals_df, [(warehouse.read(RUN_LOG).count(), 1)])


def test_report_accepts_custom_period(spark, odd_dir, tmp_path):
    path_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--snapshot",
        odd_dir,
        "--output",
        f"{tmp_path}/result",
    ]
    assert cli.main([*path_args, "balance-intervals", "2018-01-01..2018-01-20"]) == 0
    daily_balances_df = spark.read.parquet(f"{tmp_path}/result").selectExpr(
        "explode(sequence(from_date, to_date)) AS on_date",
        "* EXCEPT (from_date, to_date)",
    )
    assert_matches_sql(
        daily_balances_df,
        ledger_sql.build_query("SELECT * FROM balances WHERE on_date <= '2018-01-20'"),
        odd_dir,
    )


@pytest.mark.parametrize(
    ("arguments", "status", "text"),
    [
        (["--help"], 0, "approx-busiest-accounts"),
        (["show", "no_such_table"], 2, "is not one of ft_posting_f"),
        (["build-marts", "2018-02-01..2018-01-01"], 2, "before its start"),
    ],
)
def test_usage(capsys, arguments, status, text):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--warehouse", "unused", *arguments])
    assert exc_info.value.code == status and text in "".join(capsys.readouterr())
