"""Reference DuckDB SQL for the legacy calculations, with all duplicate rows materialized."""

from ledgermart.plans import reports_sql
from ledgermart.plans.ledger_sql import (
    next_balance_sql,
    to_decimal,
    version_in_force_sql,
    build_query,
    multiply_by_rate,
)
from ledgermart.plans.reports_sql import CURRENCY_CLASSES

_WIDE_DECIMAL = "DECIMAL(38,8)"
_CONTRIBUTIONS = {
    "balance_in": ("b.on_date = DATE '2017-12-31'", "b.balance_out_rub"),
    "turn_deb": ("true", "t.debet_amount_rub"),
    "turn_cre": ("true", "t.credit_amount_rub"),
    "balance_out": ("b.on_date = DATE '2018-01-31'", "b.balance_out_rub"),
}
_MEASURES = ", ".join(
    f"CAST(sum(if({currency_filter} AND {date_filter}, {amount}, 0)) AS {_WIDE_DECIMAL}) AS {measure}_{suffix},"
    f" CAST(NULL AS {_WIDE_DECIMAL}) AS r_{measure}_{suffix}"
    for measure, (date_filter, amount) in _CONTRIBUTIONS.items()
    for suffix, currency_filter in CURRENCY_CLASSES.items()
)

_VIEWS = {
    **reports_sql.VIEWS,
    "sides": """
        SELECT oper_date AS on_date, account_rk, currency_rk,
            sum(amount) FILTER (side = 'credit') AS credit, greatest(count(*) FILTER (side = 'credit'), 1) AS credits,
            sum(amount) FILTER (side = 'debet') AS debet, greatest(count(*) FILTER (side = 'debet'), 1) AS debets
        FROM legs WHERE booked GROUP BY ALL""",
    "inflated_turnover": f"""
        SELECT on_date, account_rk,
            {multiply_by_rate('credit * debets', 'n', _WIDE_DECIMAL)} AS credit_amount,
            {multiply_by_rate('credit * debets', 'r', _WIDE_DECIMAL)} AS credit_amount_rub,
            {multiply_by_rate('debet * credits', 'n', _WIDE_DECIMAL)} AS debet_amount,
            {multiply_by_rate('debet * credits', 'r', _WIDE_DECIMAL)} AS debet_amount_rub
        FROM sides s, LATERAL (
            SELECT greatest(count(*), 1) AS n, coalesce(sum(coalesce({to_decimal('reduced_cource')}, 1)), 1) AS r
            FROM md_exchange_rate_d x
            WHERE x.currency_rk = s.currency_rk AND data_actual_date < s.on_date AND s.on_date < data_actual_end_date)
        WHERE greatest(credit, debet) > 0""",
    "closed_rates": "SELECT * FROM md_exchange_rate_d WHERE data_actual_end_date IS NOT NULL",
    "repeated_opening": f"""
        SELECT on_date, b.account_rk, {to_decimal('b.balance_out')} AS balance_out,
            {multiply_by_rate(to_decimal('b.balance_out'), f"coalesce({to_decimal('r.reduced_cource')}, 1)")} AS balance_out_rub
        FROM ft_balance_f b LEFT JOIN md_account_d a USING (account_rk)
        LEFT JOIN {version_in_force_sql('closed_rates', 'currency_rk', 'a.currency_rk', 'b.on_date')} r ON true
        WHERE on_date = DATE '2017-12-31'""",
    "repeated_balances": f"""
        WITH RECURSIVE walk AS (
            SELECT DATE '2017-12-31' AS on_date, account_rk, CAST(balance_out AS {_WIDE_DECIMAL}) AS balance_out,
                CAST(balance_out_rub AS {_WIDE_DECIMAL}) AS balance_out_rub, false AS valid,
                row_number() OVER (PARTITION BY account_rk) AS copy_no
            FROM (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN repeated_opening USING (account_rk)
            UNION ALL
            SELECT w.on_date + 1, w.account_rk, {next_balance_sql('w.balance_out', '', _WIDE_DECIMAL)},
                {next_balance_sql('w.balance_out_rub', '_rub', _WIDE_DECIMAL)}, a.account_rk IS NOT NULL, copy_no
            FROM walk w
            LEFT JOIN account_days a ON a.account_rk = w.account_rk AND a.on_date = w.on_date + 1
            LEFT JOIN inflated_turnover t ON t.account_rk = w.account_rk AND t.on_date = w.on_date + 1
            WHERE w.on_date < DATE '2018-01-31' AND (a.account_rk IS NOT NULL OR copy_no = 1))
        SELECT * EXCLUDE (valid, copy_no) FROM walk WHERE valid""",
    "month_ends": """
        SELECT * FROM repeated_opening UNION ALL SELECT * FROM repeated_balances WHERE on_date = DATE '2018-01-31'""",
    "january_turnover": "SELECT * FROM inflated_turnover WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'",
    "charted_accounts": """
        SELECT account_rk, currency_code, char_type, chapter, left(account_number, 5) AS ledger_account
        FROM md_account_d JOIN md_ledger_account_s c ON CAST(c.ledger_account AS VARCHAR) = left(account_number, 5)""",
    "inflated_report": f"""
        SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account,
            char_type AS characteristic, {_MEASURES}
        FROM charted_accounts LEFT JOIN month_ends b USING (account_rk) LEFT JOIN january_turnover t USING (account_rk)
        GROUP BY chapter, ledger_account, char_type""",
}

ACCOUNT_TURNOVER = build_query("SELECT * FROM inflated_turnover", _VIEWS)
OPENING_BALANCE = build_query("SELECT * FROM repeated_opening", _VIEWS)
DAILY_BALANCES = build_query("SELECT * FROM repeated_balances", _VIEWS)
FORM_101 = build_query("SELECT * FROM inflated_report", _VIEWS)
FORM_101_DIFFERENCES = build_query(
    " UNION ALL ".join(
        f"""SELECT ledger_account, characteristic, '{measure}' AS figure, {measure}_total AS correct, legacy,
            coalesce(legacy, 0) - coalesce(correct, 0) AS excess
        FROM january_report FULL JOIN (
            SELECT ledger_account, characteristic, sum({measure}_total) AS legacy FROM inflated_report GROUP BY ALL)
        USING (ledger_account, characteristic)"""
        for measure in _CONTRIBUTIONS
    ),
    _VIEWS,
)
