"""Reference DuckDB SQL for the account marts, computed row by row and day by day for clarity rather than speed."""

from __future__ import annotations

import re
from collections.abc import Mapping


def to_decimal(double_expr: str) -> str:
    return f"TRY_CAST(CAST({double_expr} AS VARCHAR) AS DECIMAL(23,8))"


def multiply_by_rate(amount: str, rate: str, result_type: str = "DECIMAL(23,8)") -> str:
    return f"CAST(round(CAST({amount} AS DECIMAL(38,8)) * CAST({rate} AS DECIMAL(23,8)), 8) AS {result_type})"


def total(amount: str, result_type: str = "DECIMAL(23,8)") -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS {result_type})"


def version_in_force_sql(
    table: str, key_column: str, key_value: str, as_of_date: str
) -> str:
    """Return a lateral subquery that looks up the version in ``table`` effective on ``as_of_date``."""
    return f"""LATERAL (
        SELECT * FROM {table} v
        WHERE v.{key_column} = {key_value} AND v.data_actual_date <= {as_of_date} AND coalesce(v.data_actual_end_date >= {as_of_date}, true)
        ORDER BY v.data_actual_date DESC LIMIT 1)"""


def turnover_sql(postings_table: str, rates_table: str = "md_exchange_rate_d") -> str:
    rate = f"coalesce({to_decimal('r.reduced_cource')}, 1)"
    return f"""
        SELECT s.on_date, s.account_rk,
            CAST(credit AS DECIMAL(23,8)) AS credit_amount, {multiply_by_rate('credit', rate)} AS credit_amount_rub,
            CAST(debet AS DECIMAL(23,8)) AS debet_amount, {multiply_by_rate('debet', rate)} AS debet_amount_rub
        FROM (
            SELECT on_date, account_rk, sum(credit) AS credit, sum(debet) AS debet
            FROM (
                SELECT oper_date AS on_date, credit_account_rk AS account_rk, {to_decimal('credit_amount')} AS credit,
                    NULL AS debet
                FROM {postings_table}
                UNION ALL
                SELECT oper_date, debet_account_rk, NULL, {to_decimal('debet_amount')} FROM {postings_table})
            GROUP BY ALL) s
        JOIN {version_in_force_sql('md_account_d', 'account_rk', 's.account_rk', 's.on_date')} a ON true
        LEFT JOIN {version_in_force_sql(rates_table, 'currency_rk', 'a.currency_rk', 's.on_date')} r ON true"""


def next_balance_sql(
    previous_balance: str, currency_suffix: str, result_type: str = "DECIMAL(23,8)"
) -> str:
    """Return an expression for the balance after applying turnover (alias ``t``) to an account (alias ``a``)."""
    net_debit = f"(coalesce(t.debet_amount{currency_suffix}, 0) - coalesce(t.credit_amount{currency_suffix}, 0))"
    sign = "CASE a.char_type WHEN '\u0410' THEN 1 WHEN '\u041f' THEN -1 END"
    return (
        f"CAST(coalesce({previous_balance}, 0) + {sign} * {net_debit} AS {result_type})"
    )


def balances_sql(turnover_table: str) -> str:
    return f"""
        WITH RECURSIVE walk AS (
            SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub, false AS valid
            FROM (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN opening USING (account_rk)
            UNION ALL
            SELECT w.on_date + 1, w.account_rk, {next_balance_sql('w.balance_out', '')},
                {next_balance_sql('w.balance_out_rub', '_rub')}, a.account_rk IS NOT NULL
            FROM walk w
            LEFT JOIN account_days a ON a.account_rk = w.account_rk AND a.on_date = w.on_date + 1
            LEFT JOIN {turnover_table} t ON t.account_rk = w.account_rk AND t.on_date = w.on_date + 1
            WHERE w.on_date < DATE '2018-03-31')
        SELECT * EXCLUDE (valid) FROM walk WHERE valid"""


VIEWS = {
    "legs": f"""
        SELECT oper_date, side, l.account_rk, other_account_rk, a.account_rk IS NOT NULL AS booked,
            left(a.account_number, 5) AS ledger_account, a.currency_rk, a.currency_code, amount,
            CAST(coalesce({to_decimal('r.reduced_cource')}, 1) AS DECIMAL(23,8)) AS rate,
            {multiply_by_rate('amount', 'rate')} AS amount_rub, posting_no
        FROM (
            SELECT oper_date, 'debet' AS side, debet_account_rk AS account_rk, credit_account_rk AS other_account_rk,
                {to_decimal('debet_amount')} AS amount, posting_no
            FROM numbered_postings
            UNION ALL
            SELECT oper_date, 'credit', credit_account_rk, debet_account_rk, {to_decimal('credit_amount')}, posting_no
            FROM numbered_postings) l
        LEFT JOIN {version_in_force_sql('md_account_d', 'account_rk', 'l.account_rk', 'l.oper_date')} a ON true
        LEFT JOIN {version_in_force_sql('md_exchange_rate_d', 'currency_rk', 'a.currency_rk', 'l.oper_date')} r ON true""",
    "numbered_postings": "SELECT *, row_number() OVER () AS posting_no FROM ft_posting_f",
    "turnover": turnover_sql("ft_posting_f"),
    "opening": f"""
        SELECT on_date, b.account_rk, {to_decimal('b.balance_out')} AS balance_out,
            {multiply_by_rate(to_decimal('b.balance_out'), f"coalesce({to_decimal('r.reduced_cource')}, 1)")} AS balance_out_rub
        FROM ft_balance_f b
        LEFT JOIN {version_in_force_sql('md_account_d', 'account_rk', 'b.account_rk', 'b.on_date')} a ON true
        LEFT JOIN {version_in_force_sql('md_exchange_rate_d', 'currency_rk', 'a.currency_rk', 'b.on_date')} r ON true
        WHERE on_date = DATE '2017-12-31'""",
    "quarter_days": "SELECT DATE '2018-01-01' + CAST(n AS INT) AS on_date FROM range(90) days(n)",
    "account_days": """
        SELECT * FROM quarter_days JOIN md_account_d ON on_date BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1""",
    "balances": balances_sql("turnover"),
    "both_marts": """
        SELECT * FROM balances LEFT JOIN turnover USING (on_date, account_rk)
        UNION ALL BY NAME SELECT * FROM opening""",
}


def build_query(select_sql: str, views: Mapping[str, str] = VIEWS) -> str:
    """Prepend a CTE for each of the ``views`` that ``select_sql`` depends on, directly or transitively."""
    cte_names: list[str] = []

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in cte_names:
                collect_dependencies(views[name])
                cte_names.append(name)

    collect_dependencies(select_sql)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({views[name]})" for name in cte_names
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM ({select_sql})"
        if cte_names
        else select_sql
    )


ACCOUNTS_VALID_AT = f"""
    SELECT a.*, a.data_actual_date = max(a.data_actual_date) OVER (PARTITION BY account_rk) AS in_force, code_iso_char
    FROM md_account_d a
    LEFT JOIN {version_in_force_sql('md_currency_d', 'currency_rk', 'a.currency_rk', "DATE '2018-01-31'")} c ON true
    WHERE DATE '2018-01-31' BETWEEN a.data_actual_date AND a.data_actual_end_date"""

POSTING_LEGS = build_query("SELECT * EXCLUDE (posting_no) FROM legs")
ACCOUNT_TURNOVER = build_query("SELECT * FROM turnover")
OPENING_BALANCE = build_query("SELECT * FROM opening")
DAILY_BALANCES = build_query("SELECT * FROM balances")
BALANCE_FOR_DAY = build_query(
    "SELECT * FROM balances WHERE on_date = DATE '2018-01-01'"
)
BUILD_ACCOUNT_MARTS = build_query(
    "SELECT * FROM both_marts WHERE on_date <= DATE '2018-01-31'"
)

RESTATE_LATE_POSTINGS = build_query(
    """
    SELECT on_date, account_rk, o.balance_out AS old_balance_out, o.balance_out_rub AS old_balance_out_rub,
        n.balance_out, n.balance_out_rub
    FROM early_balances o JOIN balances n USING (on_date, account_rk)
    WHERE on_date <= DATE '2018-01-31'
        AND (o.balance_out IS DISTINCT FROM n.balance_out OR o.balance_out_rub IS DISTINCT FROM n.balance_out_rub)""",
    {
        **VIEWS,
        "early_postings": "SELECT * FROM ft_posting_f WHERE coalesce(load_date <= DATE '2018-02-01', true)",
        "early_turnover": turnover_sql("early_postings"),
        "early_balances": balances_sql("early_turnover"),
    },
)
