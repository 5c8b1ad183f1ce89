"""DuckDB reference queries for the ledger analytics, based on the dense daily balances."""

from ledgermart.plans import reports_sql
from ledgermart.plans.ledger_sql import (
    to_decimal,
    version_in_force_sql,
    build_query,
    multiply_by_rate,
    total,
)
from ledgermart.schemas import FORM_101_FIGURES

_LEVELS = {
    "first_order": ("r.chapter", "section_number", "left(ledger_account, 3)"),
    "section": ("r.chapter", "section_number", "NULL"),
    "chapter": ("r.chapter", "NULL", "NULL"),
    "all": ("NULL", "NULL", "NULL"),
}
_SUBTOTALS = ", ".join(
    f"{total(f'{figure}_total')} AS {figure}_total" for figure in FORM_101_FIGURES
)

LEDGER_ROLLUP = build_query(
    " UNION ALL ".join(
        f"""SELECT '{level}' AS level, characteristic, {chapter} AS chapter, {section} AS section_number,
            {first_order} AS ledger1_account, {_SUBTOTALS}
        FROM january_report r LEFT JOIN chart_places USING (from_date, ledger_account) GROUP BY ALL"""
        for level, (chapter, section, first_order) in _LEVELS.items()
    ),
    reports_sql.VIEWS,
)

DAILY_TRIAL_BALANCE = build_query(f"""
    SELECT on_date, left(account_number, 5) AS ledger_account, char_type AS characteristic, count(*) AS accounts,
        {total('debet_amount_rub')} AS turn_deb, {total('credit_amount_rub')} AS turn_cre,
        {total('balance_out_rub')} AS balance_out
    FROM both_marts JOIN account_days USING (on_date, account_rk) GROUP BY ALL""")

LEDGER_CORRESPONDENCE = build_query(
    f"""
    SELECT CAST(date_trunc('month', d.oper_date) AS DATE) AS month_start, d.ledger_account AS debet_ledger,
        c.ledger_account AS credit_ledger, count(*) AS postings,
        {total('d.amount_rub')} AS debet_rub, {total('c.amount_rub')} AS credit_rub
    FROM legs d JOIN legs c USING (posting_no) WHERE d.side = 'debet' AND c.side = 'credit' GROUP BY ALL"""
)

TOP_ACCOUNTS = build_query(f"""
    SELECT month_start, ledger_account,
        CAST(row_number() OVER (PARTITION BY month_start, ledger_account ORDER BY turnover_rub DESC, account_rk) AS INT)
            AS place,
        account_rk, turnover_rub,
        CAST(sum(turnover_rub) OVER (PARTITION BY month_start, ledger_account) AS DECIMAL(23,8)) AS ledger_turnover_rub
    FROM (
        SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, ledger_account, account_rk,
            {total('amount_rub')} AS turnover_rub
        FROM legs WHERE booked GROUP BY ALL)
    QUALIFY place <= 10""")

ACCOUNT_STATEMENT = build_query("""
    SELECT e.account_rk, entry_no, oper_date, side, other_account_rk, amount,
        CAST(b.balance_out - if(a.char_type = 'А', 1, -1) * coalesce(sum(if(side = 'debet', amount, -amount)) OVER (
            PARTITION BY e.account_rk, oper_date ORDER BY entry_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
            AS DECIMAL(23,8)) AS balance_after
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_rk ORDER BY oper_date, side DESC, other_account_rk, amount NULLS LAST) AS entry_no
        FROM legs WHERE booked AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') e
    JOIN balances b ON b.account_rk = e.account_rk AND b.on_date = oper_date
    JOIN account_days a ON a.account_rk = e.account_rk AND a.on_date = oper_date""")

AVERAGE_BALANCES = build_query(
    """
    SELECT account_rk, month_start, valid_days, active_days,
        CAST(CAST(sign(units) * ((2 * abs(units) + known) // (2 * known)) AS DECIMAL(28,0))
            * 0.00000001 AS DECIMAL(23,8))
            AS avg_balance_rub,
        min_balance_rub, max_balance_rub
    FROM (
        SELECT b.account_rk, CAST(date_trunc('month', b.on_date) AS DATE) AS month_start,
            CAST(count(*) AS INT) AS valid_days, CAST(count(t.on_date) AS INT) AS active_days,
            CAST(sum(balance_out_rub) * 100000000 AS HUGEINT) AS units, count(balance_out_rub) AS known,
            min(balance_out_rub) AS min_balance_rub, max(balance_out_rub) AS max_balance_rub
        FROM balances b LEFT JOIN turnover t ON t.on_date = b.on_date AND t.account_rk = b.account_rk GROUP BY ALL)"""
)

CURRENCY_REVALUATION = build_query(f"""
    SELECT on_date, account_rk, a.currency_rk, balance_out, balance_out_rub, {to_decimal('r.reduced_cource')} AS rate,
        {multiply_by_rate('balance_out', 'rate')} AS revalued_rub,
        CAST(revalued_rub - balance_out_rub AS DECIMAL(23,8)) AS difference_rub
    FROM balances JOIN account_days a USING (on_date, account_rk)
    LEFT JOIN {version_in_force_sql('md_exchange_rate_d', 'currency_rk', 'a.currency_rk', 'a.on_date')} r ON true
    WHERE on_date = last_day(on_date) AND currency_code NOT IN ('810', '643')""")

NEGATIVE_BALANCE_SPELLS = build_query("""
    SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, CAST(count(*) AS INT) AS n_days,
        min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_date
    FROM (
        SELECT *, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INT) AS island
        FROM balances WHERE balance_out < 0)
    GROUP BY account_rk, island""")

DORMANT_ACCOUNTS = build_query(
    """
    SELECT account_rk, last_active_date, CAST(on_date - last_active_date AS INT) AS idle_days,
        balance_out, balance_out_rub
    FROM balances b, LATERAL (
        SELECT max(t.on_date) AS last_active_date FROM turnover t
        WHERE t.account_rk = b.account_rk AND t.on_date < DATE '2018-03-01')
    WHERE on_date = DATE '2018-03-31' AND account_rk NOT IN (
        SELECT account_rk FROM turnover WHERE on_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31')"""
)

BALANCE_INTERVALS = build_query("""
    SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, balance_out, balance_out_rub
    FROM (
        SELECT *, on_date - CAST(row_number() OVER (
            PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date) AS INT) AS island
        FROM balances)
    GROUP BY account_rk, balance_out, balance_out_rub, island""")
