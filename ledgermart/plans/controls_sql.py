"""DuckDB reference queries for the data quality checks."""

from ledgermart.plans import reports_sql
from ledgermart.plans.ledger_sql import (
    to_decimal,
    version_in_force_sql,
    build_query,
    total,
)

_EXACT_POSTINGS = f"""(
    SELECT * REPLACE ({to_decimal('credit_amount')} AS credit_amount, {to_decimal('debet_amount')} AS debet_amount)
    FROM ft_posting_f)"""

RUN_COUNTS = """
    count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed, count(*) - count(end_time) AS unfinished,
    CAST(coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0) AS BIGINT) AS rows_processed"""

VERSION_INTERVAL_AUDIT = """
    WITH versions AS (
        SELECT table_name, key_rk, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
        FROM (
            SELECT 'md_ledger_account_s' AS table_name, ledger_account AS key_rk, start_date, end_date
            FROM md_ledger_account_s
            UNION ALL SELECT 'md_account_d', account_rk, data_actual_date, data_actual_end_date FROM md_account_d
            UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
            UNION ALL
            SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d))
    SELECT *, CASE
        WHEN end_date < start_date THEN 'inverted'
        WHEN start_date <= covered_to THEN 'overlap'
        WHEN start_date >= covered_to + 2 THEN 'gap' END AS problem
    FROM (
        SELECT *, (
            SELECT max(e.end_date) FROM versions e
            WHERE e.table_name = v.table_name AND e.key_rk = v.key_rk AND e.start_date < v.start_date
                AND e.start_date <= e.end_date) AS covered_to
        FROM versions v)
    WHERE problem IS NOT NULL"""

ACCOUNT_DICTIONARY_CHECK = """
    SELECT * FROM (
        SELECT account_rk, data_actual_date, unnest([
            CASE WHEN NOT regexp_full_match(account_number, '[0-9]{20}') THEN 'bad_number' END,
            CASE WHEN char_type NOT IN ('А', 'П') THEN 'bad_char_type' END,
            CASE WHEN charted = 0 THEN 'unknown_ledger' WHEN same_side = 0 THEN 'side_mismatch' END,
            CASE WHEN listed = 0 THEN 'unknown_currency' WHEN same_code = 0 THEN 'code_mismatch' END]) AS problem
        FROM md_account_d a,
        LATERAL (
            SELECT count(*) AS charted, count(*) FILTER (characteristic = a.char_type) AS same_side
            FROM md_ledger_account_s WHERE CAST(ledger_account AS VARCHAR) = left(a.account_number, 5)),
        LATERAL (
            SELECT count(*) AS listed, count(*) FILTER (c.currency_code = a.currency_code) AS same_code
            FROM md_currency_d c WHERE c.currency_rk = a.currency_rk))
    WHERE problem IS NOT NULL"""

REPEATED_POSTINGS = f"""
    SELECT * EXCLUDE (load_date), count(*) AS copies, min(load_date) AS first_load_date,
        max(load_date) AS last_load_date
    FROM {_EXACT_POSTINGS} GROUP BY ALL HAVING copies > 1"""

REVERSAL_MATCHING = f"""
    SELECT r.* EXCLUDE (load_date), candidates, original_date, CAST(oper_date - original_date AS INT) AS lag_days
    FROM (SELECT * FROM {_EXACT_POSTINGS} WHERE credit_amount < 0 AND debet_amount < 0) r, LATERAL (
        SELECT count(*) AS candidates, max(o.oper_date) AS original_date FROM {_EXACT_POSTINGS} o
        WHERE o.credit_account_rk = r.credit_account_rk AND o.debet_account_rk = r.debet_account_rk
            AND o.credit_amount = -r.credit_amount AND o.debet_amount = -r.debet_amount
            AND o.oper_date <= r.oper_date)"""

DROPPED_POSTING_LEGS = build_query(f"""
    SELECT account_rk,
        CASE WHEN versions = 0 THEN 'unknown' WHEN later = versions THEN 'not_yet_open' WHEN later = 0 THEN 'closed'
            ELSE 'between_versions' END AS reason,
        count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
        {total("if(side = 'debet', amount, 0)")} AS debet_amount,
        {total("if(side = 'credit', amount, 0)")} AS credit_amount
    FROM legs l, LATERAL (
        SELECT count(*) AS versions, count(*) FILTER (data_actual_date > l.oper_date) AS later
        FROM md_account_d a WHERE a.account_rk = l.account_rk)
    WHERE NOT booked GROUP BY ALL""")

MISSING_RATES = build_query(f"""
    SELECT d.currency_rk, oper_date, if(r.currency_rk IS NULL, 'no_rate_row', 'null_rate') AS reason,
        legs, accounts, amount,
        (SELECT arg_max({to_decimal('x.reduced_cource')}, x.data_actual_date) FROM md_exchange_rate_d x
            WHERE x.currency_rk = d.currency_rk AND x.data_actual_date <= oper_date
                AND {to_decimal('x.reduced_cource')} IS NOT NULL) AS last_known_rate
    FROM (
        SELECT currency_rk, oper_date, count(*) AS legs, count(DISTINCT account_rk) AS accounts,
            {total('amount')} AS amount
        FROM legs WHERE currency_code NOT IN ('810', '643') GROUP BY ALL) d
    LEFT JOIN {version_in_force_sql('md_exchange_rate_d', 'currency_rk', 'd.currency_rk', 'd.oper_date')} r ON true
    WHERE {to_decimal('r.reduced_cource')} IS NULL""")

DOUBLE_ENTRY_CHECK = build_query(
    f"""
    SELECT d.oper_date, count(*) AS postings, {total('d.amount_rub')} AS debet_rub,
        {total('c.amount_rub')} AS credit_rub,
        CAST(debet_rub - credit_rub AS DECIMAL(23,8)) AS difference_rub,
        count(*) FILTER (d.amount IS NULL OR c.amount IS NULL) AS incomplete,
        count(*) FILTER (NOT d.booked OR NOT c.booked) AS unbooked,
        count(*) FILTER (d.booked AND c.booked AND d.currency_rk = c.currency_rk AND d.amount <> c.amount) AS mismatched
    FROM legs d JOIN legs c USING (posting_no) WHERE d.side = 'debet' AND c.side = 'credit' GROUP BY d.oper_date"""
)

FORM_101_CONTROLS = build_query(
    f"""
    SELECT *, CAST(CASE characteristic
        WHEN 'А' THEN balance_out - balance_in - turn_deb + turn_cre
        WHEN 'П' THEN balance_out - balance_in + turn_deb - turn_cre END AS DECIMAL(23,8)) AS residual
    FROM (
        SELECT account_rk, ledger_account, characteristic, {total('balance_in')} AS balance_in,
            {total('turn_deb')} AS turn_deb, {total('turn_cre')} AS turn_cre, {total('balance_out')} AS balance_out
        FROM account_figures WHERE from_date = DATE '2018-01-01' GROUP BY ALL)
    WHERE coalesce(residual <> 0, true)""",
    reports_sql.VIEWS,
)

SNAPSHOT_RECONCILIATION = build_query(f"""
    SELECT s.on_date, s.account_rk, {to_decimal('s.balance_out')} AS reported, b.balance_out AS computed,
        CAST(reported - computed AS DECIMAL(23,8)) AS difference,
        CASE WHEN b.account_rk IS NULL THEN 'not_in_mart' WHEN difference IS NULL THEN 'unknown'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS state
    FROM ft_balance_f s LEFT JOIN balances b ON b.on_date = s.on_date AND b.account_rk = s.account_rk
    WHERE s.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'""")

STALE_MART_DAYS = build_query(
    """
    WITH last_runs AS (
        SELECT * FROM data_load_logs WHERE status = 'SUCCESS' AND end_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY end_time DESC, id DESC) = 1)
    SELECT *, bool_or(state <> 'fresh') OVER (ORDER BY on_date) AS rerun
    FROM (
        SELECT on_date, t.id AS turnover_run, b.id AS balance_run,
            CASE WHEN t.id IS NULL THEN 'no_turnover' WHEN b.id IS NULL THEN 'no_balance'
                WHEN b.start_time < t.end_time THEN 'before_turnover'
                WHEN coalesce(p.end_time > b.start_time, true) THEN 'before_previous' ELSE 'fresh' END AS state
        FROM quarter_days
        LEFT JOIN last_runs t ON t.task_name = 'fill_account_turnover_f_' || on_date
        LEFT JOIN last_runs b ON b.task_name = 'fill_account_balance_f_' || on_date
        LEFT JOIN last_runs p ON p.task_name =
            if(on_date = DATE '2018-01-01', 'insert_initial_balance', 'fill_account_balance_f_' || (on_date - 1)))"""
)

LOAD_RUN_SUMMARY = f"""
    SELECT regexp_replace(task_name, '_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', '') AS task,
        CAST(start_time AS DATE) AS run_date, {RUN_COUNTS},
        median(CAST(duration_seconds AS DOUBLE)) FILTER (status = 'SUCCESS') AS median_seconds,
        max(duration_seconds) FILTER (status = 'SUCCESS') AS max_seconds
    FROM data_load_logs GROUP BY ALL"""
