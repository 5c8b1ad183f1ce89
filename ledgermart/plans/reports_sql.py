"""Reference DuckDB SQL for Form 101."""

from ledgermart.plans import ledger_sql
from ledgermart.plans.ledger_sql import build_query, total
from ledgermart.schemas import FORM_101, FORM_101_FIGURES

CURRENCY_CLASSES = {
    "rub": "currency_code IN ('810', '643')",
    "val": "currency_code NOT IN ('810', '643')",
    "total": "true",
}

_MEASURES = ", ".join(
    f"{total(f'CASE WHEN {currency_filter} THEN {measure} END')} AS {measure}_{suffix},"
    f" CAST(NULL AS DECIMAL(23,8)) AS r_{measure}_{suffix}"
    for measure in FORM_101_FIGURES
    for suffix, currency_filter in CURRENCY_CLASSES.items()
)

VIEWS = {
    **ledger_sql.VIEWS,
    "report_months": """
        SELECT min(on_date) AS from_date, max(on_date) AS to_date FROM quarter_days GROUP BY month(on_date)""",
    "counted_accounts": """
        SELECT from_date, to_date, account_rk, left(account_number, 5) AS ledger_account,
            char_type AS characteristic, currency_code
        FROM report_months JOIN md_account_d
            ON greatest(from_date, data_actual_date) <= least(to_date, data_actual_end_date)
        QUALIFY row_number() OVER (PARTITION BY from_date, account_rk ORDER BY data_actual_date DESC) = 1""",
    "chart_places": """
        SELECT from_date, CAST(ledger_account AS VARCHAR) AS ledger_account, chapter, section_number
        FROM report_months JOIN md_ledger_account_s ON greatest(from_date, start_date) <= least(to_date, end_date)
        QUALIFY row_number() OVER (PARTITION BY from_date, ledger_account ORDER BY start_date DESC) = 1""",
    "account_figures": """
        SELECT c.*,
            (SELECT balance_out_rub FROM both_marts m WHERE m.account_rk = c.account_rk AND on_date = from_date - 1)
                AS balance_in,
            (SELECT sum(debet_amount_rub) FROM turnover t
                WHERE t.account_rk = c.account_rk AND on_date BETWEEN from_date AND to_date) AS turn_deb,
            (SELECT sum(credit_amount_rub) FROM turnover t
                WHERE t.account_rk = c.account_rk AND on_date BETWEEN from_date AND to_date) AS turn_cre,
            (SELECT balance_out_rub FROM both_marts m WHERE m.account_rk = c.account_rk AND on_date = to_date)
                AS balance_out
        FROM counted_accounts c""",
    "reports": f"""
        SELECT from_date, to_date, chapter, ledger_account, characteristic, {_MEASURES}
        FROM account_figures LEFT JOIN chart_places USING (from_date, ledger_account)
        GROUP BY from_date, to_date, chapter, ledger_account, characteristic""",
    "january_report": "SELECT * FROM reports WHERE from_date = DATE '2018-01-01'",
}


def _csv_field(name: str) -> str:
    text = f"CAST({name} AS VARCHAR)"
    needs_quotes = f"""{text} = '' OR regexp_matches({text}, '[,"\\r\\n]')"""
    return f"""coalesce(CASE WHEN {needs_quotes} THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END, '')"""


EXPORT_FORM_101 = build_query(
    f"""
    SELECT true AS is_header, '{",".join(FORM_101.columns)}' AS line
    UNION ALL
    SELECT false, concat_ws(',', {", ".join(map(_csv_field, FORM_101.columns))}) FROM january_report""",
    VIEWS,
)
BUILD_FORM_101 = build_query("SELECT * FROM january_report", VIEWS)
BACKFILL_FORM_101 = build_query("SELECT * FROM reports", VIEWS)
