"""Reference DuckDB SQL for the loan plans."""

from ledgermart.plans.clients_sql import CLIENT_DEDUP_KEEP_LATEST
from ledgermart.plans.ledger_sql import total
from ledgermart.schemas import HOLIDAYS, LOAN_MART

_COLUMN_SOURCES = {
    name: f"h.{name}" for name in HOLIDAYS.columns if name != "deal_rk"
} | {
    "product_name": "p.product_name",
    "deal_number": "d.deal_num",
}
_MART_COLUMNS = ", ".join(
    f"{_COLUMN_SOURCES.get(name, f'd.{name}')} AS {name}"
    for name in LOAN_MART.columns
    if name != "deal_from_date"
)


def _missing_versions_sql(referencing_table: str, table: str, join_key: str) -> str:
    return f"""
        SELECT '{table}' AS missing_from, {join_key} AS key_rk, effective_from_date, count(*) AS cnt_rows,
            EXISTS (SELECT 1 FROM {table} t WHERE t.{join_key} = n.{join_key}) AS key_known
        FROM {referencing_table} n ANTI JOIN {table} USING ({join_key}, effective_from_date)
        WHERE {join_key} IS NOT NULL AND effective_from_date IS NOT NULL
        GROUP BY {join_key}, effective_from_date"""


REFRESH_LOAN_HOLIDAY_INFO = f"""
    SELECT {_MART_COLUMNS} FROM rd_deal_info d
    LEFT JOIN rd_product p USING (product_rk, effective_from_date)
    LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)"""

PERIOD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, effective_from_date, effective_to_date, count(*) AS cnt_rows
    FROM {relation} GROUP BY effective_from_date, effective_to_date"""
    for name, relation in {
        **{name: name for name in ("rd_deal_info", "rd_loan_holiday", "rd_product")},
        "dm_loan_holiday_info": f"({REFRESH_LOAN_HOLIDAY_INFO})",
    }.items()
)

DUPLICATE_KEYS = """
    SELECT *, count(*) AS cnt_rows
    FROM (
        SELECT 'rd_loan_holiday' AS table_name, deal_rk AS key_rk, effective_from_date FROM rd_loan_holiday
        UNION ALL
        SELECT 'rd_product', product_rk, effective_from_date FROM rd_product)
    GROUP BY ALL HAVING cnt_rows > 1"""

LOAN_SOURCE_GAPS = f"""
    {_missing_versions_sql("rd_loan_holiday", "rd_deal_info", "deal_rk")}
    UNION ALL
    {_missing_versions_sql("rd_deal_info", "rd_product", "product_rk")}"""

DEAL_CLIENT_AS_OF = f"""
    WITH clients AS MATERIALIZED ({CLIENT_DEDUP_KEEP_LATEST})
    SELECT deal_rk, d.effective_from_date, d.client_rk, deal_sum, c.effective_from_date AS client_from_date,
        client_id, counterparty_type_cd, black_list_flag
    FROM rd_deal_info d LEFT JOIN LATERAL (
        SELECT * FROM clients v
        WHERE v.client_rk = d.client_rk AND v.effective_from_date <= d.effective_from_date
            AND coalesce(v.effective_to_date >= d.effective_from_date, true)
        ORDER BY v.effective_from_date DESC LIMIT 1) c ON true"""

HOLIDAY_SPELLS = """
    WITH periods AS (
        SELECT DISTINCT deal_rk, loan_holiday_start_date AS first_day,
            coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, loan_holiday_last_possible_date)
                AS last_day
        FROM rd_loan_holiday WHERE deal_rk IS NOT NULL AND first_day <= last_day),
    openers AS (
        SELECT DISTINCT deal_rk, first_day AS from_date FROM periods p
        WHERE NOT EXISTS (
            SELECT 1 FROM periods e WHERE e.deal_rk = p.deal_rk AND p.first_day - 1 BETWEEN e.first_day AND e.last_day))
    SELECT p.deal_rk, from_date, max(last_day) AS to_date, CAST(max(last_day) - from_date + 1 AS INT) AS n_days,
        count(*) AS periods
    FROM periods p ASOF JOIN openers o ON p.deal_rk = o.deal_rk AND p.first_day >= o.from_date
    GROUP BY p.deal_rk, from_date"""

HOLIDAY_EXPOSURE = f"""
    WITH spells AS ({HOLIDAY_SPELLS}),
    month_ends AS (SELECT last_day(DATE '2017-01-01' + to_months(CAST(n AS INT))) AS on_date FROM range(15) months(n)),
    portfolio AS (
        SELECT *, EXISTS (
            SELECT 1 FROM spells s WHERE s.deal_rk = d.deal_rk AND on_date BETWEEN from_date AND to_date) AS resting
        FROM month_ends JOIN rd_deal_info d
            ON on_date >= effective_from_date AND coalesce(on_date <= effective_to_date, true)
        WHERE deal_rk IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY on_date, deal_rk
            ORDER BY effective_from_date DESC, deal_sum DESC NULLS LAST, product_rk DESC NULLS LAST) = 1)
    SELECT on_date, product_rk, count(*) AS deals, {total('p.deal_sum', 'DECIMAL(38,8)')} AS deal_sum,
        count(*) FILTER (resting) AS holiday_deals,
        {total('if(resting, p.deal_sum, 0)', 'DECIMAL(38,8)')} AS holiday_sum
    FROM portfolio p GROUP BY on_date, product_rk"""
