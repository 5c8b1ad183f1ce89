"""DuckDB SQL for the expected streaming results that differ from those of the batch plans."""

from ledgermart.plans.controls_sql import RUN_COUNTS
from ledgermart.plans.ledger_sql import build_query

QUARTER_END_BALANCES = build_query(
    "SELECT * FROM balances WHERE on_date = DATE '2018-03-31'"
)

UNIQUE_CLIENTS = """
    SELECT *, count(*) OVER (PARTITION BY client_rk, effective_from_date) AS copies FROM dm_client
    QUALIFY row_number() OVER (
        PARTITION BY client_rk, effective_from_date ORDER BY effective_to_date DESC NULLS FIRST, row_no) = 1"""

HOURLY_RUNS = f"""
    SELECT date_trunc('hour', start_time) AS hour_start, {RUN_COUNTS},
        first(task_name ORDER BY start_time DESC, id DESC) FILTER (status = 'FAILED') AS last_failed_task
    FROM data_load_logs GROUP BY ALL"""
