"""DuckDB reference queries for the client plans."""

_VERSION_WINDOW = "PARTITION BY client_rk, effective_from_date"
_LATEST_END_RANK = f"row_number() OVER ({_VERSION_WINDOW} ORDER BY effective_to_date DESC NULLS FIRST, row_no)"
_KEY_NOT_NULL = "client_rk IS NOT NULL AND effective_from_date IS NOT NULL"

CLIENT_DUPLICATES = f"""
    SELECT *, {_LATEST_END_RANK} AS dup_num FROM dm_client WHERE {_KEY_NOT_NULL} QUALIFY count(*) OVER ({_VERSION_WINDOW}) > 1"""

CLIENT_DEDUP_KEEP_FIRST = (
    f"SELECT * FROM dm_client QUALIFY row_no = min(row_no) OVER ({_VERSION_WINDOW})"
)

CLIENT_DEDUP_KEEP_LATEST = f"SELECT * FROM dm_client QUALIFY {_LATEST_END_RANK} = 1"

CLIENT_HISTORY_REPAIR = f"""
    SELECT * EXCLUDE (next_start) REPLACE (if(repaired, next_start - 1, effective_to_date) AS effective_to_date)
    FROM (
        SELECT *, lead(effective_from_date) OVER (PARTITION BY client_rk ORDER BY effective_from_date) AS next_start,
            next_start IS NOT NULL AND coalesce(effective_to_date >= next_start, true) AS repaired
        FROM ({CLIENT_DEDUP_KEEP_LATEST}) WHERE {_KEY_NOT_NULL})"""
