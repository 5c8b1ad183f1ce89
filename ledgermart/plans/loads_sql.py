"""Reference DuckDB SQL for parsing, validating and loading the delivered files, one field at a time."""

import re
from collections.abc import Sequence

from ledgermart import schemas
from ledgermart.plans import ledger_sql, loans_sql, reports_sql
from ledgermart.plans.ledger_sql import version_in_force_sql, build_query, turnover_sql
from ledgermart.schemas import LoadMode, Table

_STORED = (*schemas.DETAIL_TABLES, *schemas.LOAN_SOURCES)
_FILE = "table_name, batch_no, file_no"
_LINE = f"{_FILE}, line_no"
_NUMBER = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_CP1251_CODES = [ord(char) for char in bytes(range(256)).decode("cp1251", "replace")]
_VALUE_COLUMNS = {"string": "as_text", "date": "as_date", "double": "as_double"}


def _records(table: Table) -> str:
    """Return SQL that selects the typed records from ``table``'s accepted deliveries."""
    select_list = ", ".join(
        f"CAST(max({_VALUE_COLUMNS.get(f.sql_type, 'as_decimal')}) FILTER (name = '{f.name}') AS {f.sql_type})"
        f" AS {f.name}"
        for f in table.delivered_fields
    )
    return f"""
        SELECT batch_no, file_no, line_no, list(name) AS names, {select_list}
        FROM typed_cells SEMI JOIN accepted USING (table_name, batch_no)
        WHERE table_name = '{table.name}' GROUP BY batch_no, file_no, line_no"""


def _loaded_table_sql(
    table: Table, base_table: str | None = None, delivered: str = "true"
) -> str:
    """Return SQL for the contents of ``table`` after loading the deliveries matching the ``delivered`` predicate.

    The load starts from the rows of ``base_table``, or from an empty table if it is omitted.
    """
    records = f"(SELECT * FROM {table.name}_records WHERE {delivered})"
    columns = ", ".join(field.name for field in table.delivered_fields)
    base_table = base_table or f"(SELECT * FROM {records} LIMIT 0)"
    if table.load is LoadMode.UPSERT:
        has_column_filter = "FILTER (coalesce(list_contains(names, '{0}'), true))"
        select_list = ", ".join(
            (
                f.name
                if f.name in table.key
                else f"""if(count(*) {has_column_filter.format(f.name)} = 0, {"NULL" if f.default is None else f.default},
                last({f.name} ORDER BY batch_no NULLS FIRST, file_no, line_no)
                    {has_column_filter.format(f.name)}) AS {f.name}"""
            )
            for f in table.fields
        )
        return f"SELECT {select_list} FROM (SELECT * FROM {base_table} UNION ALL BY NAME SELECT * FROM {records}) GROUP BY ALL"
    if table.load is LoadMode.RELOAD:
        overwrite_subquery = f"SELECT 1 FROM accepted later WHERE table_name = '{table.name}' AND {delivered}"
    else:
        same_partition = " AND ".join(
            f"later.{name} IS NOT DISTINCT FROM r.{name}" for name in table.partition_by
        )
        overwrite_subquery = f"SELECT 1 FROM {records} later WHERE {same_partition}"
    return f"""
        SELECT {columns} FROM {base_table} r WHERE NOT EXISTS ({overwrite_subquery})
        UNION ALL
        SELECT {columns} FROM {records} r WHERE NOT EXISTS ({overwrite_subquery} AND later.batch_no > r.batch_no)"""


def outcomes(tables: Sequence[Table], expected_batches: str = "extract_lines") -> str:
    """Return SQL for the load status and row counts of each ``table_name`` and ``batch_no`` in ``expected_batches``."""
    return " UNION ALL ".join(
        f"""SELECT table_name, handled AS batch_no,
            if(handled IN (SELECT batch_no FROM accepted WHERE table_name = '{table.name}'), 'SUCCESS', 'FAILED')
                AS status,
            (SELECT count(*) FROM text_records WHERE table_name = '{table.name}' AND batch_no = handled)
                AS rows_processed,
            (SELECT count(*) FROM ({_loaded_table_sql(table, table.name, "batch_no <= handled")})) AS rows_after
        FROM (SELECT DISTINCT table_name, batch_no AS handled FROM {expected_batches} WHERE table_name = '{table.name}')"""
        for table in tables
    )


def _with_loaded_tables(sql: str) -> str:
    """Rewrite ``sql`` to read the ``loaded_*`` views instead of the stored tables."""
    return re.sub(
        rf"\b({'|'.join(table.name for table in _STORED)})\b", r"loaded_\1", sql
    )


_DECLARATIONS = ", ".join(
    f"('{table.name}', '{f.name}', '{f.sql_type}', {f.required}, {f.max_length or 'NULL'}, {f.clipped})"
    for table in schemas.DELIVERED_TABLES
    for f in table.delivered_fields
)

VIEWS = {
    "declared": f"SELECT * FROM (VALUES {_DECLARATIONS}) d(table_name, name, kind, required, max_length, clipped)",
    "marked_lines": f"""
        SELECT *, line_no = min(line_no) OVER (PARTITION BY {_FILE}) AND hex(line_bytes) LIKE 'EFBBBF%' AS has_bom
        FROM extract_lines""",
    "encodings": f"""
        SELECT {_FILE},
            CASE WHEN count(TRY(decode(line_bytes))) = count(*) THEN 'utf-8'
                WHEN bool_or(regexp_matches(hex(line_bytes), '^(..)*98')) THEN 'latin1' ELSE 'cp1251' END AS encoding,
            bool_or(has_bom) AS has_bom, count(*) AS n_lines
        FROM marked_lines GROUP BY ALL""",
    "decoded_lines": f"""
        SELECT {_LINE}, if(regexp_matches(table_name, '^(ft|md)_'), ';', ',') AS separator,
            CASE WHEN encoding = 'utf-8' THEN decode(unhex(content)) ELSE array_to_string(
                [chr(if(encoding = 'cp1251', {_CP1251_CODES}[code + 1], code))
                    FOR code IN [CAST('0x' || pair AS INT) FOR pair IN regexp_extract_all(content, '..')]],
                        '') END AS text
        FROM (SELECT {_LINE}, regexp_replace(hex(line_bytes)[if(has_bom, 7, 1):], '0D$', '') AS content
            FROM marked_lines)
        JOIN encodings USING ({_FILE}) WHERE content <> ''""",
    "split_lines": f"""
        SELECT {_LINE}, line_no = min(line_no) OVER (PARTITION BY {_FILE}) AS is_header,
            [replace(parts[1], '""', '"') || parts[2] FOR parts IN list_zip(
                [coalesce(inside, '') FOR inside IN regexp_extract_all(separator || text, pattern, 1)],
                regexp_extract_all(separator || text, pattern, 2))] AS texts
        FROM (SELECT *, separator || '(?:"((?:[^"]|"")*)"?)?([^' || separator || ']*)' AS pattern
            FROM decoded_lines)""",
    "headers": f"SELECT {_LINE}, [lower(name) FOR name IN texts] AS names FROM split_lines WHERE is_header",
    "text_records": f"""
        SELECT {_FILE}, r.line_no, names, [nullif(text, '') FOR text IN list_resize(texts, len(names))] AS fields,
            len(texts) > len(names) AS surplus
        FROM split_lines r JOIN headers USING ({_FILE}) WHERE NOT is_header""",
    "cells": rf"""
        SELECT *, regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare,
            CASE WHEN contains(bare, '0000') THEN NULL
                WHEN regexp_full_match(bare, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(bare AS DATE)
                WHEN regexp_full_match(bare, '\d\d(-\d\d-|\.\d\d\.)\d{{4}}')
                    THEN TRY_CAST(concat_ws('-', bare[7:10], bare[4:5], bare[1:2]) AS DATE) END AS as_date
        FROM (
            SELECT {_LINE}, surplus, generate_subscripts(names, 1) AS field_no, unnest(names) AS name,
                unnest(fields) AS text
            FROM text_records)""",
    "typed_cells": f"""
        SELECT *, if(clipped, left(text, max_length), text) AS as_text,
            nullif(regexp_extract(text, '^[ \\t]*({_NUMBER})[ \\t]*$', 1), '') AS number,
            TRY_CAST(number AS DOUBLE) AS as_double, TRY_CAST(number AS DECIMAL(28,8)) AS as_decimal,
            CASE kind WHEN 'double' THEN isfinite(as_double)
                WHEN 'int' THEN TRY_CAST(as_decimal AS INT) = TRY_CAST(number AS DECIMAL(38,19))
                WHEN 'bigint' THEN TRY_CAST(as_decimal AS BIGINT) = TRY_CAST(number AS DECIMAL(38,19))
                WHEN 'decimal(23,8)' THEN TRY_CAST(as_decimal AS DECIMAL(23,8)) IS NOT NULL ELSE true END AS fits
        FROM cells JOIN declared USING (table_name, name)""",
    "bad_headers": f"""
        SELECT {_LINE}, 'bad_header' AS reason FROM headers h, LATERAL (
            SELECT count(*) FILTER (list_contains(names, name)) AS known,
                count(*) FILTER (required AND NOT list_contains(names, name)) AS lacking
            FROM declared d WHERE d.table_name = h.table_name)
        WHERE known < len(names) OR lacking > 0""",
    "faulty_lines": f"""
        SELECT {_LINE},
            CASE WHEN bool_or(surplus) THEN 'surplus_fields'
                WHEN bool_or(text IS NOT NULL AND fits IS NOT TRUE) THEN 'bad_number'
                WHEN bool_or(required AND (text IS NULL OR kind = 'date' AND as_date IS NULL)) THEN 'missing_value'
                WHEN bool_or(length(as_text) > max_length) THEN 'too_long' END AS reason
        FROM typed_cells ANTI JOIN bad_headers USING ({_FILE}) GROUP BY {_LINE} HAVING reason IS NOT NULL
        UNION ALL
        SELECT * FROM bad_headers""",
    "accepted": "SELECT table_name, batch_no FROM extract_lines EXCEPT SELECT table_name, batch_no FROM faulty_lines",
    **{f"{table.name}_records": _records(table) for table in schemas.DELIVERED_TABLES},
    **{
        f"loaded_{table.name}": _loaded_table_sql(table, table.name)
        for table in _STORED
    },
}

EXTRACT_ENCODINGS = build_query("SELECT * FROM encodings", VIEWS)
EXTRACT_RECORDS = build_query("SELECT * FROM text_records", VIEWS)
NORMALIZE_DATES = build_query(
    f"""
    SELECT {_LINE}, CAST(field_no AS INT) AS field_no, name AS column_name, text AS raw_text, as_date AS parsed_date
    FROM cells WHERE contains(name, 'date')""",
    VIEWS,
)
VALIDATE_EXTRACTS = build_query("SELECT * FROM faulty_lines", VIEWS)
IMPORT_FORM_101 = build_query(_loaded_table_sql(schemas.FORM_101_COPY), VIEWS)
RELOAD_POSTINGS = build_query("SELECT * FROM loaded_ft_posting_f", VIEWS)
UPSERT_ACCOUNTS = build_query("SELECT * FROM loaded_md_account_d", VIEWS)
UPSERT_BALANCES = build_query("SELECT * FROM loaded_ft_balance_f", VIEWS)
UPSERT_EXCHANGE_RATES = build_query("SELECT * FROM loaded_md_exchange_rate_d", VIEWS)
UPSERT_CURRENCIES = build_query("SELECT * FROM loaded_md_currency_d", VIEWS)
UPSERT_LEDGER_ACCOUNTS = build_query("SELECT * FROM loaded_md_ledger_account_s", VIEWS)
RELOAD_PRODUCTS = build_query("SELECT * FROM loaded_rd_product", VIEWS)
REPLACE_DEAL_DATES = build_query("SELECT * FROM loaded_rd_deal_info", VIEWS)
LOAD_DETAIL_LAYER = build_query(outcomes(schemas.DETAIL_TABLES), VIEWS)
RELOAD_LOAN_SOURCES = build_query(outcomes(schemas.LOAN_SOURCES), VIEWS)
DEAL_CSV_ROUNDTRIP = """
    SELECT * REPLACE (
        nullif(deal_num, '') AS deal_num, nullif(deal_name, '') AS deal_name, nullif(deal_type_cd, '') AS deal_type_cd)
    FROM rd_deal_info WHERE effective_from_date IS NOT NULL"""
REPAIR_LOAN_MART = build_query(
    _with_loaded_tables(loans_sql.REFRESH_LOAN_HOLIDAY_INFO), VIEWS
)

MONTH_CLOSE = build_query(
    "SELECT * FROM january_report",
    VIEWS | {name: _with_loaded_tables(sql) for name, sql in reports_sql.VIEWS.items()},
)

RESTATE_CORRECTED_RATES = build_query(
    f"""
    SELECT o.on_date, o.account_rk, a.currency_rk, o.credit_amount_rub AS old_credit_amount_rub,
        o.debet_amount_rub AS old_debet_amount_rub, n.credit_amount_rub, n.debet_amount_rub
    FROM turnover o JOIN ({turnover_sql("ft_posting_f", "loaded_md_exchange_rate_d")}) n USING (on_date, account_rk),
        {version_in_force_sql("md_account_d", "account_rk", "o.account_rk", "o.on_date")} a
    WHERE o.credit_amount_rub <> n.credit_amount_rub OR o.debet_amount_rub <> n.debet_amount_rub""",
    VIEWS | ledger_sql.VIEWS,
)

_SIDE_BY_SIDE = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, effective_from_date, effective_to_date, {is_stored} AS is_stored FROM {relation}"
    for table in schemas.LOAN_SOURCES
    for is_stored, relation in (
        (True, table.name),
        (False, f"({_loaded_table_sql(table)})"),
    )
)

COMPARE_PERIODS = build_query(
    f"""
    SELECT table_name, effective_from_date, effective_to_date, count(*) FILTER (is_stored) AS stored_rows,
        count(*) FILTER (NOT is_stored) AS delivered_rows,
        CASE WHEN stored_rows = 0 THEN 'absent' WHEN delivered_rows = 0 THEN 'undelivered'
            ELSE ['short', 'equal', 'surplus'][sign(stored_rows - delivered_rows) + 2] END AS verdict
    FROM ({_SIDE_BY_SIDE}) GROUP BY table_name, effective_from_date, effective_to_date""",
    VIEWS,
)

_SAME_VERSION = "d.deal_rk IS NOT DISTINCT FROM v.deal_rk AND d.effective_from_date = v.effective_from_date"

DEAL_EXTRACT_DIFF = build_query(
    f"""
    SELECT deal_rk, effective_from_date,
        CASE WHEN stored_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
        stored_rows, new_rows
    FROM (
        SELECT DISTINCT deal_rk, effective_from_date FROM (
            (SELECT * FROM rd_deal_info EXCEPT ALL SELECT * FROM loaded_rd_deal_info)
            UNION ALL
            (SELECT * FROM loaded_rd_deal_info EXCEPT ALL SELECT * FROM rd_deal_info))) v,
    LATERAL (SELECT count(*) AS stored_rows FROM rd_deal_info d WHERE {_SAME_VERSION}),
    LATERAL (SELECT count(*) AS new_rows FROM loaded_rd_deal_info d WHERE {_SAME_VERSION})""",
    VIEWS,
)
