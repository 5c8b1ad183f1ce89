"""Validate input files against their table schemas.

Rules are attached to each file's header as a column, so one expression validates all tables in a single scan.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from ledgermart.functions.parsing import fits, is_number, parse_date
from ledgermart.functions.sql import array_literal, literal
from ledgermart.ingest.records import (
    FILE_KEYS,
    LINE_KEYS,
    read_file_headers,
    is_multiline,
    split_records,
)
from ledgermart.operators.frames import add_optimization_barrier
from ledgermart.schemas import AMOUNT, BIGINT, DELIVERED_TABLES, DOUBLE, INT

# Listed in priority order: only the first reason that applies to a line is reported.
REJECTION_REASONS = (
    "unclosed_quote",
    "bad_header",
    "surplus_fields",
    "bad_number",
    "missing_value",
    "too_long",
)

_NUMBER_TYPES = [
    data_type.simpleString() for data_type in (BIGINT, DOUBLE, INT, AMOUNT)
]
_RULES_TYPE = (
    "map<string, map<string, struct<type: string, required: boolean, max_length: int>>>"
)


def validate_headers(lines_df: DataFrame) -> DataFrame:
    """Return the output of ``read_file_headers`` with per-column validation ``rules`` and a ``bad_header`` flag.

    A header is invalid if its table is unknown, a column is unknown or duplicated, or a required column is missing.
    """
    rules_by_table = {
        table.name: {
            field.name: {
                "type": field.sql_type,
                "required": field.required,
                "max_length": None if field.clipped else field.max_length,
            }
            for field in table.delivered_fields
        }
        for table in DELIVERED_TABLES
    }
    is_valid = """size(array_intersect(names, map_keys(target))) = size(names)
        AND forall(map_entries(target), field -> NOT field.value.required OR array_contains(names, field.key))"""
    return (
        read_file_headers(lines_df)
        .selectExpr(
            "*",
            f"from_json({literal(json.dumps(rules_by_table))}, '{_RULES_TYPE}')[table_name] AS target",
        )
        .selectExpr(
            "* EXCEPT (target)",
            "transform(names, name -> target[name]) AS rules",
            f"names IS NOT NULL AND ({is_valid}) IS NOT TRUE AS bad_header",
        )
    )


def validate_fields(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per record and header ``position``, with an error code in ``fault`` or null if there is none.

    Error codes are indexes into ``REJECTION_REASONS``. Records in files with an invalid header are not validated.
    """
    fields_df = (
        split_records(lines_df, files_df.drop("names"))
        .selectExpr("*", "posexplode(rules) AS (position, rule)")
        .selectExpr("*", "nullif(get(texts, position), '') AS text")
    )
    return add_optimization_barrier(
        fields_df.selectExpr(*LINE_KEYS, "position", f"{_field_error_expr()} AS fault")
    )


def find_header_errors(files_df: DataFrame) -> DataFrame:
    error_expr = (
        f"if(bad_header, {REJECTION_REASONS.index('bad_header')}, NULL) AS fault"
    )
    return files_df.selectExpr(*FILE_KEYS, "header_no AS line_no", error_expr)


def find_unclosed_quotes(lines_df: DataFrame) -> DataFrame:
    """Return the records with an unclosed quote at end of file."""
    unclosed_df = lines_df.filter("unclosed" if is_multiline(lines_df) else "false")
    return unclosed_df.selectExpr(
        *LINE_KEYS, f"{REJECTION_REASONS.index('unclosed_quote')} AS fault"
    )


def rejection_reason_expr(error_code: str) -> str:
    return f"get({array_literal(REJECTION_REASONS)}, {error_code})"


def _field_error_expr() -> str:
    *_, surplus_fields, bad_number, missing_value, too_long = range(
        len(REJECTION_REASONS)
    )
    return f"""CASE
        WHEN bad_header THEN NULL
        WHEN size(texts) > size(rules) THEN {surplus_fields}
        WHEN text IS NULL THEN if(rule.required, {missing_value}, NULL)
        WHEN rule.type = 'string' THEN if(length(text) > rule.max_length, {too_long}, NULL)
        WHEN rule.type = 'date' THEN if(rule.required AND {parse_date("text")} IS NULL, {missing_value}, NULL)
        WHEN NOT {is_number("text")} THEN {bad_number}
        {" ".join(f"WHEN rule.type = '{t}' AND NOT {fits('text', t)} THEN {bad_number}" for t in _NUMBER_TYPES)}
    END"""
