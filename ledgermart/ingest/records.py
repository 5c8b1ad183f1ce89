"""Encoding detection, header parsing and field splitting for input files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermart.functions.csv_text import (
    BOM,
    CP1251_UNDEFINED_BYTE,
    decode_bytes,
    lower_case,
    split_line,
    strip_bom,
    strip_carriage_return,
)
from ledgermart.functions.parsing import parse_date
from ledgermart.functions.sql import columns, literal
from ledgermart.operators.joins import lookup
from ledgermart.sources.scratch import materialize, materialize_measured

DELIVERY_KEYS = ["table_name", "batch_no"]
FILE_KEYS = [*DELIVERY_KEYS, "file_no"]
LINE_KEYS = [*FILE_KEYS, "line_no"]

_ENCODING_EXPR = f"""CASE
    WHEN bool_and(is_valid_utf8(string(line_bytes))) THEN 'utf-8'
    WHEN bool_or(contains(line_bytes, {CP1251_UNDEFINED_BYTE})) THEN 'latin1'
    ELSE 'cp1251'
END AS encoding"""
# Ledger extracts are semicolon-delimited; all other files are comma-delimited.
_SEMICOLON_PREFIXES = ("ft_", "md_")


def detect_file_encodings(lines_df: DataFrame) -> DataFrame:
    """Detect each file's encoding as the first of UTF-8, Windows-1251 and Latin-1 that decodes all its lines."""
    has_bom_expr = f"min(if(startswith(line_bytes, {BOM}), line_no, NULL)) <=> min(line_no) AS has_bom"
    return lines_df.groupBy(*FILE_KEYS).agg(
        *columns(_ENCODING_EXPR, has_bom_expr, "count(*) AS n_lines")
    )


def read_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``encoding``, header line number (``header_no``) and lowercased column ``names``.

    The header is the first non-empty line; if there is none, ``header_no`` and ``names`` are null.
    ``has_bytes`` is false for a zero-byte file.
    """
    content_df = lines_df.selectExpr(
        *LINE_KEYS, "line_bytes", f"{strip_carriage_return('line_bytes')} AS content"
    )
    file_stats_df = content_df.groupBy(*FILE_KEYS).agg(
        *columns(
            _ENCODING_EXPR,
            "count(line_bytes) > 0 AS has_bytes",
            "min(line_no) AS first_no",
            f"min(if(content NOT IN (X'', {BOM}), line_no, NULL)) AS first_text",
            f"min(if(content = {BOM}, line_no, NULL)) AS first_mark",
        )
    )
    # Strip a BOM only at the start of the file; anywhere else, treat it as data.
    header_no_expr = (
        "least(first_text, if(first_mark > first_no, first_mark, NULL)) AS line_no"
    )
    files_df, metrics = materialize_measured(
        file_stats_df.selectExpr("*", header_no_expr), "max(line_no) AS header_no"
    )
    candidates_df = content_df.filter(f"line_no <= {literal(metrics['header_no'])}")
    content_expr = f"if(line_no = first_no, {strip_bom('content')}, content) AS content"
    metadata_cols = *FILE_KEYS, "encoding", "has_bytes"
    headers_df = files_df.join(candidates_df, LINE_KEYS, "left").selectExpr(
        *metadata_cols, "line_no AS header_no", content_expr
    )
    names_expr = f"transform(texts, name -> {lower_case('name')}) AS names"
    return _split_fields(headers_df, is_multiline(lines_df)).selectExpr(
        *metadata_cols, "header_no", names_expr
    )


def split_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join data lines to their file metadata and split their fields into the ``texts`` array.

    ``files_df`` must have ``encoding`` and ``header_no``, and should be materialized so that its size is known.
    """
    content_df = lines_df.filter("line_bytes NOT IN (X'', X'0D')").selectExpr(
        *LINE_KEYS, f"{strip_carriage_return('line_bytes')} AS content"
    )
    return _split_fields(
        lookup(content_df, files_df, FILE_KEYS, "inner", "line_no > header_no"),
        is_multiline(lines_df),
    )


def parse_text_records(lines_df: DataFrame) -> DataFrame:
    """Parse each record into ``fields`` aligned with the header ``names``. Empty or missing values become null."""
    is_complete = "size(texts) = size(names) AND NOT array_contains(texts, '')"
    padded_expr = (
        "transform(names, (name, i) -> if(get(texts, i) <> '', get(texts, i), NULL))"
    )
    fields_expr = f"if({is_complete}, texts, {padded_expr}) AS fields"
    records_df = split_records(lines_df, materialize(read_file_headers(lines_df)))
    return records_df.selectExpr(
        *LINE_KEYS, "names", fields_expr, "size(texts) > size(names) AS surplus"
    )


def normalized_dates(lines_df: DataFrame) -> DataFrame:
    """Return the ``raw_text`` and ``parsed_date`` of every field whose column name contains 'date'."""
    indexed_names_expr = (
        "transform(names, (name, i) -> struct(i + 1 AS field_no, name AS column_name))"
    )
    files_df = read_file_headers(lines_df).selectExpr(
        *FILE_KEYS,
        "encoding",
        "header_no",
        f"filter({indexed_names_expr}, f -> contains(f.column_name, 'date')) AS date_fields",
    )
    return (
        split_records(lines_df, materialize(files_df))
        .selectExpr(*LINE_KEYS, "inline(date_fields)", "texts")
        .selectExpr(
            *LINE_KEYS,
            "field_no",
            "column_name",
            "nullif(get(texts, field_no - 1), '') AS raw_text",
        )
        .selectExpr("*", f"{parse_date('raw_text')} AS parsed_date")
    )


def is_multiline(lines_df: DataFrame) -> bool:
    """Return whether ``lines_df`` was produced by ``join_quoted_lines`` and may contain embedded newlines."""
    return "unclosed" in lines_df.columns


def by_separator(build_expr: Callable[[str], str]) -> str:
    """Build a conditional expression that applies ``build_expr`` with the separator of each row's table."""
    uses_semicolon = " OR ".join(
        f"startswith(table_name, '{prefix}')" for prefix in _SEMICOLON_PREFIXES
    )
    return f"if({uses_semicolon}, {build_expr(';')}, {build_expr(',')})"


def _split_fields(rows: DataFrame, multiline: bool) -> DataFrame:
    """Decode and split the binary ``content`` column, replacing it with the ``texts`` array."""
    fields_expr = f"{by_separator(lambda separator: split_line('text', separator, multiline))} AS texts"
    decoded_df = rows.selectExpr("*", f"{decode_bytes('content', 'encoding')} AS text")
    return decoded_df.selectExpr("* EXCEPT (content, text)", fields_expr)
