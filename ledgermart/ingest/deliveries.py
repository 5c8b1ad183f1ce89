"""Validate deliveries and parse the accepted ones into typed records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.parsing import parse_date, to_number
from ledgermart.functions.sql import columns, literal, is_in
from ledgermart.ingest.multiline import join_quoted_lines
from ledgermart.ingest.records import DELIVERY_KEYS, FILE_KEYS, LINE_KEYS, split_records
from ledgermart.ingest.validation import (
    validate_headers,
    validate_fields,
    find_header_errors,
    find_unclosed_quotes,
    rejection_reason_expr,
)
from ledgermart.operators.frames import add_optimization_barrier, union_all
from ledgermart.schemas import DATE, TEXT, Field, Table
from ledgermart.sources.inbox import read_inbox
from ledgermart.sources.scratch import materialize

RECORD_ORDER = "struct(batch_no, file_no, line_no)"
# Validation statuses, in order of precedence.
ABSENT = "absent"
EMPTY = "empty"
FAULTY = "faulty"
LOADED = "loaded"


def given(name: str) -> str:
    """Return the name of the flag column indicating whether a record's source file has the column ``name``."""
    return f"has_{name}"


@dataclass(frozen=True, order=True)
class ValidationResult:
    """A delivery's validation status (``kind``) and ``error``, if rejected. One invalid line rejects the delivery."""

    table_name: str
    batch_no: int
    records: int
    kind: str
    error: str | None


@dataclass(frozen=True)
class LandingZone:
    """A directory of input files and its ingestion settings.

    Each ``required`` table must have a delivery in every batch, with a header in each file. The expected batches are
    those found for any table plus those listed in ``batches``. ``multiline`` allows line breaks in quoted fields.
    """

    folder: str
    required: Collection[Table] = ()
    batches: Collection[int] = ()
    multiline: bool = False

    def read(self, spark: SparkSession, tables: Sequence[Table]) -> Deliveries:
        lines_df = read_inbox(spark, self.folder, tables)
        return Deliveries(
            join_quoted_lines(lines_df) if self.multiline else lines_df,
            self.required,
            self.batches,
        )


class Deliveries:
    """Deliveries backed by a DataFrame of raw lines; see ``LandingZone``. Headers are read once, on construction."""

    def __init__(
        self,
        lines_df: DataFrame,
        required: Collection[Table] = (),
        batches: Collection[int] = (),
    ) -> None:
        self._lines = lines_df
        self._files = materialize(validate_headers(lines_df))
        self._required = [table.name for table in required]
        self._batches = batches

    def faulty_lines(self) -> DataFrame:
        """Return every line that fails validation, with its highest-priority rejection ``reason``."""
        field_checks_df = validate_fields(self._lines, self._files).drop("position")
        checks_df = union_all(
            [
                field_checks_df,
                find_header_errors(self._files),
                find_unclosed_quotes(self._lines),
            ]
        )
        return (
            checks_df.filter("fault IS NOT NULL")
            .groupBy(*LINE_KEYS)
            .agg(*columns(f"{rejection_reason_expr('min(fault)')} AS reason"))
        )

    def verdicts(self, table: Table) -> list[ValidationResult]:
        """Return ``table``'s validation results in batch order. The first call validates all tables in one scan."""
        results_by_batch = {
            result.batch_no: result
            for result in self._all_verdicts
            if result.table_name == table.name
        }
        if table.name in self._required:
            for batch_no in {
                *self._batches,
                *(result.batch_no for result in self._all_verdicts),
            } or [0]:
                results_by_batch.setdefault(
                    batch_no,
                    ValidationResult(
                        table.name, batch_no, 0, ABSENT, "no file was delivered"
                    ),
                )
        return sorted(results_by_batch.values())

    def accepted(self, table: Table) -> list[ValidationResult]:
        return [result for result in self.verdicts(table) if not result.error]

    @cached_property
    def _all_verdicts(self) -> list[ValidationResult]:
        file_stats_df = (
            validate_fields(self._lines, self._files)
            .filter("position = 0 OR fault IS NOT NULL")
            .groupBy(*FILE_KEYS, "fault")
            .agg(
                *columns(
                    "min(line_no) AS line_no",
                    "count(fault) AS faults",
                    "count_if(position = 0) AS records",
                )
            )
        )
        line_checks_df = find_header_errors(self._files).unionByName(
            find_unclosed_quotes(self._lines)
        )
        is_empty = f"NOT has_bytes OR header_no IS NULL AND {is_in('table_name', self._required)}"
        check_dfs = [
            file_stats_df,
            line_checks_df.selectExpr(
                "*", "int(fault IS NOT NULL) AS faults", "0 AS records"
            ),
            self._files.filter(is_empty).selectExpr(
                *DELIVERY_KEYS, "file_no AS empty_file"
            ),
        ]
        first_error_expr = (
            "min(if(fault IS NULL, NULL, struct(file_no, line_no, fault))) AS first"
        )
        summary_df = (
            union_all(check_dfs)
            .groupBy(*DELIVERY_KEYS)
            .agg(
                *columns(
                    "sum(records) AS records",
                    "sum(faults) AS faults",
                    "min(empty_file) AS empty_file",
                    first_error_expr,
                )
            )
        )
        status_expr = f"CASE WHEN empty_file IS NOT NULL THEN '{EMPTY}' WHEN faults > 0 THEN '{FAULTY}' ELSE '{LOADED}' END"
        error_expr = f"""coalesce(
            concat('file ', empty_file, ' is empty'),
            concat(faults, ' fault(s), the first in line ', first.line_no, ' of file ', first.file_no, ': ',
                {rejection_reason_expr("first.fault")}))"""
        return sorted(
            ValidationResult(*row)
            for row in summary_df.selectExpr(
                *DELIVERY_KEYS, "records", status_expr, error_expr
            ).collect()
        )

    def records(self, table: Table, results: list[ValidationResult]) -> DataFrame:
        """Parse accepted deliveries into ``table``'s schema, with source positions and column presence flags."""
        delivery_filter = f"table_name = {literal(table.name)} AND {is_in('batch_no', [result.batch_no for result in results])}"
        files_df = self._files.filter(delivery_filter).selectExpr(
            *FILE_KEYS,
            "encoding",
            "header_no",
            *(
                f"int(array_position(names, '{name}')) - 1 AS at_{name}"
                for name in table.columns
            ),
        )
        raw_df = split_records(
            self._lines.filter(delivery_filter), files_df
        ).selectExpr(
            *LINE_KEYS[1:],
            *(f"nullif(get(texts, at_{name}), '') AS {name}" for name in table.columns),
            *(f"at_{name} >= 0 AS {given(name)}" for name in table.columns),
        )
        return add_optimization_barrier(raw_df).selectExpr(
            *LINE_KEYS[1:],
            *(f"{_cast_field(field)} AS {field.name}" for field in table.fields),
            *map(given, table.columns),
        )


def _cast_field(field: Field) -> str:
    if field.type == DATE:
        return parse_date(field.name)
    if field.type == TEXT:
        return (
            f"left({field.name}, {field.max_length})" if field.clipped else field.name
        )
    return to_number(field.name, field.sql_type)
