"""A line-by-line reference loader in plain Python, used to verify the Spark loads."""

import codecs
import csv
import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from ledgermart import schemas
from ledgermart.schemas import LoadMode
from tests.helpers import read_table

TARGET_TABLES = {table.name: table for table in schemas.DELIVERED_TABLES}
ERROR_PRECEDENCE = ["bad_number", "missing_value", "too_long"]


class FieldValidationError(Exception):
    pass


def parse_date(text):
    text = (text or "").strip()
    for date_format in ("%Y-%m-%d", "%d.%m.%Y", "%d-%m-%Y"):
        try:
            if re.fullmatch("[0-9.-]{10}", text):
                return datetime.strptime(text, date_format).date()
        except ValueError:
            pass
    return None


def parse_number(text, field):
    text = text.strip(" \t")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise FieldValidationError("bad_number")
    if field.type == schemas.DOUBLE:
        if math.isinf(float(text)):
            raise FieldValidationError("bad_number")
        return float(text)
    value = Decimal(text)
    if value.copy_abs() < 10**19:
        if field.type == schemas.AMOUNT:
            value = value.quantize(Decimal("1e-8"), ROUND_HALF_UP, Context(prec=40))
            if value.copy_abs() < 10**15:
                return value
        else:
            limit = 2**63 if field.type == schemas.BIGINT else 2**31
            if value == value.to_integral_value() and -limit <= value < limit:
                return int(value) if value else 0
    raise FieldValidationError("bad_number")


def parse_field(text, field):
    if field.type == schemas.DATE:
        value = parse_date(text)
    elif text is None or field.type == schemas.TEXT:
        value = text and text[: field.max_length if field.clipped else None]
        if value and field.max_length and len(value) > field.max_length:
            raise FieldValidationError("too_long")
    else:
        value = parse_number(text, field)
    if value is None and field.required:
        raise FieldValidationError("missing_value")
    return value


class ExtractFile:
    def __init__(self, key, numbered_lines):
        self.key, self.n_lines = key, len(numbered_lines)
        line_numbers, lines = zip(*sorted(numbered_lines))
        self.has_bom = lines[0].startswith(codecs.BOM_UTF8)
        self.encoding = next(
            name
            for name in ("utf-8", "cp1251", "latin1")
            if _can_decode(b"\n".join(lines), name)
        )
        contents = [
            line.removesuffix(b"\r")
            for line in (lines[0].removeprefix(codecs.BOM_UTF8), *lines[1:])
        ]
        separator = ";" if key[0].startswith(("ft_", "md_")) else ","
        rows = [
            (n, _split_csv_line(line.decode(self.encoding), separator))
            for n, line in zip(line_numbers, contents)
            if line
        ]
        self.header_no, self.names = (
            (rows[0][0], [name.lower() for name in rows[0][1]]) if rows else (None, [])
        )
        num_columns = len(self.names)
        self.records = [
            (
                n,
                [
                    text or None
                    for text in (raw_values + [""] * num_columns)[:num_columns]
                ],
                len(raw_values) > num_columns,
            )
            for n, raw_values in rows[1:]
        ]
        self.faults, self.typed = [], []
        if rows:
            self._judge(TARGET_TABLES.get(key[0]))

    def _judge(self, table):
        fields = (
            {field.name: field for field in table.delivered_fields} if table else {}
        )
        required = {name for name, field in fields.items() if field.required}
        if not required <= set(self.names) <= set(fields) or len(set(self.names)) < len(
            self.names
        ):
            self.faults.append((self.header_no, "bad_header"))
            return
        for line_no, raw_values, has_extra_fields in self.records:
            row, errors = {}, []
            for name, text in zip(self.names, raw_values):
                try:
                    row[name] = parse_field(text, fields[name])
                except FieldValidationError as error:
                    errors.append(str(error))
            if has_extra_fields or errors:
                self.faults.append(
                    (
                        line_no,
                        (
                            "surplus_fields"
                            if has_extra_fields
                            else min(errors, key=ERROR_PRECEDENCE.index)
                        ),
                    )
                )
            self.typed.append(row)


def read_files(data_dir):
    lines_by_file = defaultdict(list)
    for row in read_table(data_dir, schemas.EXTRACT_LINES):
        lines_by_file[row["table_name"], row["batch_no"], row["file_no"]].append(
            (row["line_no"], row["line_bytes"])
        )
    return [ExtractFile(key, lines_by_file[key]) for key in sorted(lines_by_file)]


def load(data_dir, table):
    """Load the table's batches in order and return the final rows and one outcome per batch.

    Each outcome is (table name, batch number, status, record count, row count after the batch).
    """
    rows, outcomes, files_by_batch = read_table(data_dir, table), [], defaultdict(list)
    for file in read_files(data_dir):
        if file.key[0] == table.name:
            files_by_batch[file.key[1]].append(file)
    for batch_no, files in files_by_batch.items():
        failed = any(file.faults for file in files)
        if not failed:
            rows = _apply_records(
                table, rows, [record for file in files for record in file.typed]
            )
        record_count = sum(len(file.records) for file in files)
        outcomes.append(
            (
                table.name,
                batch_no,
                "FAILED" if failed else "SUCCESS",
                record_count,
                len(rows),
            )
        )
    return [tuple(row[name] for name in table.columns) for row in rows], outcomes


def _apply_records(table, rows, records):
    defaults = {field.name: field.default for field in table.fields}

    def get_values(row, columns):
        return tuple(row.get(name) for name in columns)

    if table.load is LoadMode.UPSERT:
        rows_by_key = {get_values(row, table.key): row for row in rows}
        for record in records:
            key = get_values(record, table.key)
            rows_by_key[key] = rows_by_key.get(key, defaults) | record
        return list(rows_by_key.values())
    overwritten_partitions = {
        get_values(record, table.partition_by) for record in records
    }
    retained_rows = (
        []
        if table.load is LoadMode.RELOAD
        else [
            row
            for row in rows
            if get_values(row, table.partition_by) not in overwritten_partitions
        ]
    )
    return retained_rows + [defaults | record for record in records]


def _can_decode(content, encoding):
    try:
        content.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def _split_csv_line(text, separator):
    """Split a line into fields, masking embedded carriage returns so the csv module treats them as data."""
    (fields,) = csv.reader([text.replace("\r", "\uffff")], delimiter=separator)
    return [field.replace("\uffff", "\r") for field in fields]
