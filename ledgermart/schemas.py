"""Warehouse table definitions: columns, keys, partitioning and validation rules for input files.

Column names keep the source system's spellings: ``debet`` is debit, ``reduced_cource`` is an
exchange rate and ``_rk`` marks a surrogate key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT = StringType()
BINARY = BinaryType()
AMOUNT = DecimalType(23, 8)


class LoadMode(Enum):
    """How a validated batch is written to its target table."""

    UPSERT = "merges its records by key"
    RELOAD = "replaces the whole table"
    REPLACE_PARTITIONS = "replaces the partitions that occur in it"


@dataclass(frozen=True)
class Field:
    """A column definition. Attributes after ``type`` apply only to input files; stored rows are not validated."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    clipped: bool = False
    default: int | None = None
    delivered: bool = True

    @property
    def sql_type(self) -> str:
        return self.type.simpleString()


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. ``load`` is set for tables ingested from CSV."""

    namespace: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    load: LoadMode | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def delivered_fields(self) -> list[Field]:
        return [field for field in self.fields if field.delivered]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _make_fields(names: str, data_type: DataType, **field_options) -> list[Field]:
    return [Field(name, data_type, **field_options) for name in names.split()]


POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        *_make_fields("credit_account_rk debet_account_rk", BIGINT, required=True),
        *_make_fields("credit_amount debet_amount", DOUBLE),
        Field("load_date", DATE, delivered=False),
    ),
    partition_by=("oper_date",),
    load=LoadMode.RELOAD,
)

REPORTED_BALANCES = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", DOUBLE),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
    load=LoadMode.UPSERT,
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        *_make_fields("data_actual_date data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, max_length=20),
        Field("char_type", TEXT, required=True, max_length=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    load=LoadMode.UPSERT,
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        *_make_fields("currency_code code_iso_char", TEXT, max_length=3, clipped=True),
    ),
    key=("currency_rk", "data_actual_date"),
    load=LoadMode.UPSERT,
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", DOUBLE),
        Field("code_iso_num", TEXT, max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    load=LoadMode.UPSERT,
)

CHART_OF_ACCOUNTS = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, max_length=1),
        Field("chapter_name", TEXT, max_length=16),
        Field("section_number", INT),
        Field("section_name", TEXT, max_length=22),
        Field("subsection_name", TEXT, max_length=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, max_length=47),
        Field("ledger_account", BIGINT, required=True),
        Field("ledger_account_name", TEXT, max_length=153),
        Field("characteristic", TEXT, max_length=1),
        *_make_fields("is_resident is_reserve is_reserved is_loan", INT, default=0),
        *_make_fields("is_reserved_assets is_overdue is_interest", INT, default=0),
        Field("pair_account", TEXT, max_length=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT, default=0),
        *_make_fields(
            "min_term min_term_measure max_term max_term_measure", TEXT, max_length=1
        ),
        *_make_fields(
            "ledger_acc_full_name_translit is_revaluation is_correct",
            TEXT,
            max_length=1,
        ),
    ),
    key=("ledger_account", "start_date"),
    load=LoadMode.UPSERT,
)

DEALS = Table(
    "rd",
    "rd_deal_info",
    (
        Field("deal_rk", BIGINT),
        *_make_fields("deal_num deal_name", TEXT),
        Field("deal_sum", AMOUNT),
        *_make_fields("client_rk account_rk agreement_rk", BIGINT),
        Field("deal_start_date", DATE),
        *_make_fields("department_rk product_rk", BIGINT),
        Field("deal_type_cd", TEXT),
        Field("effective_from_date", DATE, required=True),
        Field("effective_to_date", DATE),
    ),
    key=("deal_rk", "effective_from_date"),
    partition_by=("effective_from_date",),
    load=LoadMode.REPLACE_PARTITIONS,
)

_HOLIDAY_TERMS = (
    Field("loan_holiday_type_cd", TEXT),
    *_make_fields(
        "loan_holiday_start_date loan_holiday_finish_date loan_holiday_fact_finish_date",
        DATE,
    ),
    Field("loan_holiday_finish_flg", BOOLEAN),
    Field("loan_holiday_last_possible_date", DATE),
)
_EFFECTIVE_PERIOD = _make_fields("effective_from_date effective_to_date", DATE)

HOLIDAYS = Table(
    "rd",
    "rd_loan_holiday",
    (Field("deal_rk", BIGINT), *_HOLIDAY_TERMS, *_EFFECTIVE_PERIOD),
    key=("deal_rk", "effective_from_date"),
)

PRODUCTS = Table(
    "rd",
    "rd_product",
    (Field("product_rk", BIGINT), Field("product_name", TEXT), *_EFFECTIVE_PERIOD),
    key=("product_rk", "effective_from_date"),
    load=LoadMode.RELOAD,
)

CLIENTS = Table(
    "dm",
    "dm_client",
    (
        *_make_fields("row_no client_rk", BIGINT),
        *_EFFECTIVE_PERIOD,
        *_make_fields("client_id card_type_code counterparty_type_cd", TEXT),
        Field("black_list_flag", BOOLEAN),
        Field("client_open_dttm", TIMESTAMP),
        *_make_fields("bankruptcy_rk account_rk address_rk department_rk", BIGINT),
    ),
    key=("client_rk", "effective_from_date"),
)

CLIENT_HISTORY = Table(
    "dm",
    "dm_client_history",
    (*CLIENTS.fields, Field("repaired", BOOLEAN)),
    key=CLIENTS.key,
)

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        *(Field(name, AMOUNT) for name in TURNOVER_AMOUNTS),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        *_make_fields("balance_out balance_out_rub", AMOUNT),
        Field("run_no", INT),
    ),
    key=("on_date", "account_rk"),
    partition_by=("on_date",),
)

FORM_101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in FORM_101_FIGURES
    for suffix in ("rub", "val", "total")
)

FORM_101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        *_make_fields("from_date to_date", DATE),
        Field("chapter", TEXT, max_length=1),
        Field("ledger_account", TEXT, max_length=5),
        Field("characteristic", TEXT, max_length=1),
        *(
            Field(prefix + measure, AMOUNT)
            for measure in FORM_101_MEASURES
            for prefix in ("", "r_")
        ),
    ),
    key=("from_date", "to_date", "ledger_account", "characteristic"),
    partition_by=("from_date", "to_date"),
)

FORM_101_COPY = replace(
    FORM_101, name="dm_f101_round_f_v2", load=LoadMode.REPLACE_PARTITIONS
)

LOAN_MART = Table(
    "dm",
    "dm_loan_holiday_info",
    (
        Field("deal_rk", BIGINT),
        *_EFFECTIVE_PERIOD,
        *_make_fields(
            "agreement_rk client_rk account_rk department_rk product_rk", BIGINT
        ),
        *_make_fields("product_name deal_type_cd", TEXT),
        Field("deal_start_date", DATE),
        *_make_fields("deal_name deal_number", TEXT),
        Field("deal_sum", AMOUNT),
        *_HOLIDAY_TERMS,
        Field("deal_from_date", DATE),
    ),
    key=("deal_rk", "deal_from_date"),
    partition_by=("deal_from_date",),
)

RUN_LOG = Table(
    "logs",
    "data_load_logs",
    (
        Field("id", BIGINT),
        Field("task_name", TEXT),
        *_make_fields("start_time end_time", TIMESTAMP),
        Field("status", TEXT),
        Field("rows_processed", BIGINT),
        Field("error_message", TEXT),
        Field("duration_seconds", INT),
    ),
    key=("id",),
)

CURRENT_BALANCES = Table(
    "dm",
    "dm_account_balance_current",
    tuple(field for field in BALANCES.fields if field.name != "run_no"),
    key=BALANCES.key,
    partition_by=("on_date",),
)

CURRENT_CLIENTS = Table(
    "dm",
    "dm_client_current",
    (*CLIENTS.fields, Field("copies", BIGINT), Field("from_quarter", DATE)),
    key=CLIENTS.key,
    partition_by=("from_quarter",),
)

HOURLY_RUNS = Table(
    "logs",
    "hourly_runs",
    (
        Field("hour_start", TIMESTAMP),
        *_make_fields("runs failed unfinished rows_processed", BIGINT),
        Field("last_failed_task", TEXT),
    ),
    key=("hour_start",),
)

LOAN_GAPS = Table(
    "logs",
    "loan_period_gaps",
    (
        Field("found_at", TIMESTAMP),
        Field("table_name", TEXT),
        *_EFFECTIVE_PERIOD,
        *_make_fields("stored_rows delivered_rows", BIGINT),
        Field("verdict", TEXT),
    ),
)

EXTRACT_LINES = Table(
    "landing",
    "extract_lines",
    (
        Field("table_name", TEXT),
        *_make_fields("batch_no file_no line_no", BIGINT),
        Field("line_bytes", BINARY),
    ),
    key=("table_name", "batch_no", "file_no", "line_no"),
)

DETAIL_TABLES = (
    POSTINGS,
    REPORTED_BALANCES,
    ACCOUNTS,
    CURRENCIES,
    RATES,
    CHART_OF_ACCOUNTS,
)
LOAN_SOURCES = (DEALS, PRODUCTS)
DELIVERED_TABLES = (*DETAIL_TABLES, *LOAN_SOURCES, FORM_101_COPY)
MARTS = (
    TURNOVER,
    BALANCES,
    FORM_101,
    LOAN_MART,
    CLIENT_HISTORY,
    CURRENT_BALANCES,
    CURRENT_CLIENTS,
)
LOGS = (RUN_LOG, HOURLY_RUNS, LOAN_GAPS)
TABLES = {
    table.name: table for table in (*DELIVERED_TABLES, HOLIDAYS, CLIENTS, *MARTS, *LOGS)
}
