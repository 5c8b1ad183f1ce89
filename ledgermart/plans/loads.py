"""Plans that parse, validate and load the delivered files, stored in the data directory as a table of raw lines."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from ledgermart.ingest import records
from ledgermart.ingest.deliveries import Deliveries, LandingZone
from ledgermart.jobs import loads
from ledgermart.jobs.loans import export_deals
from ledgermart.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    DEALS,
    DETAIL_TABLES,
    EXTRACT_LINES,
    FORM_101_COPY,
    LOAN_SOURCES,
    POSTINGS,
    PRODUCTS,
    RATES,
    REPORTED_BALANCES,
    RUN_LOG,
    Table,
)
from ledgermart.sources.database import Database, embedded_database
from ledgermart.sources.inbox import read_inbox, write_inbox
from ledgermart.sources.scratch import materialize, create_scratch_folder
from ledgermart.sources.snapshot import Snapshot
from ledgermart.sources.warehouse import Warehouse


def extract_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the character encoding of each delivered file."""
    return records.detect_file_encodings(Snapshot(spark, data_dir).read(EXTRACT_LINES))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered record into string fields, with column names from its file's header."""
    return records.parse_text_records(Snapshot(spark, data_dir).read(EXTRACT_LINES))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed value of each delivered date field."""
    return records.normalized_dates(Snapshot(spark, data_dir).read(EXTRACT_LINES))


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cause a delivery to fail validation, with the reason for each."""
    return Deliveries(Snapshot(spark, data_dir).read(EXTRACT_LINES)).faulty_lines()


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six detail tables from CSV files and return the outcome of each delivery."""
    input_dir = _restore_csv_files(spark, data_dir, DETAIL_TABLES)
    outcomes = loads.load_detail_layer(
        Warehouse.rehearsal(spark, data_dir), input_dir, skip_faulty=True
    )
    return loads.build_load_report(spark, outcomes)


def reload_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deals and products from CSV files and return the outcome of each delivery."""
    input_dir = _restore_csv_files(spark, data_dir, LOAN_SOURCES)
    outcomes = loads.reload_loan_sources(
        Warehouse.rehearsal(spark, data_dir), input_dir, skip_faulty=True
    )
    return loads.build_load_report(spark, outcomes)


def import_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the delivered report files into an empty copy of the report table and return it."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    loads.import_form_101(
        warehouse,
        _restore_csv_files(spark, data_dir, [FORM_101_COPY]),
        skip_faulty=True,
    )
    return warehouse.read(FORM_101_COPY)


def reload_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the posting table with its latest valid delivery and return the result."""
    return _load_and_read_table(spark, data_dir, POSTINGS).drop("load_date")


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered account versions and return the updated table."""
    return _load_and_read_table(spark, data_dir, ACCOUNTS)


def upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered balances and return the updated table of reported balances."""
    return _load_and_read_table(spark, data_dir, REPORTED_BALANCES)


def upsert_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected exchange rates and return the updated table."""
    return _load_and_read_table(spark, data_dir, RATES)


def upsert_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered currencies, truncating codes to three characters, and return the updated table."""
    return _load_and_read_table(spark, data_dir, CURRENCIES)


def upsert_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the chart of accounts; new accounts get default values for missing columns."""
    return _load_and_read_table(spark, data_dir, CHART_OF_ACCOUNTS)


def reload_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the product table with its latest valid delivery and return the result."""
    return _load_and_read_table(spark, data_dir, PRODUCTS)


def replace_deal_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the deal partitions for the delivered start dates and return the updated table."""
    return _load_and_read_table(spark, data_dir, DEALS)


def deal_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deals to CSV, load them into a new warehouse and return them, preserving line breaks in names."""
    export_dir = create_scratch_folder(spark, "export")
    target_warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    export_deals(Warehouse.rehearsal(spark, data_dir), export_dir)
    loads.load_tables(
        target_warehouse,
        LandingZone(export_dir, required=[DEALS], multiline=True),
        [DEALS],
    )
    return target_warehouse.read(DEALS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ledger and loan deliveries and return a copy of the run log with new entries flagged ``is_new``."""
    warehouse = Warehouse.rehearsal(spark, data_dir)
    previous_log = Snapshot(spark, data_dir).read(RUN_LOG)
    warehouse.append(RUN_LOG, previous_log)
    loads.load_tables(
        warehouse, data_dir, (*DETAIL_TABLES, *LOAN_SOURCES), skip_faulty=True
    )
    run_log = warehouse.read(RUN_LOG).join(
        previous_log.selectExpr("id", "true AS was_there"), "id", "left"
    )
    return run_log.selectExpr(
        "task_name",
        "status",
        "rows_processed",
        "error_message IS NOT NULL AS has_error",
        "was_there IS NULL AS is_new",
        "start_time",
        "end_time",
        "duration_seconds",
    )


def database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = POSTINGS.name,
) -> DataFrame:
    """Append the postings to ``table`` in the database at ``url``, or in an embedded one, and read them back."""
    postings = Snapshot(spark, data_dir).read(POSTINGS).drop("load_date")
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        database.append(table, postings)
        return materialize(database.read(table, "debet_account_rk"))


def _load_and_read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.rehearsal(spark, data_dir)
    loads.load_tables(warehouse, data_dir, [table], skip_faulty=True)
    return warehouse.read(table)


def _restore_csv_files(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> str:
    """Restore the archived deliveries for ``tables`` as CSV files in a scratch directory and return its path."""
    inbox_dir = f"{create_scratch_folder(spark, 'inbox')}/files"
    write_inbox(read_inbox(spark, data_dir, tables), inbox_dir)
    return inbox_dir
