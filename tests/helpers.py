"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermart import schemas
from ledgermart.sources.scratch import materialize

SOURCE_TABLES = (
    *schemas.DETAIL_TABLES,
    *schemas.LOAN_SOURCES,
    schemas.HOLIDAYS,
    schemas.CLIENTS,
    schemas.RUN_LOG,
    schemas.EXTRACT_LINES,
)

day = date.fromisoformat


def to_arrow_table(table, rows):
    """Build an Arrow table from dicts or tuples of leading column values. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def write_tables(data_dir, tables):
    """Write all source tables as Parquet and return the directory. Tables missing from ``tables`` are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            f"{data_dir}/{table.name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir, table):
    path = Path(data_dir) / f"{table.name}.parquet"
    return pq.read_table(path).to_pylist() if path.exists() else []


def prefetch_plan_results(request, spark, data_dir):
    """Yield a dict of result futures, one per ``plan`` of the module's selected tests that use the calling fixture.

    Plans run concurrently because jobs this small leave most cores idle.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    plans = [
        item.callspec.params["plan"]
        for item in dependent_tests
        if item.module is request.module
    ]

    def run_plan(plan):
        return check_declared_columns(plan, materialize(plan(spark, data_dir)))

    pool = ThreadPoolExecutor(4)
    yield {plan: pool.submit(run_plan, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


def check_declared_columns(plan, df):
    """``result``, after comparing its columns and their types with those in ``result_columns.txt``, if it has any."""
    name = f"{plan.__module__.rpartition('.')[2]}.{plan.__name__}"
    declarations = dict(
        re.findall(
            r"(\S+):((?:\n .*)+)",
            Path(__file__).with_name("result_columns.txt").read_text(),
        )
    )
    if name in declarations:
        assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
            declarations[name].split()
        )
    return df


def list_table_files(warehouse, table):
    """Return the set of input files scanned when reading the table."""
    return set(warehouse.read(table).inputFiles())


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_largest_partition_share(rows):
    """Return the fraction of ``rows`` in the largest partition."""
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(rows.selectExpr("spark_partition_id()"))
    )
    return max(sizes.values()) / sizes.total()


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert multiset equality: row order is ignored, duplicates count and NaN equals NaN."""

    def to_multiset(rows):
        def normalize(value):
            return (
                tuple(value)
                if isinstance(value, list)
                else "NaN" if value != value else value
            )

        return Counter(
            tuple(map(normalize, row))
            for row in (collect_rows(rows) if hasattr(rows, "toArrow") else rows)
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    surplus, missing = (
        sorted(rows.items(), key=repr)[:3]
        for rows in (actual - expected, expected - actual)
    )
    assert not surplus and not missing, f"surplus: {surplus}\nmissing: {missing}"


def assert_matches_sql(df, sql, data_dir):
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)
    return expected_rows
