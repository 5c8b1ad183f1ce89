import os
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from ledgermart.operators import sizes
from ledgermart.session import build_session
from ledgermart.sources.warehouse import Warehouse
from tests import odd_bank
from tests.helpers import get_query_plan, prefetch_plan_results


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables"
    )


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small synthetic bank dataset covering data quality edge cases and return its directory."""
    return odd_bank.write(tmp_path_factory.mktemp("odd_bank"))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from prefetch_plan_results(request, spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def writes(monkeypatch):
    """Record the ``path``, ``columns`` and ``plan`` of every Spark Parquet write in the test."""
    original_write = DataFrameWriter.parquet
    calls = []

    def record_write(writer, path, **options):
        calls.append(
            SimpleNamespace(
                path=path, columns=writer._df.columns, plan=get_query_plan(writer._df)
            )
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the target file size per task to 2 KiB."""
    monkeypatch.setattr(sizes, "_FILE_BYTES_PER_TASK", 2048)
