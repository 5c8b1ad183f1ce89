"""Read-only table sources."""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ledgermart.schemas import Table
from ledgermart.sources.files import HadoopFileSystem


class TableSource(Protocol):
    """Interface for reading tables, implemented by ``Snapshot``, ``TableOverride`` and ``Warehouse``."""

    def read(self, table: Table) -> DataFrame: ...


# A snapshot folder path or an existing table source.
TableSourceLike = str | TableSource


@dataclass(frozen=True)
class Snapshot:
    """A table source that reads each table from ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(self.location(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.location(table))


@dataclass(frozen=True, eq=False)
class TableOverride:
    """A table source that returns ``rows`` for ``table`` and delegates all other reads to ``source``."""

    source: TableSource
    table: Table
    rows: DataFrame

    def read(self, table: Table) -> DataFrame:
        return self.rows if table == self.table else self.source.read(table)


def open_tables(spark: SparkSession, source: TableSourceLike) -> TableSource:
    return (
        Snapshot(spark, os.fspath(source))
        if isinstance(source, str | os.PathLike)
        else source
    )
