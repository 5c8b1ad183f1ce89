"""Load strategies for applying accepted deliveries to a table.

Deliveries logically apply in order, but their net effect is computed in one step, so each table is
written once per run regardless of the number of pending deliveries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame

from ledgermart.functions.sql import columns, over
from ledgermart.ingest.deliveries import RECORD_ORDER, Deliveries, given
from ledgermart.operators.frames import union_all
from ledgermart.operators.joins import semi_join
from ledgermart.operators.merge import upsert
from ledgermart.schemas import LoadMode, Table
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    get_candidate_partitions,
)


class Change(ABC):
    """Base class for applying all accepted deliveries to ``table``."""

    def __init__(self, deliveries: Deliveries, table: Table) -> None:
        self.table = table
        self.accepted = deliveries.accepted(table)
        self._deliveries = deliveries

    @abstractmethod
    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the result of applying the change to ``existing_df``."""

    @abstractmethod
    def row_counts(self, existing_df: DataFrame) -> list[int]:
        """Return the table's row count after each accepted delivery."""

    @abstractmethod
    def store(self, warehouse: Warehouse) -> None:
        """Write the change to the warehouse, rewriting as little of the table as possible."""

    @cached_property
    def _records(self) -> DataFrame:
        """The typed records of all accepted deliveries, materialized to avoid reparsing."""
        return materialize(self._deliveries.records(self.table, self.accepted))

    def _running_counts(
        self, existing_df: DataFrame, deltas_df: DataFrame
    ) -> list[int]:
        """Return the running row count after each delivery, given the delta (``growth``) per ``batch_no``."""
        all_deltas_df = union_all(
            [
                existing_df.selectExpr("1 AS growth"),
                deltas_df.select("batch_no", "growth"),
            ]
        )
        delta_by_batch = dict(all_deltas_df.groupBy("batch_no").sum("growth").collect())
        return [
            delta_by_batch.get(None, 0) + n
            for n in accumulate(
                delta_by_batch.get(result.batch_no, 0) for result in self.accepted
            )
        ]


class Upsert(Change):
    """Insert new keys and update existing ones, overwriting only the columns present in the source file."""

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        table = self.table
        presence_flags = {name: given(name) for name in table.columns}
        defaults = {field.name: field.default for field in table.fields}
        return upsert(
            existing_df,
            self._records,
            table.key,
            RECORD_ORDER,
            presence_flags,
            defaults,
        )

    def row_counts(self, existing_df: DataFrame) -> list[int]:
        key_cols = list(self.table.key)
        matched_keys_df = semi_join(existing_df, self._records, key_cols).selectExpr(
            *key_cols, "NULL AS batch_no"
        )
        grouped_by_key = matched_keys_df.unionByName(
            self._records.select(*key_cols, "batch_no")
        ).groupBy(*key_cols)
        deltas_df = grouped_by_key.agg(
            *columns(
                "min(batch_no) AS batch_no",
                "int(bool_and(batch_no IS NOT NULL)) AS growth",
            )
        )
        return self._running_counts(existing_df, deltas_df)

    def store(self, warehouse: Warehouse) -> None:
        warehouse.amend(self.table, self._records, self.applied_to)


class Reload(Change):
    """Full refresh: each delivery overwrites the whole table, so only the latest one is read."""

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        if not self.accepted:
            return existing_df
        return self._deliveries.records(self.table, self.accepted[-1:]).selectExpr(
            *self.table.columns
        )

    def row_counts(self, existing_df: DataFrame) -> list[int]:
        return [result.records for result in self.accepted]

    def store(self, warehouse: Warehouse) -> None:
        warehouse.replace(self.table, self.applied_to(warehouse.read(self.table)))


class ReplacePartitions(Change):
    """Dynamic partition overwrite: each delivery replaces the partitions it has records for."""

    @property
    def replaced(self) -> str:
        """A predicate matching the existing rows to be overwritten."""
        return build_partition_filter(
            self.table, get_candidate_partitions(self.table, self._sizes)
        )

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.filter(f"{self.replaced} IS NOT TRUE").unionByName(
            self._surviving_records()
        )

    def row_counts(self, existing_df: DataFrame) -> list[int]:
        partition_cols = self.table.partition_by
        counts_df = union_all(
            [existing_df.groupBy(*partition_cols).count(), self._sizes]
        )
        delta_expr = f"count - lag(count, 1, 0) {over(partition_cols, 'batch_no NULLS FIRST')} AS growth"
        return self._running_counts(
            existing_df,
            counts_df.selectExpr("batch_no", delta_expr).filter("batch_no IS NOT NULL"),
        )

    def store(self, warehouse: Warehouse) -> None:
        warehouse.replace_partitions(self.table, self._surviving_records())

    def _surviving_records(self) -> DataFrame:
        """Return the records from the latest delivery for each partition."""
        latest_batch_df = self._sizes.groupBy(*self.table.partition_by).agg(
            *columns("max(batch_no) AS batch_no")
        )
        return semi_join(
            self._records, latest_batch_df, latest_batch_df.columns
        ).selectExpr(*self.table.columns)

    @cached_property
    def _sizes(self) -> DataFrame:
        """The ``count`` of records per delivery and partition."""
        return materialize(
            self._records.groupBy("batch_no", *self.table.partition_by).count()
        )


def create_change(table: Table, deliveries: Deliveries) -> Change:
    class_by_mode = {
        LoadMode.UPSERT: Upsert,
        LoadMode.RELOAD: Reload,
        LoadMode.REPLACE_PARTITIONS: ReplacePartitions,
    }
    return class_by_mode[table.load](deliveries, table)
