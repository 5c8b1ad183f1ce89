"""A warehouse of Parquet tables at ``<root>/<namespace>/<table>``, with atomic overwrites and upserts.

Each partition has two folders, under ``slot=0`` and ``slot=1``, and a metadata file records the active slot.
A write targets the inactive slots and commits by replacing the metadata file. Data is therefore written once,
may be derived from the table itself, and becomes visible atomically. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgermart.functions.sql import columns, comma_join, literal, is_in
from ledgermart.operators.frames import create_literal_df
from ledgermart.operators.joins import semi_join, anti_join
from ledgermart.operators.sizes import estimate_size_bytes, tasks_for
from ledgermart.schemas import RUN_LOG, Table
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import create_scratch_folder
from ledgermart.sources.snapshot import Snapshot

# The values of a table's partition columns. An unpartitioned table has a single partition, the empty tuple.
Partition = tuple[date | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    stream_id: str
    batch_id: int


@dataclass
class _TableMetadata:
    """The contents of a table's metadata file.

    ``written`` is set once reads no longer fall back to the snapshot. ``slots`` maps each partition to the slot it
    was last written to, and ``emptied`` lists the partitions since overwritten with no rows. ``amended`` is the slot
    of the delta files written by ``amend``, and ``amend_bytes`` is their estimated cumulative write cost. ``streams``
    maps each streaming query to its last committed micro-batch ID.
    """

    schema: str
    written: bool = False
    slots: dict[str, int] = field(default_factory=dict)
    emptied: list[str] = field(default_factory=list)
    amended: int | None = None
    amend_bytes: int = 0
    streams: dict[str, int] = field(default_factory=dict)

    @property
    def current(self) -> dict[Partition, int]:
        """The active slot of each non-empty partition."""
        return {
            _parse_partition(name): self.slots[name]
            for name in self.slots.keys() - self.emptied
        }


def build_partition_filter(table: Table, partitions: Iterable[Partition]) -> str:
    """Build a SQL predicate that prunes a scan of ``table`` to ``partitions``."""
    if len(table.partition_by) == 1:
        return is_in(table.partition_by[0], [value for (value,) in partitions])
    predicates = [
        " AND ".join(
            f"{name} <=> {literal(value)}"
            for name, value in zip(table.partition_by, partition)
        )
        or "true"
        for partition in partitions
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def get_candidate_partitions(table: Table, rows: DataFrame) -> list[Partition]:
    """Collect the partitions of ``table`` that ``rows`` may belong to. The values are dates, so the result is small."""
    if not table.partition_by:
        return [()]
    return [
        tuple(row) for row in rows.selectExpr(*table.partition_by).distinct().collect()
    ]


class Warehouse:
    """Reads and writes the tables under ``root``.

    With a ``snapshot``, reads of a table that has never been written here fall back to the read-only
    snapshot. This allows bootstrapping a warehouse from an export, or dry-running a job, without
    copying tables that the job only reads. The run log always starts empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, snapshot: Snapshot | None = None
    ) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._snapshot = snapshot

    @classmethod
    def rehearsal(cls, spark: SparkSession, snapshot_dir: str) -> Warehouse:
        """Create a temporary warehouse in the checkpoint directory, backed by the snapshot in ``snapshot_dir``."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            Snapshot(spark, snapshot_dir),
        )

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/{table.name}"

    def prepare(self, *tables: Table) -> None:
        """Create missing namespaces and tables."""
        for table in tables:
            self._files.make_folder(self.location(table))
            if not self._files.exists(self._control_path(table)):
                self._save(table, self._control(table))

    def register(self, *tables: Table) -> None:
        """Expose the data written here as ``<namespace>.<table>`` SQL views, valid until the table next changes."""
        self.prepare(*tables)
        for table in tables:
            self.compact(table)
            view_name = f"{table.namespace}.{table.name}"
            active_slots = self._control(table).current
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {table.namespace} LOCATION :path",
                {"path": f"{self.root}/{table.namespace}"},
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {view_name}_slots ({_build_columns_ddl(table)}, slot int) USING parquet"
                f" PARTITIONED BY ({comma_join(['slot', *table.partition_by])}) LOCATION :path",
                {"path": self.location(table)},
            )
            self.spark.sql(f"MSCK REPAIR TABLE {view_name}_slots")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS SELECT {comma_join(table.columns)} FROM {view_name}_slots"
                f" WHERE {build_partition_filter(table, active_slots)} AND slot <> {_inactive_slot_expr(table, active_slots)}"
            )

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read ``table``. Pass ``partitions`` to read only those and avoid listing the files of the others."""
        metadata = self._control(table)
        partitions = None if partitions is None else set(partitions)
        base_df = self._settled(table, metadata, partitions)
        if metadata.amended is None:
            return base_df
        delta_df = _filter_partitions(table, self._amended(table, metadata), partitions)
        return anti_join(base_df, delta_df, table.key).unionByName(delta_df)

    def partitions(self, table: Table) -> list[Partition]:
        """List the partitions written to this warehouse, including empty ones."""
        metadata = self._control(table)
        delta_partitions = (
            []
            if metadata.amended is None
            else get_candidate_partitions(table, self._amended(table, metadata))
        )
        return [
            *map(
                _parse_partition,
                sorted(
                    {
                        *metadata.slots,
                        *metadata.emptied,
                        *map(_format_partition, delta_partitions),
                    }
                ),
            )
        ]

    def has_applied(self, table: Table, batch: StreamBatch) -> bool:
        """Return whether this micro-batch has already been committed to ``table``."""
        return self._control(table).streams.get(batch.stream_id, -1) >= batch.batch_id

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to an unpartitioned table. Files are staged and then moved, allowing concurrent appends."""
        if table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned; replace its partitions instead"
            )
        self._adopt(table)
        metadata = self._control(table)
        target_dir = self._folder(
            table, (), metadata.slots.setdefault(_format_partition(()), 0)
        )
        self._files.make_folder(target_dir)
        if not metadata.written:
            metadata.written = True
            self._save(table, metadata)
        staging_dir = self._files.new_folder(f"{self.root}/_staging", table.name)
        _cast_to_schema(table, rows).write.parquet(f"{staging_dir}/rows")
        for file_name in self._files.names(f"{staging_dir}/rows"):
            self._files.move(
                f"{staging_dir}/rows/{file_name}", f"{target_dir}/{file_name}"
            )
        self._files.remove(staging_dir)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite ``table`` with ``rows`` and return the number of rows written."""
        metadata = self._control(table)
        return self._write(table, metadata, rows, list(metadata.current))

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[Partition] = (),
        batch: StreamBatch | None = None,
        balanced: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``rows`` and truncate any listed ``partitions`` that receive no rows.

        ``batch`` is recorded in the same commit, so a stream can detect a replayed micro-batch.
        Set ``balanced`` if a shuffle has just distributed the rows evenly. Large inputs are then written without
        another shuffle, producing one file per task and partition.
        """
        self._adopt(table)
        self.compact(table)
        needs_repartition = len(partitions) != 1 and _should_repartition(rows, balanced)
        return self._write(
            table, self._control(table, batch), rows, partitions, needs_repartition
        )

    def amend(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: StreamBatch | None = None,
        balanced: bool = False,
    ) -> None:
        """Upsert the rows whose keys are in ``changes_df``, which should be materialized so its size is known.

        ``merge_fn`` receives a subset of the existing rows, including all with those keys, and returns it with the
        changes applied. It may add keys but must not drop any. Small changes use merge-on-read: they are written to
        delta files that take precedence over the untouched base files. Once the cumulative cost of rewriting the
        delta reaches that of rewriting the affected partitions, the delta is compacted into them. ``balanced``
        applies to the result of ``merge_fn``; see ``replace_partitions``.
        """
        metadata = self._control(table, batch)
        partitions = set(get_candidate_partitions(table, changes_df))
        delta_df = self._amended(table, metadata)
        base_df = self._settled(table, metadata, partitions)
        if metadata.amended is not None:
            partitions.update(get_candidate_partitions(table, delta_df))
        affected_partitions = None if self._inherited(table, metadata) else partitions
        metadata.amend_bytes += estimate_size_bytes(delta_df) + estimate_size_bytes(
            changes_df
        )
        if metadata.amend_bytes >= estimate_size_bytes(
            self._settled(table, metadata, affected_partitions)
        ):
            merged_df = merge_fn(self.read(table, affected_partitions))
            self._write(
                table,
                metadata,
                merged_df,
                regroup=_should_repartition(merged_df, balanced),
            )
            return
        matched_base_df = anti_join(
            semi_join(base_df, changes_df, table.key), delta_df, table.key
        )
        metadata.amended = int(metadata.amended == 0)
        new_delta_df = _cast_to_schema(
            table, merge_fn(delta_df.unionByName(matched_base_df))
        ).hint("rebalance")
        new_delta_df.write.mode("overwrite").parquet(
            self._amended_folder(table, metadata)
        )
        self._save(table, metadata)

    def compact(self, table: Table) -> None:
        """Merge the delta files written by ``amend`` into the base partitions."""
        metadata = self._control(table)
        if metadata.amended is not None:
            needs_full_rewrite = self._inherited(table, metadata)
            affected_partitions = (
                None
                if needs_full_rewrite
                else get_candidate_partitions(table, self._amended(table, metadata))
            )
            self._write(table, metadata, self.read(table, affected_partitions))

    def _write(
        self,
        table: Table,
        metadata: _TableMetadata,
        rows: DataFrame,
        partitions: Sequence[Partition] = (),
        regroup: bool = True,
    ) -> int:
        """Write to the inactive slots and activate them, replacing the listed ``partitions`` and any delta files."""
        slots = {_parse_partition(name): slot for name, slot in metadata.slots.items()}
        observation = Observation()
        rows = _cast_to_schema(table, rows)
        if table.partition_by:
            values_expr = comma_join(
                f"coalesce(string(p.{name}), '{_NULL_PARTITION}')"
                for name in table.partition_by
            )
            names_expr = f"transform(collect_set(struct({comma_join(table.partition_by)})), p -> concat_ws('/', {values_expr}))"
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *table.partition_by) if regroup else rows
            rows = rows.observe(
                observation, *columns("count(*) AS rows", f"{names_expr} AS names")
            )
            writer = rows.selectExpr(
                "*", f"{_inactive_slot_expr(table, slots)} AS slot"
            ).write.mode("overwrite")
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                "slot", *table.partition_by
            )
            writer.parquet(
                self.location(table), compression=None if regroup else "zstd"
            )
        else:
            writer = rows.observe(observation, *columns("count(*) AS rows")).write.mode(
                "overwrite"
            )
            writer.parquet(self._folder(table, (), int(slots.get(()) == 0)))
        written_partitions = observation.get.get("names", [_format_partition(())])
        metadata.slots |= {
            name: int(metadata.slots.get(name) == 0) for name in written_partitions
        }
        metadata.emptied = sorted(
            {*metadata.emptied, *map(_format_partition, partitions)}
            - set(written_partitions)
        )
        metadata.written, metadata.amended, metadata.amend_bytes = True, None, 0
        self._save(table, metadata)
        return observation.get["rows"]

    def _adopt(self, table: Table) -> None:
        """Copy a snapshot-backed table into the warehouse before a partial update."""
        if self._inherited(table, self._control(table)):
            self.replace(table, self.read(table))

    def _inherited(self, table: Table, metadata: _TableMetadata) -> bool:
        return (
            not metadata.written
            and table != RUN_LOG
            and self._snapshot is not None
            and self._snapshot.has(table)
        )

    def _settled(
        self, table: Table, metadata: _TableMetadata, partitions: set[Partition] | None
    ) -> DataFrame:
        if self._inherited(table, metadata):
            return _filter_partitions(table, self._snapshot.read(table), partitions)
        selected_slots = [
            item
            for item in metadata.current.items()
            if partitions is None or item[0] in partitions
        ]
        return self._scan(
            table,
            sorted(self._folder(table, *item) for item in selected_slots),
            self.location(table),
        )

    def _amended(self, table: Table, metadata: _TableMetadata) -> DataFrame:
        delta_dir = self._amended_folder(table, metadata)
        return self._scan(
            table, [] if metadata.amended is None else [delta_dir], delta_dir
        )

    def _scan(self, table: Table, paths: Sequence[str], base_path: str) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, table.schema, []).limit(0)
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*table.columns)
        )

    def _folder(self, table: Table, partition: Partition, slot: int) -> str:
        segments = (
            f"{name}={value or _NULL_PARTITION}"
            for name, value in zip(table.partition_by, partition)
        )
        return "/".join([self.location(table), f"slot={slot}", *segments])

    def _amended_folder(self, table: Table, metadata: _TableMetadata) -> str:
        return f"{self.root}/{table.namespace}/_{table.name}.amended/{metadata.amended}"

    def _control_path(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/_{table.name}.json"

    def _control(
        self, table: Table, pending_batch: StreamBatch | None = None
    ) -> _TableMetadata:
        metadata = _TableMetadata(
            **self._files.read_json(
                self._control_path(table), {"schema": _build_columns_ddl(table)}
            )
        )
        if metadata.schema != _build_columns_ddl(table):
            raise ValueError(
                f"{self.location(table)} was created with other columns: {metadata.schema}"
            )
        if pending_batch:
            metadata.streams[pending_batch.stream_id] = pending_batch.batch_id
        return metadata

    def _save(self, table: Table, metadata: _TableMetadata) -> None:
        self._files.write_json(self._control_path(table), asdict(metadata))


def _should_repartition(rows: DataFrame, balanced: bool) -> bool:
    return not balanced or tasks_for(rows) == 1


def _build_columns_ddl(table: Table) -> str:
    return comma_join(f"{column.name} {column.sql_type}" for column in table.fields)


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST({column.name} AS {column.sql_type}) AS {column.name}"
            for column in table.fields
        )
    )


def _filter_partitions(
    table: Table, rows: DataFrame, partitions: set[Partition] | None
) -> DataFrame:
    return (
        rows
        if partitions is None
        else rows.filter(build_partition_filter(table, partitions))
    )


def _inactive_slot_expr(table: Table, slots: dict[Partition, int]) -> str:
    """Build a SQL expression for the inactive slot of each row's partition."""
    return f"if({build_partition_filter(table, [partition for partition, slot in slots.items() if slot == 0])}, 1, 0)"


def _format_partition(partition: Partition) -> str:
    return "/".join(str(value or _NULL_PARTITION) for value in partition)


def _parse_partition(name: str) -> Partition:
    return tuple(
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in name.split("/")
        if value
    )
