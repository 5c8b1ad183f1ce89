"""Read ZIP-packaged web archives (WACZ) through their indexes, without extracting them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.llm import warc
from ledgermart.llm.archive_files import INDEX_FOLDER, SUFFIX, WARC_FOLDER, open_archive
from ledgermart.llm.batches import prepare_workers
from ledgermart.llm.zip_directory import STORED, DamagedArchive, read_members
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizes import get_shuffle_partitions

# Records that start within the same byte range of this size are fetched in a single read.
_READ_RANGE_BYTES = 1 << 20
_INDEX_BATCH_SIZE = 10_000
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
    }
)
_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_NAMED_HEADERS, pa.string())
    | {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per indexed record of the ``.wacz`` files in ``input_dir``, or no rows if there are none.

    Each row has the record's ``url`` and ``timestamp``, and its ``offset`` and ``length`` in the ``archive`` file
    itself. Only ZIP directories and indexes are read. To prevent silent data loss, the job fails with the file's
    name if it is corrupt, applies ZIP compression to a WARC member, or has WARC members but no index.
    """

    def read_index_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for archive in batch[0].to_pylist()
            for row in _read_index_rows(archive)
        )
        for chunk in batched(rows, _INDEX_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), schema=_INDEX_SCHEMA)

    prepare_workers(spark)
    files_df = spark.read.load(
        input_dir,
        format="binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    return files_df.select("path").mapInArrow(
        read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the record for each row of ``index_df``, which may be any subset of the ``read_index`` output.

    Each row has ``record_id``, ``record_type``, ``url``, ``refers_to``, all ``headers`` keyed by lowercase name, and
    the raw ``payload`` without HTTP headers. A revisit's payload is empty; see ``resolve_revisits``.
    Work is partitioned by byte range, so a single large archive is read by many tasks.
    """

    def read_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive, archive_rows in groupby(rows, lambda row: row["archive"]):
            with open_archive(archive) as file:
                for _, range_rows in groupby(archive_rows, lambda row: row["stretch"]):
                    yield _read_byte_range(
                        file,
                        [
                            (row["offset"], row["offset"] + row["length"])
                            for row in range_rows
                        ],
                    )

    spark = index_df.sparkSession
    prepare_workers(spark)
    ranges_df = index_df.selectExpr(
        "archive", "offset", "length", f"offset div {_READ_RANGE_BYTES} AS stretch"
    )
    # Set the partition count explicitly, or Spark would coalesce partitions by index size rather than record size.
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(spark), "archive", "stretch"
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, populated for each revisit from the response it refers to.

    Other records use their own values, and a revisit with no matching response gets null. Only revisits are
    joined, with hot keys salted. ``records_df`` is scanned three times, so materialize it first.
    """
    values_struct = struct(*columns)
    is_revisit = col("record_type").eqNullSafe("revisit")
    records_df = records_df.drop("original")
    responses_by_id = records_df.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals_df = responses_by_id.agg(first(values_struct).alias("original"))
    revisits_df = lookup(
        records_df.where(is_revisit),
        originals_df,
        ["refers_to"],
        spread_by=["record_id"],
    )
    return (
        records_df.where(~is_revisit)
        .withColumn("original", values_struct)
        .unionByName(revisits_df)
    )


def _read_index_rows(archive: str) -> Iterator[tuple]:
    with open_archive(archive) as file:
        members = list(read_members(file))
        warcs = {
            m.name.removeprefix(WARC_FOLDER): m
            for m in members
            if m.name.startswith(WARC_FOLDER) and m.size
        }
        indexes = [
            m
            for m in members
            if m.name.startswith(INDEX_FOLDER) and m.name.endswith(_INDEX_SUFFIXES)
        ]
        if (warcs and not indexes) or any(
            member.method != STORED for member in warcs.values()
        ):
            raise DamagedArchive(
                "WARC members must be indexed and stored without further compression"
            )
        data_offsets = {name: member.start(file) for name, member in warcs.items()}
        lines = (
            line
            for index in indexes
            for line in index.lines(file)
            if not line.startswith(b"!")
        )
        for entry in map(warc.read_index_line, lines):
            name, offset, length = (
                entry["filename"],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset < offset + length <= warcs[name].size:
                raise DamagedArchive(f"the index points outside {name}")
            yield archive, data_offsets[name] + offset, length, entry.get("url"), entry[
                "timestamp"
            ]


def _read_byte_range(
    file: pa.NativeFile, bounds: list[tuple[int, int]]
) -> pa.RecordBatch:
    base_offset = bounds[0][0]
    data = file.read_at(max(end for _, end in bounds) - base_offset, base_offset)
    records = (
        warc.read_record(data[start - base_offset : end - base_offset])
        for start, end in bounds
    )
    rows = [
        (*map(headers.get, _NAMED_HEADERS.values()), headers, payload)
        for headers, payload in records
    ]
    return pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
