"""Read the CSV landing directory as a table of raw, undecoded lines.

Each table can use any of these layouts::

    <table>.csv                 one batch with one file
    <table>/<file>              one batch with multiple files
    <table>/<batch>/<file>      multiple batches, with <batch> increasing in arrival order

Files are applied in order of numeric prefix, then name. In the last layout, a file may itself be a
directory of consecutive part files. Alternatively, the landing directory may contain the already
extracted lines as ``extract_lines.parquet``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.csv_text import BOM
from ledgermart.functions.sql import (
    preceding_window,
    columns,
    comma_join,
    literal,
    is_in,
    over,
)
from ledgermart.operators.frames import create_literal_df
from ledgermart.operators.joins import lookup
from ledgermart.schemas import (
    DEALS,
    EXTRACT_LINES,
    FORM_101,
    FORM_101_COPY,
    PRODUCTS,
    Table,
)
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import materialize
from ledgermart.sources.snapshot import Snapshot

# Names that the loan system and our own export use for these tables' files.
_TABLE_ALIASES = {
    DEALS: "deal_info",
    PRODUCTS: "product_info",
    FORM_101_COPY: FORM_101.name,
}
_FILE_KEY = ["table_name", "batch_no", "file_no"]
_SPLIT_KEY = ["table_name", "path", "block_start"]


def read_inbox(
    spark: SparkSession, input_dir: str, tables: Sequence[Table]
) -> DataFrame:
    """Read the raw input lines for ``tables``, using the ``EXTRACT_LINES`` schema.

    CSV files are materialized on read, partitioned by table, so that validation and loading see the same
    data. A zero-byte file produces one row with null ``line_bytes``.
    """
    archive = Snapshot(spark, input_dir)
    if archive.has(EXTRACT_LINES):
        return archive.read(EXTRACT_LINES).filter(
            is_in("table_name", [table.name for table in tables])
        )
    fs = HadoopFileSystem(spark, input_dir)
    if not fs.exists(input_dir):
        raise FileNotFoundError(f"there is no input folder {input_dir}")
    existing_names = set(fs.names(input_dir))
    tables_by_entry = {
        name: table
        for table in tables
        for name in _get_entry_names(table)
        if name in existing_names
    }
    if not tables_by_entry:
        return create_literal_df(spark, EXTRACT_LINES.schema, [])
    root = fs.qualified(input_dir)
    paths = [f"{root}/{name}" for name in tables_by_entry]
    raw_lines = spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        "_metadata.file_size AS file_size",
        "monotonically_increasing_id() AS position",
        "binary(value) AS line_bytes",
    )
    if empty_file_rows := [
        (file_uri, 0, 0, 0, None) for path in paths for file_uri in fs.empty_files(path)
    ]:
        raw_lines = raw_lines.union(
            create_literal_df(spark, raw_lines.schema, empty_file_rows)
        )
    table_name_pairs = comma_join(
        f"{literal(name)}, {literal(table.name)}"
        for name, table in tables_by_entry.items()
    )
    staged_lines = materialize(
        raw_lines.selectExpr(
            "*", f"map({table_name_pairs})[{_path_segment_at(root, 0)}] AS table_name"
        ),
        "table_name",
    )
    splits = materialize(_index_splits(staged_lines, root))
    return lookup(staged_lines, splits, _SPLIT_KEY, "inner").selectExpr(
        "table_name",
        "batch_no",
        "file_no",
        "lines_before + position - first_position + 1 AS line_no",
        f"if(lost_bom AND position = first_position, {BOM} || line_bytes, line_bytes) AS line_bytes",
    )


def write_inbox(lines: DataFrame, output_dir: str) -> None:
    """Restore archived lines as files in a new ``output_dir``. Large files are written in parts by multiple tasks."""
    sorted_lines = lines.repartitionByRange(*_FILE_KEY, "line_no").sortWithinPartitions(
        *_FILE_KEY, "line_no"
    )
    sorted_lines.selectExpr(*_FILE_KEY, "string(line_bytes)").write.partitionBy(
        *_FILE_KEY
    ).text(output_dir, lineSep="\n")


def _get_entry_names(table: Table) -> list[str]:
    names = {table.name, _TABLE_ALIASES.get(table, table.name)}
    return [f"table_name={table.name}", *names, *(f"{name}.csv" for name in names)]


def _path_segment_at(root: str, level: int) -> str:
    """Return a SQL expression for the ``path`` segment at zero-based ``level`` under ``root`` (null if absent)."""
    depth = len(re.split("/+", root.rstrip("/"))) + level
    return f"nullif(regexp_extract(path, '^(?:[^/]++/++){{{depth}}}([^/]++)', 1), '')"


def _index_splits(staged_lines: DataFrame, root: str) -> DataFrame:
    """Return the batch number, file number and line offset of each input split."""
    splits = staged_lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        *columns(
            "min(position) AS first_position",
            "count(*) AS lines",
            "sum(length(line_bytes) + 1) AS bytes",
        )
    )
    entry_name, second_segment, third_segment = (
        _path_segment_at(root, level) for level in range(3)
    )
    batch_no = rf"try_cast(regexp_extract({second_segment}, r'^(?:batch_no=)?(-?\d+)\z', 1) AS BIGINT)"
    batch_dir_error = (
        "raise_error('the folder of a delivery must be named by its number: ' || path)"
    )
    splits_with_batch = splits.selectExpr(
        "*",
        f"if({third_segment} IS NULL, 0, coalesce({batch_no}, {batch_dir_error})) AS batch_no",
        f"coalesce({third_segment}, {second_segment}, {entry_name}) AS file_name",
        f"{entry_name} AS entry",
    )
    file_order = r"try_cast(regexp_extract(file_name, r'^(?:file_no=)?(-?\d+)', 1) AS BIGINT), file_name, entry"
    numbered_splits = splits_with_batch.selectExpr(
        "*",
        f"bigint(dense_rank() {over(['table_name', 'batch_no'], file_order)}) AS file_no",
    )
    prior_splits_window = preceding_window(_FILE_KEY, "length(path), path, block_start")
    # The text reader silently strips the byte-order mark (BOM), leaving the lines 2 or 3 bytes short of the file size.
    lost_bom = f"block_start = 0 AND file_size - sum(bytes) {over([*_FILE_KEY, 'path'])} IN (2, 3) AS lost_bom"
    return numbered_splits.selectExpr(
        *_SPLIT_KEY,
        *_FILE_KEY[1:],
        "first_position",
        f"coalesce(sum(lines) {prior_splits_window}, 0) AS lines_before",
        lost_bom,
    )
