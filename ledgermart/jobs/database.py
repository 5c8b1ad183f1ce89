"""Copy full tables between the warehouse and a relational database."""

from __future__ import annotations

from ledgermart.schemas import Table
from ledgermart.sources.database import Database
from ledgermart.sources.run_log import logged
from ledgermart.sources.warehouse import Warehouse


def copy_from_database(
    warehouse: Warehouse,
    table: Table,
    database: Database,
    source_table: str,
    partition_col: str,
) -> None:
    """Overwrite ``table`` with the database's ``source_table``, range-partitioning the read on ``partition_col``.

    Columns are matched by name, and those missing from the source are set to null. A missing ``row_no``
    is generated in read order.
    """
    with logged(warehouse, f"copy_from_database_{table.name}") as run:
        source_df = database.read(source_table, partition_col)
        missing_cols = set(table.columns) - set(source_df.columns)
        default_exprs = [
            f"{'monotonically_increasing_id()' if name == 'row_no' else 'NULL'} AS {name}"
            for name in missing_cols
        ]
        run.rows_processed = warehouse.replace(
            table, source_df.selectExpr("*", *default_exprs)
        )


def append_to_database(
    warehouse: Warehouse, table: Table, database: Database, target_table: str
) -> None:
    """Append all rows of ``table`` to the database's ``target_table``, creating it if it does not exist.

    Warehouse-only columns, such as a posting's arrival date, are excluded.
    """
    with logged(warehouse, f"append_to_database_{table.name}") as run:
        export_df = warehouse.read(table).select(
            *(field.name for field in table.delivered_fields)
        )
        run.rows_processed = database.append(target_table, export_df)
