"""Test warehouse writes, recovery from interrupted writes and the run log."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from ledgermart.operators.merge import substitute
from ledgermart.schemas import ACCOUNTS, PRODUCTS, REPORTED_BALANCES, RUN_LOG, Table
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.run_log import logged
from ledgermart.sources.scratch import discard, is_stored, materialize, scratch_scope
from ledgermart.sources.snapshot import Snapshot
from ledgermart.sources.warehouse import StreamBatch, Warehouse
from tests.helpers import (
    assert_same_rows,
    day,
    list_table_files,
    create_df,
    collect_rows,
    spark_jobs,
    write_tables,
)

FIRST, SECOND, THIRD = (day(f"2018-01-0{n}") for n in (1, 2, 3))


def create_balances_df(spark, *rows):
    return create_df(spark, REPORTED_BALANCES, rows)


def read_stored_keys(warehouse):
    return sorted(
        collect_rows(warehouse.read(REPORTED_BALANCES).select(*REPORTED_BALANCES.key))
    )


def test_specified_partitions_are_overwritten_even_without_new_rows(spark, warehouse):
    warehouse.replace(
        REPORTED_BALANCES,
        create_balances_df(spark, (FIRST, 1), (SECOND, 2), (THIRD, 3)),
    )
    assert (
        warehouse.replace_partitions(
            REPORTED_BALANCES,
            create_balances_df(spark, (SECOND, 20)),
            [(SECOND,), (THIRD,)],
        )
        == 1
    )
    assert read_stored_keys(warehouse) == [(FIRST, 1), (SECOND, 20)]
    assert warehouse.partitions(REPORTED_BALANCES) == [(FIRST,), (SECOND,), (THIRD,)]
    assert warehouse.replace(REPORTED_BALANCES, create_balances_df(spark)) == 0
    assert read_stored_keys(warehouse) == []


def test_warehouse_starts_from_snapshot_without_modifying_it(spark, tmp_path):
    snapshot = Snapshot(
        spark,
        write_tables(
            tmp_path / "snapshot", {REPORTED_BALANCES: [(FIRST, 1), (SECOND, 2)]}
        ),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", snapshot)
    warehouse.replace_partitions(
        REPORTED_BALANCES, create_balances_df(spark, (SECOND, 20))
    )
    assert read_stored_keys(warehouse) == [(FIRST, 1), (SECOND, 20)]
    assert read_stored_keys(snapshot) == [(FIRST, 1), (SECOND, 2)]


@pytest.mark.parametrize(
    "table", [PRODUCTS, REPORTED_BALANCES], ids=lambda table: table.name
)
def test_failed_computation_leaves_table_unchanged(spark, warehouse, table):
    row = {"product_rk": 1, "on_date": FIRST, "account_rk": 1}
    warehouse.replace(table, create_df(spark, table, [row]))
    failing_df = spark.range(1).selectExpr(
        *(f"if(id = 0, raise_error('broken'), NULL) AS {c}" for c in table.columns)
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.replace(table, failing_df)
    assert_same_rows(warehouse.read(table), [tuple(map(row.get, table.columns))])


@pytest.mark.parametrize(
    "table", [PRODUCTS, REPORTED_BALANCES], ids=lambda table: table.name
)
def test_overwrite_is_atomic_when_interrupted(spark, warehouse, monkeypatch, table):
    rows = [
        {"product_rk": n, "on_date": on_date, "account_rk": n}
        for n, on_date in enumerate((FIRST, FIRST, SECOND))
    ]
    old_rows = [tuple(map(row.get, table.columns)) for row in (*rows, rows[0])]
    batch = StreamBatch("a stream", 4)
    warehouse.replace(table, create_df(spark, table, old_rows))

    def overwrite_table():
        filtered_df = (
            warehouse.read(table)
            .filter(f"{'account' if table.partition_by else 'product'}_rk < 2")
            .distinct()
        )
        warehouse.replace_partitions(
            table, filtered_df, warehouse.partitions(table), batch
        )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "write_json", raise_interrupt)
        overwrite_table()
    restarted = Warehouse(spark, warehouse.root)
    assert_same_rows(restarted.read(table), old_rows)
    assert not restarted.has_applied(table, batch)

    overwrite_table()
    assert_same_rows(restarted.read(table), old_rows[:2])
    assert restarted.has_applied(table, batch) and not restarted.has_applied(
        table, batch._replace(batch_id=5)
    )


def test_reload_uses_single_write_regardless_of_dropped_partitions(spark, warehouse):
    with spark_jobs(spark) as initial_jobs:
        warehouse.replace(
            REPORTED_BALANCES,
            create_balances_df(spark, *((FIRST + timedelta(n), n) for n in range(40))),
        )
    with spark_jobs(spark) as reload_jobs:
        warehouse.replace(
            REPORTED_BALANCES, create_balances_df(spark, (SECOND, 7), (SECOND, 8))
        )
    assert 0 < len(reload_jobs) <= len(initial_jobs) <= 2 and read_stored_keys(
        warehouse
    ) == [(SECOND, 7), (SECOND, 8)]
    warehouse.replace_partitions(
        REPORTED_BALANCES, create_balances_df(spark, (FIRST, 9))
    )
    assert read_stored_keys(warehouse) == [(FIRST, 9), (SECOND, 7), (SECOND, 8)]


@pytest.mark.parametrize("inherited", [False, True])
def test_small_upserts_preserve_base_files_until_compaction(spark, tmp_path, inherited):
    table = REPORTED_BALANCES
    expected = {(on_date, n): n / 7 for on_date in (FIRST, SECOND) for n in range(600)}
    rows = [(*key, None, value) for key, value in expected.items()]
    warehouse = Warehouse.rehearsal(spark, write_tables(tmp_path, {table: rows}))
    if not inherited:
        warehouse.replace(table, warehouse.read(table))
    base_files = list_table_files(warehouse, table)
    base_files_preserved = []
    for n, key in enumerate(
        [
            (FIRST, 1),
            (THIRD, 1),
            (FIRST, 1),
            (None, None),
            *((FIRST, n) for n in range(598, 602)),
        ]
    ):
        upsert_df, expected[key] = (
            materialize(create_balances_df(spark, (*key, None, -n)).coalesce(1)),
            -n,
        )
        warehouse.amend(
            table,
            upsert_df,
            partial(substitute, changed=upsert_df, rows=upsert_df, keys=table.key),
        )
        base_files_preserved.append(base_files <= list_table_files(warehouse, table))
        assert_same_rows(
            warehouse.read(table),
            [(*key, None, value) for key, value in expected.items()],
        )
    assert base_files_preserved[:2] == [True, True] and not base_files_preserved[-1]
    assert set(warehouse.partitions(table)) == {(on_date,) for on_date, _ in expected}


def test_registered_tables_can_be_queried_with_sql(spark, warehouse):
    warehouse.replace(
        REPORTED_BALANCES, create_balances_df(spark, (SECOND, 20), (THIRD, 30))
    )
    warehouse.replace(
        REPORTED_BALANCES, create_balances_df(spark, (FIRST, 1), (SECOND, 2))
    )
    warehouse.register(REPORTED_BALANCES, ACCOUNTS)
    assert collect_rows(
        spark.sql("SELECT account_rk FROM ds.ft_balance_f WHERE on_date > '2018-01-01'")
    ) == [(2,)]
    assert spark.table("ds.md_account_d").schema == ACCOUNTS.schema


def test_read_rejects_schema_mismatch(warehouse):
    warehouse.prepare(PRODUCTS)
    with pytest.raises(ValueError, match="other columns"):
        warehouse.read(Table(PRODUCTS.namespace, PRODUCTS.name, PRODUCTS.fields[1:]))


def test_failures_are_logged_and_reraised(warehouse):
    with logged(warehouse, "works") as run:
        run.rows_processed = 3
    with pytest.raises(KeyError), logged(warehouse, "fails"):
        raise KeyError("it's gone")
    log_df = (
        warehouse.read(RUN_LOG)
        .orderBy("id")
        .select("task_name", "status", "rows_processed", "error_message")
    )
    assert collect_rows(log_df) == [
        ("works", "SUCCESS", 3, None),
        ("fails", "FAILED", None, 'KeyError: "it\'s gone"'),
    ]


def test_run_log_write_failure_does_not_fail_task(spark, tmp_path, caplog):
    (tmp_path / "logs").write_text("a file where the log's folder belongs")
    with logged(Warehouse(spark, str(tmp_path)), "works"):
        pass
    assert "could not append to the run log" in caplog.text


def test_materialized_files_remain_in_checkpoint_dir_until_discarded(spark):
    df = materialize(spark.range(3))
    paths = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        path.is_relative_to(checkpoint_dir.removeprefix("file:")) for path in paths
    )
    discard(df)
    assert not any(path.exists() for path in paths)


def test_scratch_scope_discards_only_tracked_dataframes(spark):
    with scratch_scope() as tracked_dfs:
        temp_df = materialize(spark.range(1))
        retained_df = materialize(spark.range(2))
        tracked_dfs.remove(retained_df)
    assert not is_stored(temp_df) and retained_df.count() == 2


def test_remove_rejects_externally_created_directories(spark, tmp_path):
    with pytest.raises(KeyError):
        HadoopFileSystem(spark, str(tmp_path)).remove(str(tmp_path))
    assert tmp_path.exists()
