"""Tests for multiline quoted fields, empty files and required files. All input files are synthetic."""

import csv
import io
import random

import pytest

from ledgermart.ingest.multiline import join_quoted_lines
from ledgermart.ingest.records import parse_text_records
from ledgermart.jobs import loads
from ledgermart.plans import loads_sql
from ledgermart.plans.loads import deal_csv_roundtrip
from ledgermart.schemas import (
    BALANCES,
    DEALS,
    EXTRACT_LINES,
    LOAN_SOURCES,
    PRODUCTS,
    RUN_LOG,
)
from ledgermart.sources.inbox import read_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    create_df,
    get_query_plan,
    write_tables,
)


def test_multiline_parsing_matches_csv_reader_across_chunk_boundaries(spark):
    rng, lines, expected = random.Random(8), [], []
    for file_no in range(60):
        text = (
            "a,b,c\n"
            + "".join(rng.choices(['"', '"', ",", "\n", "\n", "\r\n", "x", "я"], k=150))
            + '\n",x"\n'
        )
        lines += [
            ("rd_product", 0, file_no, n, line)
            for n, line in enumerate(text.encode("cp1251").split(b"\n")[:-1])
        ]
        records = filter(None, list(csv.reader(io.StringIO(text, newline="")))[1:])
        expected += [
            (file_no, [field or None for field in (*record, "", "")[:3]])
            for record in records
        ]
    joined_df = join_quoted_lines(create_df(spark, EXTRACT_LINES, lines), chunk_lines=3)
    assert joined_df.filter("unclosed").isEmpty()
    assert_same_rows(
        parse_text_records(joined_df).select("file_no", "fields"), expected
    )


def test_multiline_mode_loads_line_breaks_and_rejects_unclosed_quote(
    warehouse, tmp_path
):
    for batch_no, body in enumerate(
        ['"Car\r\n\nloan",1\r\n', 'Fine,2\n"Never,3\nclosed,4\n']
    ):
        (tmp_path / "rd_product" / str(batch_no)).mkdir(parents=True)
        (tmp_path / "rd_product" / str(batch_no) / "1.csv").write_bytes(
            f"product_name,product_rk\n{body}".encode()
        )
    loaded, rejected = loads.reload_loan_sources(
        warehouse, str(tmp_path), skip_faulty=True, multiline=True
    )
    assert loaded.rows_processed == 1 and rejected.error.endswith(
        "line 3 of file 1: unclosed_quote"
    )
    assert_same_rows(
        warehouse.read(PRODUCTS).select("product_rk", "product_name"),
        [(1, "Car\r\n\nloan")],
    )


def test_csv_roundtrip_handles_special_characters(spark, tmp_path):
    text_values = [
        "",
        None,
        " a ",
        '"',
        '",\n"',
        "\n",
        "\r",
        "a\r\n\r\nb\r",
        "\ufeffП\t😀",
        "\\",
    ]
    deals = [
        {"deal_num": a, "deal_type_cd": b, "effective_from_date": day("2018-01-01")}
        for a in text_values
        for b in text_values
    ]
    data_dir = write_tables(tmp_path, {DEALS: [*deals, *deals[:9], {"deal_rk": 1}]})
    assert (
        len(
            assert_matches_sql(
                deal_csv_roundtrip(spark, data_dir),
                loads_sql.DEAL_CSV_ROUNDTRIP,
                data_dir,
            )
        )
        == 109
    )


@pytest.mark.parametrize(
    ("content", "require_all", "kinds"),
    [
        (b"", False, ["empty"]),
        (b"\r\n\n", True, ["absent", "empty"]),
        (None, True, ["absent", "absent"]),
    ],
)
def test_empty_and_missing_files_fail_and_are_logged(
    spark, warehouse, tmp_path, content, require_all, kinds
):
    warehouse.replace(PRODUCTS, create_df(spark, PRODUCTS, [(1, "kept")]))
    (tmp_path / "my inbox").mkdir()
    if content is not None:
        (tmp_path / "my inbox" / "product_info.csv").write_bytes(content)
    with pytest.raises(loads.DeliveriesRejectedError) as exc_info:
        loads.reload_loan_sources(
            warehouse, f"{tmp_path}/my inbox", require_all=require_all
        )
    assert [outcome.kind for outcome in exc_info.value.outcomes] == kinds
    assert_same_rows(
        warehouse.read(RUN_LOG).select("status"), [("FAILED",)] * len(kinds)
    )
    assert warehouse.read(PRODUCTS).count() == 1


def test_table_name_filter_prunes_partitions(spark, tmp_path):
    (tmp_path / "product_info.csv").write_text("product_rk\n1\n")
    (tmp_path / "deal_info.csv").write_text("deal_rk\n1\n")
    products_df = read_inbox(spark, str(tmp_path), LOAN_SOURCES).filter(
        "table_name = 'rd_product'"
    )
    (scan,) = [
        line
        for line in get_query_plan(products_df).splitlines()
        if "FileScan" in line and "line_bytes" in line
    ]
    assert (
        "= rd_product"
        in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
