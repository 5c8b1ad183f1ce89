"""Tests for WACZ web archives: round trips, third-party packages and simulated corruption."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from ledgermart.llm import plans, plans_sql
from ledgermart.llm.archive_reader import read_index, read_records, resolve_revisits
from ledgermart.llm.archive_writer import write_archives
from ledgermart.llm.zip_directory import DamagedArchive, read_members
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_largest_partition_share,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def build_uncompressed_record(uri, body):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def write_third_party_package(path, records, warc_method=zipfile.ZIP_STORED, shift=0):
    """Write a package with a deflated plain-text index and a non-gzipped WARC member."""
    lines = ['!meta 0 {"format": "cdxj"}']
    offset = shift
    for i, record in enumerate(records):
        fields = {
            "url": f"urn:{i}",
            "offset": str(offset),
            "length": str(len(record)),
            "filename": "data.warc",
        }
        lines.append(f"urn:{i} 20200101000000 {json.dumps(fields)}")
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdxj", "\n".join(lines), zipfile.ZIP_DEFLATED)
        package.writestr("archive/data.warc", b"".join(records) + b" " * 8, warc_method)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"first": b"1", "папка/second": b"line\n" * 1_000_000, "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and enough bytes after it to look like a record"
        )
        for name, content in contents.items():
            package.writestr(name, content)
        package.writestr(
            "lines.gz",
            gzip.compress(b"a\nb") + gzip.compress(b"c\n" * 900_000),
            zipfile.ZIP_DEFLATED,
        )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    *stored, deflated = read_members(file)
    assert {
        member.name: file.read_at(member.size, member.start(file)) for member in stored
    } == contents
    assert list(deflated.lines(file)) == [b"a", b"bc", *[b"c"] * 899_999]


class LargeOffsetFile(io.BytesIO):
    """In-memory file that simulates a large file by storing only the bytes after a 5 GiB offset."""

    START = 5 << 30

    def tell(self):
        return self.START + super().tell()

    def seek(self, position):
        return super().seek(position - self.START)

    def size(self):
        return self.START + len(self.getvalue())

    def read_at(self, length, position):
        return self.getvalue()[
            max(position - self.START, 0) : position + length - self.START
        ].rjust(length)


def test_reads_member_at_offset_beyond_4_gib():
    file = LargeOffsetFile()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("far", b"away")
    [member] = read_members(file)
    assert member.header == LargeOffsetFile.START and list(member.lines(file)) == [
        b"away"
    ]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 10])
def test_rejects_file_without_central_directory(content):
    with pytest.raises(DamagedArchive):
        list(read_members(pa.BufferReader(content)))


def test_filtered_index_reads_only_selected_records(spark, tmp_path):
    records = [
        build_uncompressed_record("urn:0", b"zero\r\n\r\nbytes \xff"),
        b"damaged",
        build_uncompressed_record("urn:2", b""),
    ]
    write_third_party_package(tmp_path / "my crawl.wacz", records)
    selected_df = read_records(
        read_index(spark, str(tmp_path)).filter("url <> 'urn:1'")
    )
    assert_same_rows(
        selected_df.select("url", "payload"),
        [("urn:0", b"zero\r\n\r\nbytes \xff"), ("urn:2", b"")],
    )


@pytest.mark.parametrize(
    "fault",
    [{"warc_method": zipfile.ZIP_DEFLATED}, {"shift": 1}, {"shift": 1000}],
    ids=str,
)
def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path, fault):
    write_third_party_package(
        tmp_path / "broken.wacz", [build_uncompressed_record("urn:0", b"text")], **fault
    )
    with pytest.raises(PythonException, match="DamagedArchive.*broken.wacz"):
        read_records(read_index(spark, str(tmp_path))).collect()


def test_payloads_round_trip_and_package_is_readable_by_standard_tools(spark, tmp_path):
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n\0",
        "😀 long " * 400_000,
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://example.org/{n} é\r\n", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    assert (
        write_archives(
            pages_df.coalesce(1).selectExpr("*", "1 AS digest"),
            str(tmp_path),
            member_bytes=700,
        )
        == 6
    )
    records_df = resolve_revisits(
        read_records(read_index(spark, str(tmp_path))), "payload"
    )
    expected = [
        (f"http://example.org/{n}%20%C3%A9%0D%0A", (html or "").encode())
        for n, html in enumerate(htmls)
    ]
    assert_same_rows(records_df.select("url", "original.payload"), expected)

    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as package:
        resources = json.loads(package.read("datapackage.json"))["resources"]
        assert all(
            r["hash"] == f"sha256:{hashlib.sha256(package.read(r['path'])).hexdigest()}"
            for r in resources
        )
        warcs = [
            gzip.decompress(package.read(name))
            for name in package.namelist()
            if name.startswith("archive/")
        ]
    assert len(warcs) > 1 and b"".join(warcs).count(("é" * 50).encode()) == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_failed_task_leaves_no_partial_package(spark, tmp_path, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    failing_expr = "if(id = 5000, raise_error('executor lost'), 'urn:page')"
    pages_df = spark.range(6000, numPartitions=1).selectExpr(
        "id AS page_id", f"{failing_expr} AS url", "'short' AS html"
    )
    with pytest.raises(Exception, match="executor lost"):
        write_archives(pages_df, str(tmp_path))
    assert read_index(spark, str(tmp_path)).count() == 0


def test_large_package_is_split_across_partitions(spark, tmp_path):
    write_third_party_package(
        tmp_path / "large.wacz",
        [build_uncompressed_record(f"urn:{n}", b"x" * 100_000) for n in range(200)],
    )
    assert (
        get_largest_partition_share(read_records(read_index(spark, str(tmp_path))))
        < 0.5
    )


EDGE_CASE_PAGES = [
    *((n, None, "x" * 100) for n in range(10, 3000)),
    *((-n, "urn:short", "x" * 99) for n in range(1, 4)),
    *[(1, "urn:twice", "é" * 50)] * 2,
    *((page_id, "urn:other", "é" * 50) for page_id in (2, None)),
    *[(None, "urn:nameless", "y" * 100)] * 2,
    (3, "", None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_revisits_match_sql_for_skewed_payload_and_edge_cases(
    spark, tmp_path, as_if_large, rows
):
    pq.write_table(
        spark.createDataFrame(rows, PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet"
    )
    assert_matches_sql(
        plans.archived_pages(spark, str(tmp_path)), plans_sql.ARCHIVED_PAGES, tmp_path
    )


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    assert assert_matches_sql(
        plans.archived_pages(spark, sample_dir), plans_sql.ARCHIVED_PAGES, sample_dir
    )
