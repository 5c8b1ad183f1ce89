"""Write web pages as indexed WARC records in ZIP packages (WACZ), deduplicating payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, length, struct

from ledgermart.llm import warc
from ledgermart.llm.archive_files import INDEX_FOLDER, SUFFIX, WARC_FOLDER, resolve
from ledgermart.llm.batches import prepare_workers, iter_text_slices
from ledgermart.operators.joins import lookup
from ledgermart.sources.files import HadoopFileSystem
from ledgermart.sources.scratch import discard, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 4


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    member_bytes: int = 128 << 20,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to an empty ``output_dir`` and return the count.

    The payload is the UTF-8 HTML, or empty for null. Among duplicate payloads of at least ``min_revisit_bytes``,
    the rows with the smallest ID become responses and the rest become revisits; null IDs sort last. The ID is
    written to the ``WARC-Page-ID`` header, and ``captured_at`` defaults to now. Other columns are ignored.

    Each task streams one package, starting a new WARC member and index every ``member_bytes``. It writes to a
    hidden temporary file and then renames it, so a failed or retried task leaves no partial or duplicate output.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    hadoop_fs = HadoopFileSystem(spark, output_dir)
    if hadoop_fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    hadoop_fs.make_folder(output_dir)
    location, captured_at = hadoop_fs.qualified(output_dir), (
        captured_at or datetime.now()
    ).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        if first_row := next(rows, None):
            filesystem, path = resolve(location)
            temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as file, zipfile.ZipFile(file, "w") as package:
                count = _write_package(
                    package, chain([first_row], rows), captured_at, member_bytes
                )
            filesystem.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06}{SUFFIX}"
            )
            yield pa.record_batch({"records": [count]})

    payloads_df = pages_df.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = payloads_df.selectExpr("*", "sha2(payload, 256) AS digest")
    originals_df = materialize(
        _find_original_pages(payloads_df.filter(length("payload") >= min_revisit_bytes))
    )
    record_counts_df = lookup(payloads_df, originals_df, ["digest"]).mapInArrow(
        write_partition, "records long"
    )
    count = record_counts_df.selectExpr("coalesce(sum(records), 0)").collect()[0][0]
    discard(originals_df)
    return count


def _find_original_pages(payloads_df: DataFrame) -> DataFrame:
    """Return the page with the smallest ID for each duplicated payload."""
    first_page = F.min(
        struct(isnull("page_id").alias("nameless"), "page_id", "url")
    ).alias("original")
    return (
        payloads_df.groupBy("digest")
        .agg(first_page, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def _write_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    captured_at: datetime,
    member_bytes: int,
) -> int:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def iter_member_records(
        remaining_pages: Iterable[dict], name: str, index_lines: list[bytes]
    ) -> Iterator[bytes]:
        offset = 0
        for page in remaining_pages:
            headers, block = _build_record(page, warc_date)
            record = warc.write_record(headers, block, _COMPRESSION_LEVEL)
            mime = "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
            fields = dict(
                mime=mime,
                status=200,
                digest=headers["WARC-Payload-Digest"],
                filename=name,
            )
            uri = headers["WARC-Target-URI"]
            index_lines.append(
                warc.write_index_line(
                    uri, cdx_timestamp, **fields, offset=offset, length=len(record)
                )
            )
            yield record
            offset += len(record)
            if offset >= member_bytes:
                return

    resources = []
    entry_pages = [{"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}]
    count = 0
    for member_no, first_page in enumerate(pages):
        name, index_lines = f"data-{member_no:05}.warc.gz", []
        resources.append(
            _write_member(
                package,
                WARC_FOLDER + name,
                iter_member_records(chain([first_page], pages), name, index_lines),
            )
        )
        compressed_index = gzip.compress(
            b"".join(sorted(index_lines)), _COMPRESSION_LEVEL, mtime=0
        )
        resources.append(
            _write_member(
                package, f"{INDEX_FOLDER}data-{member_no:05}.cdx.gz", [compressed_index]
            )
        )
        entry_pages.append({"url": warc.target_uri(first_page["url"]), "ts": warc_date})
        count += len(index_lines)
    resources.append(
        _write_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in entry_pages),
        )
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": warc_date,
        "resources": resources,
    }
    _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return count


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    def build_record_id(source_page: dict) -> str:
        name = json.dumps(
            [str(source_page["page_id"]), source_page["url"], page["digest"], warc_date]
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc.target_uri(page["url"]),
        "WARC-Page-ID": (
            None if page["page_id"] is None else " ".join(str(page["page_id"]).split())
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(page["payload"])
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return headers, http_headers + page["payload"]
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": warc.target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        },
        http_headers,
    )
