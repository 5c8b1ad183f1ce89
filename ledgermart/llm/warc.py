"""Serialize and parse individual WARC records (ISO 28500) and CDXJ index lines."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from ledgermart.llm.zip_directory import DamagedArchive

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MARK = b"\x1f\x8b"
_GZIP = zlib.MAX_WBITS | 16
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access. Headers set to None are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers (keyed by lowercase name) and payload."""
    if data.startswith(_GZIP_MARK):
        data = zlib.decompress(data, _GZIP)
    head, _, body = data.partition(_BLANK_LINE)
    version, *lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise DamagedArchive("the index points at something that is not a whole record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block


def target_uri(url: str | None) -> str:
    """Percent-encode ``url`` for use in a header, defaulting to ``about:blank`` if it is None or empty."""
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def write_index_line(uri: str, timestamp: str, **fields: object) -> bytes:
    """Serialize a CDXJ index line that sorts by reversed host, then path, then timestamp."""
    host, _, path = uri.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    return f"{key} {timestamp} {json.dumps({'url': uri, **fields})}\n".encode()


def read_index_line(line: bytes) -> dict:
    """Parse a CDXJ index line into a dict of its fields, including ``timestamp``."""
    _, timestamp, fields = line.decode().split(" ", 2)
    return {**json.loads(fields), "timestamp": timestamp}
