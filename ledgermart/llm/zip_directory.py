"""Locate the members of a ZIP or ZIP64 archive using range reads, without extracting it."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Record signatures and layouts from the ZIP specification. Unused fields are skipped as padding.
_END_MARK = b"PK\x05\x06"
_END = struct.Struct("<4s8xIIH")
_LOCATOR_MARK = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END_64_MARK = b"PK\x06\x06"
_END_64 = struct.Struct("<4s36xQQ")
_ENTRY_MARK = b"PK\x01\x02"
_ENTRY = struct.Struct("<4s6xH8xIIHHH8xI")
_LOCAL_MARK = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_EXTRA_64_TAG, _EXTRA = 1, struct.Struct("<HH")
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


class DamagedArchive(ValueError):
    """Raised when an archive is corrupt, truncated or uses an unsupported compression method."""


@dataclass(frozen=True)
class ZipMember:
    """An archive member with compressed size ``size`` and a local header at byte offset ``header``."""

    name: str
    method: int
    size: int
    header: int

    def start(self, file: pa.NativeFile) -> int:
        """Return the byte offset of the member's data.

        This requires reading the local header, whose extra field length can differ from the central directory's.
        """
        name_len, extra_len = _unpack_record(
            _LOCAL, _LOCAL_MARK, file.read_at(_LOCAL.size, self.header)
        )
        return self.header + _LOCAL.size + name_len + extra_len

    def lines(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the non-empty lines of a stored or deflated text member, which may itself be gzipped."""
        if self.method not in (STORED, DEFLATED):
            raise DamagedArchive(
                f"{self.name} has the unknown compression method {self.method}"
            )
        start = self.start(file)
        chunks = (
            file.read_at(min(_CHUNK_BYTES, self.size - n), start + n)
            for n in range(0, self.size, _CHUNK_BYTES)
        )
        if self.method == DEFLATED:
            chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
        if self.name.endswith(".gz"):
            chunks = _decompress_chunks(chunks, zlib.MAX_WBITS | 16)
        partial_line = b""
        for chunk in chunks:
            *lines, partial_line = (partial_line + chunk).split(b"\n")
            yield from filter(None, lines)
        if partial_line:
            yield partial_line


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        (
            method,
            size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_record(_ENTRY, _ENTRY_MARK, directory, pos)
        pos += _ENTRY.size
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        yield ZipMember(
            directory[pos : pos + name_len].decode(errors="replace"),
            method,
            size,
            header_offset,
        )
        pos += name_len + extra_len + comment_len


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and byte offset of the central directory."""
    tail_len = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = max(tail_len - _END.size + 1, 0)
    while (pos := tail.rfind(_END_MARK, 0, pos - 1 + len(_END_MARK))) >= 0:
        size, start, comment_len = _unpack_record(_END, _END_MARK, tail, pos)
        # The signature may also occur inside the archive comment.
        if pos + _END.size + comment_len != tail_len:
            continue
        if pos >= _LOCATOR.size and tail.startswith(_LOCATOR_MARK, pos - _LOCATOR.size):
            [zip64_end_offset] = _unpack_record(
                _LOCATOR, _LOCATOR_MARK, tail, pos - _LOCATOR.size
            )
            size, start = _unpack_record(
                _END_64, _END_64_MARK, file.read_at(_END_64.size, zip64_end_offset)
            )
        return size, start
    raise DamagedArchive("there is no end-of-directory record")


def _unpack_record(
    layout: struct.Struct, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise DamagedArchive(f"a record marked {signature!r} is missing or cut short")
    return layout.unpack_from(data, offset)[1:]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace the 32-bit overflow sentinels in ``values``, in order, with values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count:
        if len(extra) < _EXTRA.size + 8 * overflow_count:
            raise DamagedArchive("a ZIP64 extra field is missing or cut short")
        tag, length = _EXTRA.unpack_from(extra)
        if tag == _EXTRA_64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, _EXTRA.size)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[_EXTRA.size + length :]
    return values


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise DamagedArchive("a compressed member is cut short")
