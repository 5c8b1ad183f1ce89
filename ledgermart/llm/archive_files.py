"""Access archive files from within a Spark task."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from ledgermart.llm.zip_directory import DamagedArchive

SUFFIX = ".wacz"
WARC_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", location, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


@contextmanager
def open_archive(location: str) -> Iterator[pa.NativeFile]:
    """Open an archive for range reads. Corruption errors inside the block are re-raised with its location."""
    filesystem, path = resolve(location)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise DamagedArchive(f"{location}: {error!r}") from error
