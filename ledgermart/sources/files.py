"""Utilities for directories and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("Path")
        self._system = self._path(root).getFileSystem(self._conf)
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List names in ``directory``, excluding hidden and control files. Return an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def empty_files(self, path: str) -> Iterator[str]:
        """Yield the URIs of zero-byte files at or under ``path``, excluding hidden and control files."""
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath()
            if entry_path.getName().startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                yield from self.empty_files(entry_path.toString())
            elif not status.getLen():
                yield entry_path.toUri().toString()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def read_json(self, path: str, default: dict) -> dict:
        return json.loads(self.read_bytes(path)) if self.exists(path) else default

    def read_bytes(self, path: str) -> bytes:
        with closing(self._control_system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_json(self, path: str, content: dict) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically, so readers see either the old or the new content."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        with closing(self._control_system.create(temp_path)) as stream:
            stream.write(content)
        # A local rename overwrites its target; other file systems need the explicit OVERWRITE option.
        if self._is_local and self._control_system.rename(temp_path, self._path(path)):
            return
        rename_enum = self._class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._class("FileContext").getFileContext(
            self._system.getUri(), self._conf
        )
        context.rename(temp_path, self._path(path), options)

    def new_folder(
        self, parent: str, prefix: str, ends_with_application: bool = False
    ) -> str:
        """Create a uniquely named directory that can be deleted with ``remove``, and return its path."""
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._own_folders.add(directory)
        if ends_with_application:
            self._system.deleteOnExit(self._path(directory))
        return directory

    def remove(self, directory: str) -> None:
        """Delete a directory created by this instance's ``new_folder``. Raise ``KeyError`` for any other path."""
        self._own_folders.remove(directory)
        self._system.delete(self._path(directory), True)
        self._system.cancelDeleteOnExit(self._path(directory))

    def _class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    @cached_property
    def _control_system(self):
        """File system for control files. Skips local checksum files, which cannot be updated atomically with the data."""
        if not self._is_local:
            return self._system
        raw_fs = self._class("RawLocalFileSystem")()
        raw_fs.initialize(self._system.getUri(), self._conf)
        return raw_fs
