"""Directory listings and small metadata files on any Hadoop-compatible file system.

Table data is read and written by Spark tasks and never passes through this module.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from driftload.errors import ConcurrentWriteError

MAX_CONCURRENT_MOVES = 16

# Files and directories created by this run. Nothing else is ever deleted.
_made: set[str] = set()


@dataclass(frozen=True)
class ListingEntry:
    """A file or directory in a listing. `modified_at` is in UTC."""

    path: StoragePath
    is_folder: bool
    size: int
    modified_at: datetime


class StoragePath:
    """A fully qualified local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, location: str, file_system: Any = None):
        """If `file_system` is provided, assume `location` is qualified and skip the JVM calls."""
        self._spark = spark
        if file_system is None:
            path = self._java("org.apache.hadoop.fs.Path")(str(location))
            file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
            location = file_system.makeQualified(path).toString()
        self._fs = file_system
        self._text = location

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text.rstrip('/')}/{name}", self._fs)

    @property
    def name(self) -> str:
        """The last path segment: a file or directory name, or the bucket name at a bucket root."""
        return self._text.rstrip("/").rsplit("/", 1)[-1]

    @property
    def uri(self) -> str:
        """The percent-encoded form, as Spark reports it in `_metadata.file_path`."""
        return self._path.toUri().toString()

    def relative(self, location: str) -> str:
        """Return the relative path of a fully qualified location under this directory."""
        return location.removeprefix(self._text).lstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def listing(self, names: Iterable[str] | None = None) -> list[ListingEntry]:
        """List this directory non-recursively, optionally restricted to `names`."""
        if names is None:
            statuses = self._fs.listStatus(self._path)
        else:
            children = (self / name for name in names)
            statuses = [
                self._fs.getFileStatus(child._path)
                for child in children
                if child.exists()
            ]
        entries = [
            ListingEntry(
                StoragePath(self._spark, status.getPath().toString(), self._fs),
                status.isDirectory(),
                status.getLen(),
                datetime(1970, 1, 1)
                + timedelta(milliseconds=status.getModificationTime()),
            )
            for status in statuses
        ]
        return sorted(entries, key=lambda entry: entry.path.name)

    def first_line(self) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        decoder = self._java("java.io.InputStreamReader")(
            self._fs.open(self._path), "UTF-8"
        )
        reader = self._java("java.io.BufferedReader")(decoder)
        try:
            return reader.readLine()
        finally:
            reader.close()

    def write_line(self, line: str) -> None:
        self.write_bytes(f"{line}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename a fully written file or directory to `target`, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise ConcurrentWriteError(f"{target} already exists")
        if self._is_own():
            _made.add(str(target))

    def remove_if_own(self) -> bool:
        """Delete this path and return True if this run created it, otherwise return False."""
        if is_owned := self._is_own():
            self._fs.delete(self._path, True)
            _made.discard(self._text)
        return is_owned

    def new_folder(self, prefix: str) -> OwnedDirectory:
        """Reserve a uniquely named subdirectory."""
        return OwnedDirectory(self, prefix)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    def _is_own(self) -> bool:
        return self._text in _made or self._text.rpartition("/")[0] in _made

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)


class OwnedDirectory(StoragePath):
    """A uniquely named directory owned by this run. A run may only delete directories it owns."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(
            parent._spark, str(parent / f"{prefix}-{uuid4().hex}"), parent._fs
        )
        _made.add(self._text)

    def remove(self) -> None:
        self.remove_if_own()

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        """Delete the directory if the block raises, so that no partial output remains."""
        try:
            yield
        except Exception:
            self.remove()
            raise


def move_all(moves: Iterable[tuple[StoragePath, StoragePath]]) -> None:
    """Move paths to their targets concurrently, because renames are slow on object stores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
        for future in [pool.submit(source.move_to, target) for source, target in moves]:
            future.result()


class VersionedDocument:
    """A small JSON document whose updates are saved as sequentially numbered revisions.

    Each revision is committed with a rename, so readers never see a partial write.
    """

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._latest = 0

    def latest_number(self) -> int:
        """Return the latest revision number, or 0 if there is none.

        The directory is not listed again once a revision has been found.
        """
        if not self._latest:
            stems = (name.removesuffix(".json") for name in self._folder.names())
            self._latest = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while self._file(self._latest + 1).exists():
            self._latest += 1
        return self._latest

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(self._file(number).first_line())

    def latest(self) -> dict[str, Any] | None:
        number = self.latest_number()
        return self.read(number) if number else None

    def save(self, document: dict[str, Any], number: int | None = None) -> None:
        """Save revision `number` (default: the next). Fails if another writer already saved it."""
        temp_file = self._folder / f".draft-{uuid4().hex}"
        temp_file.write_line(json.dumps(document))
        temp_file.move_to(self._file(number or self.latest_number() + 1))

    def _file(self, number: int) -> StoragePath:
        return self._folder / f"{number:08d}.json"
