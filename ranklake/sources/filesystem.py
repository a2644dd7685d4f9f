"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

_MAX_PARALLEL_CALLS = 32


class StoragePath:
    """A thin wrapper around a Hadoop path, for listings and small marker files. Use Spark for data I/O."""

    def __init__(self, jvm, filesystem, path) -> None:
        self._jvm = jvm
        self._filesystem = filesystem
        self._path = path

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> StoragePath:
        """Resolve `path` using the session's Hadoop configuration."""
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        filesystem = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(spark._jvm, filesystem, filesystem.makeQualified(hadoop_path))

    def __truediv__(self, relative_path: str) -> StoragePath:
        return self._at(self._path.suffix(f"/{relative_path}"))

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The percent-encoded URI."""
        return self._path.toUri().toString()

    @property
    def mounted_path(self) -> str | None:
        """The POSIX path if this is on a local disk or shared mount, otherwise None."""
        uri = self._path.toUri()
        return (
            uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None
        )

    @property
    def parent(self) -> StoragePath:
        return self._at(self._path.getParent())

    def at_uri(self, uri: str) -> StoragePath:
        """Resolve a percent-encoded URI, such as `_metadata.file_path`, on the same file system."""
        return self._at(
            getattr(self._jvm, "org.apache.hadoop.fs.Path")(
                getattr(self._jvm, "java.net.URI")(uri)
            )
        )

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def stamp(self) -> tuple[int, int, int]:
        """Return this path's file count, total bytes and modification time, for change detection."""
        summary = self._filesystem.getContentSummary(self._path)
        modification_time = self._filesystem.getFileStatus(
            self._path
        ).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modification_time

    def entries(self) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_folder)` for each entry visible to Spark, or nothing if the folder is missing."""
        if self.exists():
            for status in self._filesystem.listStatus(self._path):
                name = status.getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name, status.isDirectory()

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(name for name, is_folder in self.entries() if is_folder)

    def files(self) -> Iterator[str]:
        """Yield relative file paths, listing subfolders recursively and lazily."""
        for name, is_folder in self.entries():
            if is_folder:
                yield from (
                    f"{name}/{child_path}" for child_path in (self / name).files()
                )
            else:
                yield name

    def make_folder(self) -> None:
        if not self.exists():
            self._filesystem.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        target.parent.make_folder()
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def replace(self, target: StoragePath) -> None:
        """Atomically replace the existing file `target` with this file."""
        if not self._filesystem.rename(self._path, target._path):
            # HDFS only overwrites on rename with an explicit OVERWRITE option, which the FileContext API exposes.
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._jvm.java.lang.reflect.Array.newInstance(
                hadoop.Options.Rename.OVERWRITE.getClass(), 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._filesystem.getUri(), self._filesystem.getConf()
            )
            context.rename(self._path, target._path, options)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder path without creating the folder."""
        return ManagedFolder(
            self._jvm,
            self._filesystem,
            self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}"),
        )

    def _at(self, path) -> StoragePath:
        return StoragePath(self._jvm, self._filesystem, path)


class ManagedFolder(StoragePath):
    """A folder owned by the current run, and therefore the only path type that supports deletion."""

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the folder exists and contains at least one data file."""
    return any(StoragePath.of(spark, path).files())


def run_in_parallel(func: Callable[[Any], None], items: Iterable) -> None:
    """Run one file system call per item in a thread pool, consuming `items` lazily in chunks."""
    pending = iter(items)
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        while chunk := list(islice(pending, 16 * _MAX_PARALLEL_CALLS)):
            list(pool.map(func, chunk))
