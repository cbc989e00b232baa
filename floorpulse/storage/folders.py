"""Directories with atomic writes on any Hadoop file system."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

METADATA_FILE = "_note.json"


class Folder:
    """A directory whose entries are written to a hidden staging path and then renamed into place.

    Requires a single writer and a file system with atomic renames. Entries are never
    overwritten, and `discard` only deletes those written by this instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_file(self) -> bool:
        return self._files.isFile(self._locate())

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._locate()):
            return []
        names = [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate())
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        return self._files.getContentSummary(self._locate()).getLength()

    def files(self) -> dict[str, list[int]]:
        """List non-hidden files recursively, mapping each path to its size and modification time."""
        file_stats, pending_dirs = {}, [self._locate()]
        while pending_dirs:
            for status in self._files.listStatus(pending_dirs.pop()):
                path = status.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_dirs.append(path)
                else:
                    file_stats[path.toString()] = [
                        status.getLen(),
                        status.getModificationTime(),
                    ]
        return file_stats

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Write rows to the Parquet directory `name` unless it exists. See `note_of` for `metadata`."""
        if self.has(name):
            return
        staging_name = self._stage()
        try:
            rows.write.parquet(self / staging_name, partitionBy=partition_by)
            if metadata is not None:
                staging_dir = Folder(self.spark, self / staging_name)
                staging_dir.write_json(
                    METADATA_FILE, {**metadata, "entries": staging_dir.names()}
                )
            self._reveal(staging_name, name)
        finally:
            self.discard(staging_name)

    def note_of(self, name: str) -> dict:
        """Return a published directory's metadata, including its `entries` at publish time."""
        return self.read_json(f"{name}/{METADATA_FILE}")

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file unless it already exists."""
        if self.has(name):
            return
        staging_name = self._stage()
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self._reveal(staging_name, name)

    def read_json(self, name: str) -> Any:
        """Read a small JSON file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_scratch(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self / name

    def discard(self, name: str) -> None:
        """Delete an entry, or a path inside it, only if this instance wrote the entry."""
        if name.partition("/")[0] in self._written:
            self._written.discard(name)
            self._files.delete(self._locate(name), True)

    def _stage(self) -> str:
        name = f"_staged-{uuid.uuid4().hex}"
        self._written.add(name)
        return name

    def _reveal(self, staging_name: str, name: str) -> None:
        if self.has(name) or not self._files.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise OSError(
                f"could not publish {self / name}; is another writer running?"
            )
        self._written.remove(staging_name)
        self._written.add(name)

    def _locate(self, name: str | None = None):
        return self._hadoop_path(self.path if name is None else self / name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())
