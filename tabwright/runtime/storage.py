"""Small-file I/O and folder listings on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._file_system.makeQualified(
            self._path_class(self.location)
        ).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._path_class(self.location))

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._file_system.getContentSummary(self._hadoop_path(name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move(self, name: str, new_name: str) -> None:
        destination = self._hadoop_path(new_name)
        self._file_system.mkdirs(destination.getParent())
        if not self._file_system.rename(self._hadoop_path(name), destination):
            raise OSError(f"Could not move {self.path(name)} to {self.path(new_name)}")

    def vacate(self, name: str) -> str:
        """Prepare ``name`` for writing and return its path.

        Existing content is archived under ``_replaced/``, so a rerun never overwrites an earlier result.
        """
        if self.exists(name):
            self.move(name, f"_replaced/{name}-{uuid.uuid4().hex}")
        self._written.add(name)
        return self.path(name)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._file_system.open(self._hadoop_path(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._create(temp_name, content)
        self.vacate(name)
        self.move(temp_name, name)

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(
            name, json.dumps(document, indent=2, ensure_ascii=False).encode()
        )

    def discard(self, name: str) -> None:
        """Delete a file or folder only if it was written through this instance."""
        if name in self._written:
            self._file_system.delete(self._hadoop_path(name), True)
            self._written.remove(name)

    def _create(self, name: str, content: bytes) -> None:
        path = self._file_system.makeQualified(self._hadoop_path(name))
        if path.toUri().getScheme() == "file":
            # Write local or mounted paths directly to avoid sending large payloads through the slow JVM gateway.
            local_path = Path(path.toUri().getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            local_path.write_bytes(content)
        else:
            with closing(self._file_system.create(path, False)) as stream:
                stream.write(content)

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._path_class(self.location).getFileSystem(hadoop_conf)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))


class ManagedFolder(Folder):
    """A folder created and owned by the library, and therefore safe to delete."""

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path_class(self.location))

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path_class(self.location))
        self._file_system.delete(self._path_class(self.location), True)
