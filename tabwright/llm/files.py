"""Binary file I/O for Spark tasks on a shared file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tabwright.runtime.storage import Folder

_BUFFER_BYTES = 2**20


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified path. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.matching("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.address


def open_file(address: str) -> pa.NativeFile:
    """Open a file for sequential or ranged reads."""
    file_system, path = _resolve_uri(address)
    return file_system.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_uri(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_uri(address: str) -> tuple[FileSystem, str]:
    if address.startswith("/"):
        return LocalFileSystem(), address
    return FileSystem.from_uri(quote(address, safe="/:@").replace("s3a://", "s3://", 1))
