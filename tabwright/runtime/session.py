"""Spark session setup, checkpointing and the shared working folder."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime.storage import ManagedFolder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE = "tabwright"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's default settings. Any other classic (non-Connect) session also works."""
    builder = SparkSession.builder.appName(_PACKAGE).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        location = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if location:
            return location
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PACKAGE}-"))
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/{_PACKAGE}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that its rows and partitioning survive executor loss.

    The files are deleted when the application ends, or earlier if the session cleans up unreferenced checkpoints.
    """
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        location = get_shared_folder(df.sparkSession)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(location)
    checkpointed_df = df.checkpoint()
    _get_checkpoint_folder(checkpointed_df).remove_at_exit()
    return checkpointed_df


@contextmanager
def temporary_checkpoint(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a ``checkpoint`` that is the only on-disk copy of its rows, and delete it on exit.

    Spark removes the upstream shuffle files as soon as it is written, instead of waiting for garbage collection.
    """
    with _with_session_setting(
        df, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ) as isolated_df:
        checkpointed_df = checkpoint(isolated_df)
    try:
        yield checkpointed_df
    finally:
        _get_checkpoint_folder(checkpointed_df).remove()


def with_small_arrow_batches(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Yield ``df`` in an isolated session that limits Arrow batches to 1 MiB. The DataFrame is uncached on exit.

    Small batches avoid buffer reallocation for large binary values and let Python process one while the next is sent.
    """
    return _with_session_setting(
        df, "spark.sql.execution.arrow.maxBytesPerBatch", 2**20
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        app_id = sc.applicationId
        if app_id in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        folder = ManagedFolder(spark, new_shared_path(spark, "package"))
        if folder.address.startswith("file:") and not is_local(spark):
            logger.warning(
                "%s is a local path, so it must be mounted on every executor",
                CHECKPOINT_SETTING,
            )
        folder.write_bytes(f"{_PACKAGE}-workers.zip", buffer.getvalue())
        folder.remove_at_exit()
        sc.addPyFile(folder.path(f"{_PACKAGE}-workers.zip"))
        _shipped_app_ids.add(app_id)


@contextmanager
def _with_session_setting(
    df: DataFrame, setting: str, value: int | bool
) -> Iterator[DataFrame]:
    """Yield ``df`` in an isolated session with one setting overridden, leaving the caller's session unchanged."""
    spark = df.sparkSession
    view_name = f"{_PACKAGE}_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, inherited_value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            isolated_session.conf.set(name, inherited_value)
    isolated_session.conf.set(setting, value)
    df.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_checkpoint_folder(checkpointed_df: DataFrame) -> ManagedFolder:
    return ManagedFolder(
        checkpointed_df.sparkSession,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
