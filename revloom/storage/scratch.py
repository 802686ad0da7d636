"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from revloom.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/revloom-{purpose}-{uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _single_machine_folder().name


@cache
def _single_machine_folder() -> TemporaryDirectory:
    """Return the local-mode fallback checkpoint directory, deleted at process exit. Does not modify the session."""
    return TemporaryDirectory(prefix="revloom-", ignore_cleanup_errors=True)


class ScratchFolder(Folder):
    """A uniquely named temporary directory. These are the only directories the library deletes.

    As a context manager, it returns its path and deletes the directory on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "scratch"))

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule the written data for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


class Steps:
    """Context manager that stores a multi-step job's intermediate results and deletes them on exit.

    Materialized steps are never recomputed, so inside the block Spark deletes shuffle files as each query finishes.
    The job then needs disk space for its largest step rather than for all steps combined.
    """

    # Per-session stack of previous shuffle cleanup settings. The last block to exit restores the original value.
    _found: dict[SparkSession, list[str]] = WeakKeyDictionary()
    _lock = Lock()

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> "Steps":
        with self._lock:
            self._found.setdefault(self._spark, []).append(
                self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            )
            self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        with self._lock:
            self._spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, self._found[self._spark].pop()
            )
        self.release(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows` for the duration of the block. `replacing` is released after the write completes."""
        folder = ScratchFolder(self._spark)
        materialized_df = _write_and_read(rows, folder.path)
        self._folders[materialized_df] = folder
        self.release(replacing)
        return materialized_df

    def release(self, *dfs: DataFrame | None) -> None:
        """Delete results that are no longer needed. DataFrames not stored by this instance are ignored."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                folder.remove()

    def keep(self, df: DataFrame) -> None:
        """Retain a result stored by this instance until the application exits."""
        if folder := self._folders.pop(df, None):
            folder.remove_at_exit()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner accurate size statistics."""
    folder = ScratchFolder(rows.sparkSession)
    materialized_df = _write_and_read(rows, folder.path)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but deletes the files on block exit so they do not accumulate in a long-running stream."""
    with ScratchFolder(rows.sparkSession) as path:
        yield _write_and_read(rows, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
