"""Hadoop file system helpers for marker files, scratch directories and intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

Arguments = ParamSpec("Arguments")


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> set[str]:
        """List the names of the files and subdirectories, non-recursively."""
        if not self.exists():
            return set()
        return {
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        }

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return bool(self._files.globStatus(self._new_path(f"{self.path}/{pattern}")))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._files.create(self._new_path(self._location, name), True)
        with closing(stream):
            stream.write(content)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._new_path(self._location, name))) as stream:
            return stream.readAllBytes().decode()

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it can never be partially written."""
        self.write_text(name, "")


class ManagedFolder(Folder):
    """A uniquely named directory created by this object. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)

    def unmark(self, name: str) -> None:
        """Delete a marker file."""
        self._files.delete(self._new_path(self._location, name), False)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._location)


_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
# Directories of the tables materialized in this thread's innermost `working_tables` block.
_STEP_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("step_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="forecourt-")


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a directory under `spark.checkpoint.dir` that is deleted on application exit."""
    folder = ManagedFolder(spark, shared_root(spark), f"forecourt-{label}")
    folder.discard_at_exit()
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Create a `scratch_folder` and return its path."""
    return scratch_folder(spark, label).path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics, so the table is broadcast only if it really is small. The
    `partition_by` columns move to the end of the schema and support partition pruning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    _STEP_FOLDERS.get([]).append(folder)
    rows.write.partitionBy(*partition_by).mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _TABLE_FOLDERS.pop(df).discard()


@contextmanager
def working_tables() -> Iterator[list[ManagedFolder]]:
    """Track the directories that `materialize` creates inside the block and delete them on exit."""
    folders: list[ManagedFolder] = []
    token = _STEP_FOLDERS.set(folders)
    try:
        yield folders
    finally:
        _STEP_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


def tidy(
    step: Callable[Arguments, DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> Callable[Arguments, DataFrame]:
    """Wrap `step` to materialize its result with `store`, then delete its intermediate tables.

    Cleanup also runs if the step fails. Input tables are not deleted.
    """

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with working_tables() as folders:
            result_df = store(step(*args, **kwargs))
            folders.remove(_TABLE_FOLDERS[result_df])
        _STEP_FOLDERS.get([]).append(_TABLE_FOLDERS[result_df])
        return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
