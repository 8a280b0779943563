"""Working directories on the cluster's shared file system.

Intermediate results are written as tables under ``spark.checkpoint.dir``. They survive executor
loss and give the planner accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

# Maps each DataFrame returned by ``materialize`` to its storage location.
_MATERIALIZED: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_SCOPE: ContextVar[list[Folder] | None] = ContextVar("temporary_tables", default=None)


class Folder:
    """A folder on any file system accessible to Spark; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = _resolve_hadoop_path(self)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding staging and hidden entries."""
        file_system, path = _resolve_hadoop_path(self)
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = _resolve_hadoop_path(self)
        return file_system.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        file_system, path = _resolve_hadoop_path(self / name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as a Parquet table; the result is empty if nothing has been written yet."""
        paths = [self.path] if self.exists() else []
        return self.spark.read.schema(schema).parquet(*paths)

    def stream(
        self, schema: StructType | str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files in the folder. The path may also be a glob or a single file."""
        reader = self.spark.readStream.schema(schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        file_system, path = _resolve_hadoop_path(self)
        # The file source rejects a single file unless its path is a glob pattern.
        if file_system.exists(path) and file_system.getFileStatus(path).isFile():
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)


def _resolve_hadoop_path(folder: Folder) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder, using the cluster's credentials."""
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


class Publisher:
    """Publishes entries to a folder atomically and at most once.

    Each entry is written to a hidden staging path and then renamed. Like streaming checkpoints,
    this requires a file system with atomic renames.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._published: set[str] = set()

    def entry(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging path and publish it as ``name``, unless ``name`` already exists."""
        if not (self.folder / name).exists():
            staging = self._draft()
            write(staging.path)
            self._reveal(staging, name)

    def table(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write ``df`` as the Parquet table ``name``, unless it already exists."""
        self.entry(name, df.write.partitionBy(*partition_by).parquet)

    def table_unless_empty(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the new Parquet table ``name``, discarding the output if it is empty."""
        staging = self._draft()
        df.write.parquet(staging.path)
        if staging.read(df.schema).isEmpty():
            _delete_temp_folder(staging)
        else:
            self._reveal(staging, name)

    def text(self, name: str, content: str) -> None:
        """Write a small text file, raising ``FileExistsError`` if it already exists."""
        staging = self._draft()
        file_system, path = _resolve_hadoop_path(staging)
        stream = file_system.create(path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self._reveal(staging, name)

    def retain(self, names: set[str]) -> None:
        """Delete entries published by this instance, except ``names``. Other entries are unaffected."""
        for name in self._published - names:
            _delete_temp_folder(self.folder / name)
        self._published &= names

    def _draft(self) -> Folder:
        return self.folder / f"_draft-{uuid.uuid4().hex}"

    def _reveal(self, staging: Folder, name: str) -> None:
        file_system, target = _resolve_hadoop_path(self.folder / name)
        if file_system.exists(target) or not file_system.rename(
            _resolve_hadoop_path(staging)[1], target
        ):
            raise FileExistsError(
                f"another writer has published {name} in {self.folder.path}"
            )
        self._published.add(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> Folder:
    """Return the checkpoint root shared by all executors. Only local mode may fall back to local disk."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripline-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)


def work_folder(spark: SparkSession, work_dir: str | None = None) -> Folder:
    """Return a job's output folder: ``work_dir`` if given, otherwise a new one under the shared root."""
    if work_dir is not None:
        return Folder(spark, work_dir)
    return (
        shared_root(spark)
        / f"tripline-{spark.sparkContext.applicationId}"
        / uuid.uuid4().hex
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing a temporary table under the shared root.

    The table is deleted by ``release`` or when the application exits.
    """
    folder = work_folder(df.sparkSession)
    df.write.parquet(folder.path)
    file_system, path = _resolve_hadoop_path(folder)
    file_system.deleteOnExit(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _MATERIALIZED[materialized_df] = folder
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the tables backing DataFrames returned by ``materialize``. They must not be read again."""
    for df in materialized_dfs:
        _delete_temp_folder(_MATERIALIZED.pop(df))


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables this thread materialized in the block. Streams need this per batch.

    Yields a function that exempts a materialized DataFrame from this scope's cleanup and returns it.
    """
    temp_folders: list[Folder] = []
    parent_scope = _SCOPE.get()
    token = _SCOPE.set(temp_folders)

    def retain(materialized_df: DataFrame) -> DataFrame:
        temp_folders.remove(_MATERIALIZED[materialized_df])
        if parent_scope is not None:
            parent_scope.append(_MATERIALIZED[materialized_df])
        return materialized_df

    try:
        yield retain
    finally:
        _SCOPE.reset(token)
        for folder in temp_folders:
            _delete_temp_folder(folder)


def _delete_temp_folder(folder: Folder) -> None:
    file_system, path = _resolve_hadoop_path(folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def materialize_measured(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric (row count by default) in the same pass."""
    observation = Observation()
    metric = count("*") if metric is None else metric
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def next_version(folder: Folder) -> str:
    """Return the name of the next version in a folder of numbered versions."""
    versions = folder.names()
    return f"v{int(versions[-1][1:]) + 1 if versions else 1:08d}"


def latest_version(folder: Folder) -> Folder:
    """Return the latest numbered version in a folder."""
    versions = folder.names()
    if not versions:
        raise FileNotFoundError(f"nothing has been saved in {folder.path}")
    return folder / versions[-1]


def save_snapshot(folder: Folder, df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` as the next numbered version of a table and read that version back.

    Readers of earlier versions are unaffected, and a failed run never publishes a partial table.
    """
    name = next_version(folder)
    Publisher(folder).table(name, df, *partition_by)
    return (folder / name).read(df.schema).select(*df.columns)


def load_snapshot(folder: Folder) -> DataFrame:
    """Read the latest version written to the folder by ``save_snapshot``."""
    return folder.spark.read.parquet(latest_version(folder).path)
