"""Utilities for the cluster's shared file system, including scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_concurrently


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster has to name one,
    because a machine's own disk is lost with the machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def is_unique_name(name: str) -> bool:
    return re.fullmatch(r"\d{8}T\d{6}-[0-9a-f]{12}", name) is not None


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/starloom-{purpose}-{generate_unique_name()}"


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


class FileSystem:
    """A thin wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def create_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def create_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Its name should come from ``generate_unique_name``."""
        self.create_folder(folder)
        self._fs.deleteOnExit(self._path(folder))

    def subfolders(self, folder: str, prefix: str = "") -> list[str]:
        statuses = self._fs.globStatus(self._path(f"{folder}/{prefix}*")) or []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a folder. Raises ``FileExistsError`` if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def files(self, pattern: str) -> list[str]:
        """List the names of the files that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_file(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or ``None`` if none match."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{generate_unique_name()}.tmp")
        final_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def remove_own(self, path: str) -> None:
        """Remove a file or folder that this run created."""
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))


class ScratchSpace:
    """Temporary storage for intermediate DataFrames, in a new folder under the shared folder.

    Materializing a result truncates its lineage, so losing an executor causes a re-read rather than a
    recomputation. It also gives Spark accurate size statistics for choosing broadcast joins.
    The folder remains available to lazily evaluated DataFrames until ``remove`` is called, the ``with``
    block exits or the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_shared_folder(spark, "scratch")
        self._used = False

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        if not self._used:
            self._used = True
            FileSystem(self._spark, self._folder).create_temporary_folder(self._folder)
        path = f"{self._folder}/{generate_unique_name()}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        return run_concurrently(self._spark, *(partial(self.keep, df) for df in dfs))

    def remove(self) -> None:
        if self._used:
            FileSystem(self._spark, self._folder).remove_own(self._folder)
