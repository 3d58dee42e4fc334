"""Folder helpers for Hadoop-compatible file systems, and scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import freeing_shuffle_files


class Folder:
    """A Hadoop path wrapper providing the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for code that is unaware of Hadoop's default file system."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes, keyed by name, or an empty dict if the folder does not exist."""
        entries = self._files.listStatus(self._hadoop_path) if self.exists() else []
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in (entries[index] for index in range(len(entries)))
        }

    def name_after(self, prefix: str) -> str | None:
        """Return the name suffix of the first entry starting with ``prefix`` (plain text, not a glob), or None."""
        pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path) + f"/{prefix}*"
        entries = self._files.globStatus(
            getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
        )
        return entries[0].getPath().getName().removeprefix(prefix) if entries else None

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._files.create(self._hadoop_path, False).close()


class ManagedFolder(Folder):
    """A folder whose contents are written by the current run. Only managed folders can be deleted."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        self._files.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="candlewick-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder and return its path. It is deleted when the application exits."""
    folder = _new_managed_folder(spark, purpose)
    folder.remove_at_exit()
    return folder.path


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Only lists their folders; no data is read."""
    files = [unquote(uri).rsplit("/", 1) for uri in rows.inputFiles()]
    sizes_by_folder = {
        folder: Folder(rows.sparkSession, folder).sizes()
        for folder in {folder for folder, _ in files}
    }
    return sum(sizes_by_folder[folder].get(name, 0) for folder, name in files)


def materialize(rows: DataFrame, **options: int | str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed once and lineage is truncated.

    Any ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, "rows"), **options
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits so long-running streams do not leak them."""
    folder = _new_managed_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder.path)
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike ``materialize``, this preserves partitions and the order within them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _new_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(
        get_shared_folder(spark), f"candlewick-{purpose}-{uuid.uuid4().hex}"
    )


def _write_and_read(rows: DataFrame, path: str, **options: int | str) -> DataFrame:
    with freeing_shuffle_files(rows.sparkSession):
        rows.write.options(**options).mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
