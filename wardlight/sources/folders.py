"""Folder utilities for Hadoop-compatible file systems, and working folders on the cluster's shared storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._touched: list[str] = []

    @property
    def uri(self) -> str:
        """The fully qualified, normalized URI."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, pattern: re.Pattern) -> Iterator[str]:
        """Recursively yield the relative paths of entries whose name matches. Matching folders are not traversed."""
        pending = [("", self._path)]
        while pending:
            prefix, folder = pending.pop()
            for entry in self._files.listStatus(folder):
                name = entry.getPath().getName()
                if pattern.search(name):
                    yield prefix + name
                elif entry.isDirectory():
                    pending.append((f"{prefix}{name}/", entry.getPath()))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._as_path(self._path, name))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file, failing if it exists."""
        with closing(
            self._files.create(self._as_path(self._path, name), False)
        ) as file:
            file.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self.write_text(name, "")
        self._touched.append(name)

    def remove_touched(self, keep_newest: int) -> None:
        """Delete the files this instance created with `touch`, except the `keep_newest` most recent."""
        while len(self._touched) > keep_newest:
            self._files.delete(self._as_path(self._path, self._touched.pop(0)), False)


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so `path` matches literally, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss."""
    if (
        folder := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def create_output_folder(spark: SparkSession, job_name: str) -> str:
    """Create a persistent output folder for a job with no configured output path."""
    return ManagedFolder(spark, get_shared_folder(spark), job_name).uri


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    folder.remove_on_exit()
    return folder.uri


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="wardlight-")
