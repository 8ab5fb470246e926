"""Folder operations on the Hadoop file systems configured for the Spark session."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class SharedPath:
    """A path or URI, resolved exactly as Spark's readers and writers resolve it."""

    spark: SparkSession
    path: str

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._call("makeQualified").toString()

    def exists(self) -> bool:
        return self._call("exists")

    def glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString() for status in self._call("globStatus") or []
        )

    def touch(self) -> None:
        """Create an empty file, which is atomic on every file system."""
        self._call("create", False).close()

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits."""
        self._call("mkdirs")
        self._call("deleteOnExit")

    def remove_own_folder(self) -> None:
        """Delete recursively. Use only on uniquely named folders the caller created in this run."""
        self._call("delete", True)

    def _call(self, method: str, *args):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        filesystem = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(filesystem, method)(path, *args)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder in the shared checkpoint folder, deleted on application exit."""
    folder = SharedPath(
        spark, f"{_get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder.uri()


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        SharedPath(spark, folder).remove_own_folder()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    if folder := spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )
