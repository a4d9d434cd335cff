"""Binary file I/O for Spark tasks through Arrow's file systems (local, HDFS, S3, GCS)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from chartloom.errors import StorageError
from chartloom.sources.storage import as_uri, list_child_names, staging_folder

BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TaskFolder:
    """A folder on shared storage that Spark tasks can read and write."""

    uri: str
    staging: str = ""

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", self.uri))
        return fs, f"{root}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self._locate(name)
        return fs.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a staging file and rename it on success, so that task failures and retries are safe."""
        fs, staging_path = self._locate(f"{self.staging}/{uuid.uuid4().hex}")
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(staging_path, self._locate(name)[1])


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise if the output folder is not empty: the corpus writers never overwrite or append to existing output."""
    if list_child_names(spark, folder):
        raise StorageError(f"{folder} is not empty; choose a new output folder.")


@contextmanager
def new_task_folder(spark: SparkSession, folder: str) -> Iterator[TaskFolder]:
    """Yield a ``TaskFolder`` that tasks can write to within this context. ``folder`` must be new or empty."""
    require_empty(spark, folder)
    with staging_folder(spark, folder) as staging:
        yield TaskFolder(as_uri(spark, folder), staging)
