"""Storage helpers for job output and intermediate tables, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chartloom.errors import StorageError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_MARKER = "_CHARTLOOM_OUTPUT"

_MIN_SPLIT_BYTES = 4 << 20
_STAGE_CLEANUP: ContextVar[ExitStack | None] = ContextVar("stage_cleanup", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside ``folder``; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every cluster node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, where data outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise StorageError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="chartloom-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def prepare_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Validate, mark and return a job's output folder, defaulting to a new temporary path.

    A rerun overwrites the job's tables, so the folder must not overlap the input and must be new, empty or marked as
    the output of an earlier run. Files that this library did not write are never overwritten.
    """
    if output_dir is None:
        return new_temp_folder(spark, "output")
    source = as_uri(spark, data_dir) + "/"
    target = as_uri(spark, output_dir) + "/"
    if source.startswith(target) or target.startswith(source):
        raise StorageError(
            f"The output folder {output_dir} must lie apart from the input {data_dir}."
        )
    if not exists(spark, f"{output_dir}/{OUTPUT_MARKER}"):
        if list_child_names(spark, output_dir):
            raise StorageError(
                f"{output_dir} holds files that no job wrote; choose a new or empty output folder."
            )
        write_small_file(spark, f"{output_dir}/{OUTPUT_MARKER}", "")
    return str(output_dir).rstrip("/")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder in ``parent``, yield its name, and delete only that folder on exit."""
    name = f"_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    try:
        yield name
    finally:
        fs.delete(hadoop_path, True)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 text file at ``path`` without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a new JSON file via a temporary file and a rename, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    write_small_file(spark, temp_path, json.dumps(content))
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise StorageError(
            f"{path} could not be written; is another job writing there?"
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a stored table's size on disk, in bytes, from its query plan statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it is too small for Spark to split across all cores.

    Even a few megabytes of compressed text are expensive to process.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed :func:`write_table` call."""
    return exists(spark, f"{path}/_SUCCESS")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to an intermediate table in the shared folder.

    The table is deleted when the enclosing :func:`temporary_stages` block exits, or otherwise on application exit.
    """
    return _write_stage(df, new_temp_folder(df.sparkSession, "stage"), partition_by)


class RollingCheckpoint:
    """Checkpoints an iterative computation like :func:`materialize`, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, invalidating the DataFrame from the previous call."""
        previous_path, self._path = self._path, new_temp_folder(
            df.sparkSession, "stage"
        )
        checkpoint_df = _write_stage(df, self._path, None)
        if previous_path is not None:
            fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, previous_path)
            fs.delete(hadoop_path, True)
        return checkpoint_df


def _write_stage(df: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    staged_df = write_table(df, path, partition_by)
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if (cleanup := _STAGE_CLEANUP.get()) is not None:
        cleanup.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return staged_df


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block on the current thread."""
    with ExitStack() as cleanup:
        cleanup.callback(_STAGE_CLEANUP.reset, _STAGE_CLEANUP.set(cleanup))
        yield
