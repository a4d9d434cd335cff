"""Streaming sources, sinks and a query runner that processes all available input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chartloom.errors import InputError
from chartloom.schema import RESOURCES
from chartloom.session import session_settings
from chartloom.sources.partitioned import PartitionedTable
from chartloom.sources.storage import exists, temporary_stages
from chartloom.sources.tables import table_path
from chartloom.sources.versioned import KeyedTable

BATCH_BYTES_SETTING = "spark.chartloom.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so jobs on other threads must not restore it until the query starts.
_QUERY_START_LOCK = threading.Lock()


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream of size-limited micro-batches."""
    if not exists(spark, path):
        raise InputError(f"There is no table at {path}.")
    reader = spark.readStream.schema(schema)
    reader = reader.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )
    # By default the source skips files a week older than the newest, which can drop copies with preserved timestamps.
    reader = reader.option("maxFileAge", "36500d")
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_table(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    """Read a resource table as a stream using its declared schema."""
    return stream_files(spark, table_path(data_dir, resource), RESOURCES[resource].ddl)


def append_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Append each row exactly once to the Parquet table at ``path``."""
    return df.writeStream.format("parquet").option("path", path)


def batch_sink(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and its id, cleaning up staged data after every batch."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            write_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(write_and_clean_up)


def combining_sink(df: DataFrame, table: PartitionedTable) -> DataStreamWriter:
    """Aggregate each micro-batch and append it to ``table``, without reading earlier rows or keeping executor state."""
    return batch_sink(
        df, lambda batch_df, batch_id: table.add(table.combine(batch_df), batch_id)
    )


def upsert_sink(
    aggregates: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply ``transform`` to each batch's updated groups and upsert them. Batch ``n`` is table version ``n + 1``."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id + 1):
            # This batch is already committed to the table, but the state store advances only if it is evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(updates), batch_id + 1)

    return batch_sink(aggregates, upsert_batch).outputMode("update")


def catch_up(
    spark: SparkSession, output_dir: str, sinks: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named ``sinks`` concurrently from their checkpoints until all available input is processed."""
    queries = []
    try:
        with _QUERY_START_LOCK, session_settings(spark, STATE_SETTINGS):
            for name, sink in sinks.items():
                writer = sink.option(
                    "checkpointLocation", f"{output_dir}/checkpoints/{name}"
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
