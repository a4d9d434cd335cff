"""Publish merged records to the Spark catalog and run SQL on the full table or on per-patient tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.errors import InputError, QueryError
from chartloom.functions.names import quoted, table_name
from chartloom.operators.columns import sanitize_columns
from chartloom.schema import PATIENT_ID, POS
from chartloom.sources.buckets import BUCKET, BucketedFolder, bucket_of
from chartloom.sources.storage import materialize, write_table

_PATIENT_TABLE_PREFIX = "patient_"


def in_published_order(merged: DataFrame, buckets: int) -> DataFrame:
    """Add the ``patient_bucket`` column and sort within partitions in the order :func:`publish_table` writes."""
    return merged.select("*", bucket_of(PATIENT_ID, buckets)).sortWithinPartitions(
        BUCKET, PATIENT_ID, POS
    )


def publish_table(merged: DataFrame, table: str, path: str, buckets: int) -> int:
    """Write ``merged`` to ``path`` as catalog table ``table``, overwriting it. Returns the number of patients.

    The table is partitioned by ``patient_bucket``. Unlike Spark's native bucketing, this lets a skewed patient key span
    many files that can be read in parallel. A sorted lookup table of per-patient table names is written alongside it.
    Rows already sorted by :func:`in_published_order` are not sorted again.
    """
    spark = merged.sparkSession
    records = sanitize_columns(merged)
    bucketed = (
        records if BUCKET in records.columns else in_published_order(records, buckets)
    )
    writer = (
        bucketed.write.mode("overwrite")
        .format("parquet")
        .options(path=path, partitionOverwriteMode="static")
    )
    writer.saveAsTable(table, partitionBy=BUCKET)
    names = (
        spark.table(table)
        .where(f"{POS} = 0")
        .select(F.lower(table_name(PATIENT_ID)).alias("name"), PATIENT_ID)
    )
    lookup = write_table(names.orderBy("name"), _directory_path(path))
    BucketedFolder(spark, path, buckets, records.drop(BUCKET).schema).mark_complete()
    return lookup.count()


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Register the records published at ``path`` in this session's catalog, unless already registered."""
    schema = BucketedFolder.at(spark, path).schema
    if not spark.catalog.tableExists(table):
        table_ddl = (
            f"({schema.toDDL()}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET})"
        )
        spark.sql(f"CREATE TABLE {table} {table_ddl} LOCATION :path", {"path": path})
        spark.catalog.recoverPartitions(table)
    elif set(spark.table(table).inputFiles()) != set(
        spark.read.schema(schema).parquet(path).inputFiles()
    ):
        raise InputError(
            f"Table {table} holds other records than those at {path}; choose another table name."
        )


@contextmanager
def explaining_failure(query: str) -> Iterator[None]:
    """Re-raise Spark errors as :class:`QueryError`, including the cause and the text of ``query``."""
    try:
        yield
    except PySparkException as error:
        cause = str(error).strip().partition("\n")[0]
        raise QueryError(f"The query failed: {cause}\n{query.strip()}") from error


def run_sql(
    spark: SparkSession, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Plan a SQL query, binding ``:name`` parameters from ``args``. Use ``IDENTIFIER(:name)`` for table names."""
    with explaining_failure(query):
        return spark.sql(query, args=dict(args or {}))


def materialize_query(
    spark: SparkSession, query: str, args: Mapping[str, Any], path: str | None = None
) -> DataFrame:
    """Run SQL eagerly, so runtime errors also raise :class:`QueryError`. Writes the result to ``path`` if given."""
    return _write_query_result(run_sql(spark, query, args), query, path)


def run_sql_on_patient_tables(
    spark: SparkSession,
    path: str,
    query: str,
    args: Mapping[str, Any] | None = None,
    ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run SQL that references per-patient tables, such as ``patient_12345``, on the records published at ``path``.

    Each table Spark reports as missing is resolved via ``ids`` or the lookup table, and only that patient's bucket is
    read. Raises :class:`QueryError` if a name matches no patient or several (SQL identifiers are case-insensitive).
    """
    records = BucketedFolder.at(spark, path)
    registered_views = set()
    with ExitStack() as cleanup, explaining_failure(query):
        while True:
            try:
                return _write_query_result(
                    spark.sql(query, args=dict(args or {})), query, None
                )
            except AnalysisException as error:
                name = _parse_missing_table_name(error)
                if (
                    not name.lower().startswith(_PATIENT_TABLE_PREFIX)
                    or name in registered_views
                ):
                    raise
            patient_id = (
                ids[name]
                if ids and name in ids
                else _resolve_patient_id(spark, path, name)
            )
            records.read_patient(patient_id).createOrReplaceTempView(quoted(name))
            cleanup.callback(spark.catalog.dropTempView, name)
            registered_views.add(name)


def _write_query_result(result: DataFrame, query: str, path: str | None) -> DataFrame:
    """Write or materialize ``result``. Statements with no output columns, such as ``CREATE VIEW``, have already run."""
    if not result.columns:
        return result
    with explaining_failure(query):
        return write_table(result, path) if path else materialize(result)


def _directory_path(path: str) -> str:
    return f"{path}_directory"


def _parse_missing_table_name(error: AnalysisException) -> str:
    if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
        return ""
    return error.getMessageParameters()["relationName"][1:-1].replace("``", "`")


def _resolve_patient_id(spark: SparkSession, path: str, name: str) -> str:
    lookup = spark.read.schema(f"name string, {PATIENT_ID} string").parquet(
        _directory_path(path)
    )
    matching_ids = sorted(
        row[PATIENT_ID]
        for row in lookup.where(F.col("name") == F.lower(F.lit(name))).take(2)
    )
    if len(matching_ids) != 1:
        match_description = (
            f"several patients, such as {matching_ids}"
            if matching_ids
            else "no patient"
        )
        raise QueryError(f"The table {name} fits {match_description}.")
    return matching_ids[0]
