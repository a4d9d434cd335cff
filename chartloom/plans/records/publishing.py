"""Publish the merged records as a catalog table and query it with SQL.

The table has one row per ``patient_id`` and ``pos``, and its columns are named as in merged CSV files, so SQL
written for one patient's exported table needs only a filter or grouping on ``patient_id``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted, table_name
from chartloom.functions.values import contains_any
from chartloom.operators.columns import union_all
from chartloom.operators.merge import merge_records
from chartloom.plans.inputs import count_rows_per_resource
from chartloom.plans.records.merging import rename_to_csv_columns
from chartloom.schema import PATIENT_ID
from chartloom.sources.buckets import BucketedFolder, buckets_for
from chartloom.sources.catalog import (
    in_published_order,
    publish_table,
    register_table,
    run_sql,
    run_sql_on_patient_tables,
    materialize_query,
)
from chartloom.sources.reports import write_report
from chartloom.sources.storage import prepare_output_folder
from chartloom.sources.tables import read_export, read_tables

RECORDS_TABLE = "patient_records"

UTILIZATION_QUERY = """
SELECT patient_id,
       count(*) AS total_records,
       count(DISTINCT medications_DESCRIPTION) AS unique_medications,
       count(DISTINCT procedures_CODE) AS unique_procedures,
       max(encounters_START) AS latest_encounter
FROM IDENTIFIER(:table)
GROUP BY patient_id
"""

PRESCRIPTIONS_QUERY = """
SELECT patient_id,
       count(*) AS prescriptions,
       min(medications_START) AS first_prescribed,
       max(medications_START) AS last_prescribed
FROM IDENTIFIER(:table)
WHERE medications_DESCRIPTION ILIKE :drug
GROUP BY patient_id
"""
PRESCRIPTIONS_ARGS = {"drug": "%insulin%"}

PATIENT_SUMMARY_QUERY = """
SELECT min(patient_id) AS patient_id,
       :name AS table_name,
       count(*) AS total_records,
       count(DISTINCT medications_DESCRIPTION) AS unique_medications,
       count(DISTINCT procedures_CODE) AS unique_procedures,
       max(encounters_START) AS latest_encounter,
       count_if(medications_DESCRIPTION RLIKE '(?i)insulin') AS insulin_rows
FROM IDENTIFIER(:table)
HAVING count(*) > 0
"""


def publish_records(
    spark: SparkSession, data_dir: str, output_dir: str, table: str = RECORDS_TABLE
) -> int:
    """Merge all resources and overwrite catalog table ``table``. Returns and reports the patient count."""
    tables = read_export(spark, data_dir)
    num_buckets = buckets_for(tables.values())
    bucket_and_sort = partial(in_published_order, buckets=num_buckets)
    merged = merge_records(
        rename_to_csv_columns(tables), partitions=num_buckets, arrange=bucket_and_sort
    )
    patient_count = publish_table(merged, table, f"{output_dir}/records", num_buckets)
    write_report(
        spark, f"{output_dir}/report.json", {"table": table, "patients": patient_count}
    )
    return patient_count


def publish_and_query_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = RECORDS_TABLE,
) -> DataFrame:
    """Publish the merged records, then query each patient's healthcare utilization."""
    publish_records(
        spark, data_dir, prepare_output_folder(spark, data_dir, output_dir), table
    )
    return run_sql(spark, UTILIZATION_QUERY, {"table": table})


def adhoc_patient_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = PRESCRIPTIONS_QUERY,
    args: Mapping[str, Any] = PRESCRIPTIONS_ARGS,
    table: str = RECORDS_TABLE,
) -> DataFrame:
    """Run ad hoc SQL on the published records. The default query summarizes each patient's insulin prescriptions.

    Reuses records already published in ``output_dir``, or publishes them first if there are none.
    ``:name`` parameters are bound from ``args``, never interpolated, and ``:table`` refers to the published
    table. The result is written to the ``answer`` subfolder, so runtime errors also raise :class:`QueryError` here.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    if BucketedFolder.is_at(spark, f"{output}/records"):
        register_table(spark, table, f"{output}/records")
    else:
        publish_records(spark, data_dir, output, table)
    return materialize_query(spark, query, {"table": table, **args}, f"{output}/answer")


def query_patient_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str | None = None,
    table: str = RECORDS_TABLE,
) -> DataFrame:
    """Query the published records through a per-patient table, such as ``SELECT * FROM patient_12345``.

    The table name is ``patient_<id>``, with hyphens and spaces replaced by underscores. Reuses records already
    published in ``output_dir``, or publishes them first if there are none. Only that patient's bucket is read.
    Without a ``query``, summarizes the first patient on insulin and the patient with the most observations.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    path = f"{output}/records"
    if not BucketedFolder.is_at(spark, path):
        publish_records(spark, data_dir, output, table)
    if query is not None:
        return run_sql_on_patient_tables(spark, path, query)
    return union_all(
        run_sql_on_patient_tables(
            spark,
            path,
            PATIENT_SUMMARY_QUERY,
            {"name": name, "table": quoted(name)},
            ids={name: patient_id},
        )
        for patient_id, name in _select_example_patients(spark, data_dir).items()
    )


def _select_example_patients(
    spark: SparkSession, data_dir: str
) -> dict[str | None, str]:
    """Map example patient IDs to table names. If no patient qualifies, the ID is ``None`` and its table is empty."""
    tables = read_tables(spark, data_dir, ["medications", "observations", "patients"])
    tables["medications"] = tables["medications"].where(
        contains_any("description", "insulin")
    )
    example_ids = count_rows_per_resource(tables).selectExpr(
        f"""explode(array(min({PATIENT_ID}) FILTER (WHERE medications > 0),
            min_by({PATIENT_ID}, (-observations, {PATIENT_ID})) FILTER (WHERE observations > 0))) AS {PATIENT_ID}"""
    )
    return dict(
        example_ids.select(
            PATIENT_ID, table_name(F.coalesce(PATIENT_ID, F.lit("")))
        ).collect()
    )
