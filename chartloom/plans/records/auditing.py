"""Audit the cohort's merged records directly from the resource tables, before any file is exported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom.operators.audit import audit
from chartloom.operators.merge import merge_records, build_resource_manifest
from chartloom.operators.patient_queries import (
    AUDIT_QUERIES,
    PatientQuery,
    required_columns,
)
from chartloom.plans.records.merging import rename_to_csv_columns
from chartloom.schema import LINE_NO, PATIENT_ID
from chartloom.sources.tables import read_export


def audit_merged_records(
    spark: SparkSession, data_dir: str, queries: Sequence[PatientQuery] = AUDIT_QUERIES
) -> DataFrame:
    """Run the audit queries on each cohort patient's merged record, as they would run on an exported file.

    A query fails for a patient with no rows in a resource it reads. Returns each query result or failure.
    """
    resources = rename_to_csv_columns(read_export(spark, data_dir))
    selected_cols = {PATIENT_ID, LINE_NO, *required_columns(queries)}
    pruned_resources = {
        name: df.select(*(c for c in df.columns if c in selected_cols))
        for name, df in resources.items()
    }
    return audit(
        merge_records(pruned_resources), build_resource_manifest(resources), queries
    )
