"""Standard per-patient summaries, computed for the whole cohort at once.

A merged record has as many rows as its largest resource, so these jobs count rows per resource instead of building it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.operators.merge import merge_records
from chartloom.operators.patient_queries import (
    AUDIT_QUERIES,
    CLINICAL_RECORD_COUNT,
    HEALTHCARE_SUMMARY,
    UTILIZATION_SUMMARY,
    PatientQuery,
    grouped_distinct,
)
from chartloom.plans.inputs import (
    read_distinct_patients,
    count_rows_per_resource,
    union_tables,
)
from chartloom.plans.records.merging import prefix_resource_columns
from chartloom.schema import PATIENT_ID, RESOURCE
from chartloom.sources.tables import read_export, read_table

DESCRIBED_RESOURCES = ("medications", "conditions")


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's name, gender and birth date from their first registration."""
    patients = read_distinct_patients(
        spark, data_dir, "first_name", "last_name", "gender", "birthdate"
    )
    return patients.withColumnRenamed("birthdate", "birth_date")


def clinical_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's merged rows and distinct medication and condition descriptions."""
    tables = read_export(spark, data_dir, all_columns=False)
    rows = union_tables(
        tables, lambda r: ["description"] if r.name in DESCRIBED_RESOURCES else []
    )
    by_description = (
        rows.dropna(subset=PATIENT_ID)
        .groupBy(PATIENT_ID, RESOURCE, "description")
        .count()
    )
    by_patient = by_description.groupBy(PATIENT_ID).agg(
        *(
            F.expr(f"sum(IF({RESOURCE} = '{r}', count, 0)) AS {quoted(r)}")
            for r in tables
        ),
        *(
            F.expr(
                f"count(description) FILTER (WHERE {RESOURCE} = '{r}') AS unique_{r}"
            )
            for r in DESCRIBED_RESOURCES
        ),
    )
    return by_patient.where("patients > 0").selectExpr(
        PATIENT_ID,
        f"{_max_row_count_sql(tables)} AS total_records",
        "unique_medications",
        "unique_conditions",
    )


def healthcare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's lifetime expenses and coverage, and the number of distinct procedure codes."""
    patients = read_distinct_patients(
        spark, data_dir, "healthcare_expenses", "healthcare_coverage"
    )
    procedures = read_table(spark, data_dir, "procedures").withColumnRenamed(
        "patient", PATIENT_ID
    )
    return patients.join(
        grouped_distinct(procedures, [], "code", "codes"), PATIENT_ID, "left"
    ).selectExpr(
        PATIENT_ID,
        "healthcare_expenses AS total_expenses",
        "healthcare_coverage AS coverage",
        "coalesce(codes, 0) AS total_procedures",
    )


def procedures_by_cost_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merged record by its expense and coverage columns, and count rows and distinct procedures.

    The amounts are populated only in a record's first rows, so most procedures fall in the group where both are null.
    This shows why grouping a merged record by those columns is not equivalent to :func:`healthcare_summary`.
    """
    tables = read_export(spark, data_dir, all_columns=False)
    columns = {
        "patients": ["healthcare_expenses", "healthcare_coverage"],
        "procedures": ["code"],
    }
    merged = merge_records(
        prefix_resource_columns({name: tables[name] for name in columns}, columns)
    ).selectExpr(
        PATIENT_ID,
        "patients_healthcare_expenses AS total_expenses",
        "patients_healthcare_coverage AS coverage",
        "procedures_code",
        "1L AS merged_rows",
    )
    # All three columns are null past the end of those two resources, so collapse the rest into one weighted row.
    padding_count_sql = (
        f"{_max_row_count_sql(tables)} - {_max_row_count_sql(columns)} AS merged_rows"
    )
    padding = (
        count_rows_per_resource(tables)
        .selectExpr(PATIENT_ID, padding_count_sql)
        .where("merged_rows > 0")
    )
    rows = merged.unionByName(padding, allowMissingColumns=True)
    row_count = F.sum("merged_rows").alias("merged_rows")
    return grouped_distinct(
        rows,
        ["total_expenses", "coverage"],
        "procedures_code",
        "total_procedures",
        row_count,
    )


def patient_resource_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's resources and flag the standard queries that can run on those resources' columns alone."""

    def has_resources_sql(*queries: PatientQuery) -> str:
        return " AND ".join(
            f"{resource} > 0" for query in queries for resource in query.resources
        )

    tables = read_export(spark, data_dir, all_columns=False)
    present_resources_sql = ", ".join(
        f"IF({quoted(resource)} > 0, '{resource}', NULL)" for resource in tables
    )
    return count_rows_per_resource(tables).selectExpr(
        PATIENT_ID,
        f"concat_ws(',', {present_resources_sql}) AS resources",
        f"{' + '.join(map(quoted, tables))} AS source_rows",
        f"{has_resources_sql(CLINICAL_RECORD_COUNT)} AS answers_record_count",
        f"{has_resources_sql(HEALTHCARE_SUMMARY)} AS answers_healthcare_summary",
        f"{has_resources_sql(UTILIZATION_SUMMARY)} AS answers_utilization",
        f"{has_resources_sql(*AUDIT_QUERIES)} AS passes_audit",
    )


def _max_row_count_sql(resources: Iterable[str]) -> str:
    return f"greatest({', '.join(map(quoted, resources))})"
