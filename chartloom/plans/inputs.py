"""Raw table readers and transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.functions.times import as_timestamp_sql
from chartloom.functions.values import parse_column
from chartloom.operators.columns import compute_once, union_all
from chartloom.operators.ordered import first_per_key
from chartloom.schema import (
    CLINICAL_RESOURCES,
    LINE_NO,
    PATIENT_ID,
    RESOURCE,
    Resource,
    resource_from_columns,
)
from chartloom.sources.tables import read_table, read_tables


def union_tables(
    tables: Mapping[str, DataFrame],
    extra_exprs: Callable[[Resource], Sequence[str]] = lambda resource: (),
) -> DataFrame:
    """Union ``tables``, selecting ``resource``, ``line_no``, ``patient_id`` and the SQL returned by ``extra_exprs``."""
    resources = (resource_from_columns(name, df.dtypes) for name, df in tables.items())
    return union_all(
        tables[r.name].selectExpr(
            f"'{r.name}' AS {RESOURCE}",
            LINE_NO,
            f"{r.key} AS {PATIENT_ID}",
            *extra_exprs(r),
        )
        for r in resources
    )


def count_rows_per_resource(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per patient in the patient list, with a row count column named after each resource."""
    count_exprs = (
        F.expr(f"count_if({RESOURCE} = '{resource}') AS {quoted(resource)}")
        for resource in tables
    )
    return (
        union_tables(tables)
        .dropna(subset=PATIENT_ID)
        .groupBy(PATIENT_ID)
        .agg(*count_exprs)
        .where("patients > 0")
    )


def read_clinical_events(
    spark: SparkSession, data_dir: str, resources: Sequence[str] = CLINICAL_RESOURCES
) -> DataFrame:
    """Read and union clinical resources with ``event_time``, ``stop_time``, ``code`` and ``description`` columns."""
    return union_tables(
        read_tables(spark, data_dir, resources),
        lambda r: (
            f"{as_timestamp_sql(r, r.event_time)} AS event_time",
            f"{as_timestamp_sql(r, r.stop_time)} AS stop_time",
            "code",
            "description",
        ),
    )


def read_patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patients with a non-null ``id`` and rename that column to ``patient_id``."""
    return (
        read_table(spark, data_dir, "patients")
        .where("id IS NOT NULL")
        .withColumnRenamed("id", PATIENT_ID)
    )


def read_distinct_patients(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read patients deduplicated by ``patient_id``, keeping the first occurrence."""
    return first_per_key(read_patient_list(spark, data_dir), [PATIENT_ID], columns)


def read_distinct_encounters(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read encounters deduplicated by ``encounter_id``, keeping the first occurrence."""
    encounters = read_table(spark, data_dir, "encounters").where("id IS NOT NULL")
    return first_per_key(
        encounters.withColumnRenamed("id", "encounter_id"), ["encounter_id"], columns
    )


def read_hospital_stays(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read inpatient encounters with a patient, a start time and a stop time that is no earlier, or null if ongoing."""
    encounters = read_distinct_encounters(
        spark,
        data_dir,
        "encounterclass",
        "patient",
        "start_time",
        "stop_time",
        *columns,
    )
    inpatient = encounters.where("encounterclass = 'inpatient'").drop("encounterclass")
    return inpatient.where(
        "patient IS NOT NULL AND coalesce(stop_time, start_time) >= start_time"
    )


def parse_numeric_readings(observations: DataFrame) -> DataFrame:
    """Parse ``obs_value`` into ``value`` and drop non-numeric rows. ``obs_type`` is ignored as it is unreliable."""
    return compute_once(
        observations, "value", parse_column("obs_value", "double")
    ).where("value IS NOT NULL")
