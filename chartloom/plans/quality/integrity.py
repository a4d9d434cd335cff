"""Check the referential integrity of patient and encounter keys, and the plausibility of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.functions.times import UNKNOWN_TIME_SQL, utc_date
from chartloom.functions.values import ascii_lower
from chartloom.operators.merge import cohort
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.plans.inputs import (
    read_clinical_events,
    read_patient_list,
    read_distinct_patients,
    union_tables,
)
from chartloom.schema import (
    CLINICAL_RESOURCES,
    LINE_NO,
    PATIENT_ID,
    RESOURCE,
    resource_from_columns,
)
from chartloom.session import run_concurrently
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.tables import read_export, read_table, read_tables

# Resource -> foreign key column referencing the encounters table.
ENCOUNTER_FOREIGN_KEYS = {
    **{
        resource: "encounter"
        for resource in CLINICAL_RESOURCES
        if resource != "encounters"
    },
    "claims_transactions": "appointmentid",
}


def cohort_exclusion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the rows dropped when splitting by patient, and write them to ``quarantine`` as JSON.

    A key's status is ``kept`` if it is in the cohort, ``near_match`` if it matches only after trimming spaces and
    ignoring ASCII case, and otherwise ``unknown`` or ``null_key``. Returns row and distinct key counts by resource
    and status.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    tables = read_export(spark, data_dir)
    all_rows = union_tables(tables)
    classified_keys = _with_match_status(
        all_rows.groupBy(RESOURCE, PATIENT_ID).count(),
        cohort(read_patient_list(spark, data_dir)),
    )
    key_counts, hot_keys = run_concurrently(
        spark,
        [
            lambda: materialize(classified_keys),
            lambda: find_hot_keys(all_rows, [PATIENT_ID]),
        ],
    )
    unmatched_keys = materialize(
        key_counts.where("status IN ('near_match', 'unknown')")
        .select(PATIENT_ID, "status")
        .distinct()
    )

    def get_excluded_rows(resource: str) -> DataFrame:
        keyed_rows = tables[resource].withColumn(
            PATIENT_ID, F.col(resource_from_columns(resource, ()).key)
        )
        with_status = lookup_join(
            keyed_rows, unmatched_keys, [PATIENT_ID], "left", hot=hot_keys
        )
        return with_status.where(f"status IS NOT NULL OR {PATIENT_ID} IS NULL")

    quarantine = union_tables(
        {resource: get_excluded_rows(resource) for resource in tables},
        lambda r: [
            "coalesce(status, 'null_key') AS status",
            f"to_json(struct({', '.join(map(quoted, tables[r.name].columns))}), map('timeZone', 'UTC')) AS row",
        ],
    )
    write_table(quarantine, f"{output_path}/quarantine")
    agg_exprs = [
        F.sum("count").alias("row_count"),
        F.count(PATIENT_ID).alias("distinct_keys"),
    ]
    return key_counts.groupBy(RESOURCE, "status").agg(*agg_exprs)


def _with_match_status(keys: DataFrame, cohort_df: DataFrame) -> DataFrame:
    normalized_id = ascii_lower(F.trim(PATIENT_ID)).alias("folded")
    status_sql = f"""CASE WHEN {PATIENT_ID} IS NULL THEN 'null_key' WHEN exact THEN 'kept'
        WHEN near THEN 'near_match' ELSE 'unknown' END AS status"""
    return (
        keys.join(cohort_df.withColumn("exact", F.lit(True)), PATIENT_ID, "left")
        .select("*", normalized_id)
        .join(
            cohort_df.select(normalized_id).distinct().withColumn("near", F.lit(True)),
            "folded",
            "left",
        )
        .selectExpr(*keys.columns, status_sql)
    )


def encounter_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clinical and billing rows by encounter foreign key status: null, unknown, patient mismatch or valid.

    Rows are pre-aggregated by encounter and patient before each join, so every join key has only a few rows.
    """
    agg_exprs = [
        F.expr("sum(row_count) AS row_count"),
        F.expr("min(first_line_no) AS first_line_no"),
    ]
    encounter_refs = union_tables(
        read_tables(spark, data_dir, ENCOUNTER_FOREIGN_KEYS),
        lambda r: [
            f"{ENCOUNTER_FOREIGN_KEYS[r.name]} AS link",
            "1L AS row_count",
            f"{LINE_NO} AS first_line_no",
        ],
    )
    encounters = (
        read_table(spark, data_dir, "encounters")
        .selectExpr("id AS link", f"patient AS {PATIENT_ID}")
        .distinct()
    )
    status_sql = """CASE WHEN link IS NULL THEN 'no_link' WHEN own THEN 'linked'
        WHEN known THEN 'patient_mismatch' ELSE 'unknown_encounter' END AS status"""
    return (
        encounter_refs.groupBy(
            RESOURCE,
            "link",
            F.expr(f"IF(link IS NULL, NULL, {PATIENT_ID}) AS {PATIENT_ID}"),
        )
        .agg(*agg_exprs)
        .join(encounters.withColumn("own", F.lit(True)), ["link", PATIENT_ID], "left")
        .groupBy(RESOURCE, "link", "own")
        .agg(*agg_exprs)
        .join(
            encounters.select("link").distinct().withColumn("known", F.lit(True)),
            "link",
            "left",
        )
        .groupBy(RESOURCE, F.expr(status_sql))
        .agg(*agg_exprs)
    )


def date_plausibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clinical rows with a placeholder timestamp, a stop before the start, or a start before birth or after death.

    Returns one row per source row and failed check. Placeholder timestamps are treated as null in the other checks.
    """
    events = read_clinical_events(spark, data_dir).selectExpr(
        RESOURCE,
        LINE_NO,
        PATIENT_ID,
        f"{UNKNOWN_TIME_SQL} IN (event_time, stop_time) AS placeholder",
        f"nullif(event_time, {UNKNOWN_TIME_SQL}) AS start",
        f"nullif(stop_time, {UNKNOWN_TIME_SQL}) AS stop",
    )
    patients = read_distinct_patients(spark, data_dir, "birthdate", "deathdate")
    checks_sql = """stack(4, 'placeholder', placeholder, 'stop_before_start', stop < start,
        'before_birth', day < birthdate, 'after_death', day > deathdate) AS (problem, applies)"""
    events_with_dates = lookup_join(events, patients, [PATIENT_ID], "left").withColumn(
        "day", utc_date("start")
    )
    check_results = events_with_dates.selectExpr(
        RESOURCE, LINE_NO, checks_sql, f"{PATIENT_ID} AS patient"
    )
    return check_results.where("applies").drop("applies")
