"""Medication safety and follow-up: allergy conflicts, medication eras, concurrent use and insulin monitoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import string_array_literal
from chartloom.functions.times import (
    DAY_SECONDS,
    epoch_day,
    is_known_time,
    midnight,
    seconds_between,
)
from chartloom.functions.values import contains_any
from chartloom.operators.intervals import (
    OPEN_END,
    aggregate_covering,
    end_micros,
    join_covering,
    merge_intervals,
)
from chartloom.operators.ordered import (
    last_per_key,
    running_max,
    running_min,
    running_sum,
)
from chartloom.operators.skew import lookup_join
from chartloom.plans.clinical.measurements import BLOOD_SUGAR_CODE
from chartloom.plans.inputs import parse_numeric_readings, read_distinct_patients
from chartloom.schema import LINE_NO, PATIENT_ID
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table

# Reaction severities, mildest first.
SEVERITIES = ("MILD", "MODERATE", "SEVERE")

PATIENT_DRUG_KEYS = ["patient", "code"]


def allergy_medication_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescriptions that started on a day when the patient had an active allergy to the same drug."""
    severities = string_array_literal(SEVERITIES)
    allergies = read_table(spark, data_dir, "allergies").where(
        "category = 'medication'"
    )
    allergies = allergies.dropna(subset=[*PATIENT_DRUG_KEYS, "start_date"]).select(
        *PATIENT_DRUG_KEYS,
        "start_date",
        F.expr("CAST(unix_date(start_date) AS BIGINT) AS start"),
        F.expr(f"coalesce(unix_date(stop_date) + 1L, {OPEN_END}) AS end"),
        F.greatest(
            *(
                F.array_position(severities, F.col(column))
                for column in ("severity1", "severity2")
            )
        ).alias("grade"),
    )
    prescriptions = _read_prescriptions(spark, data_dir).select(
        LINE_NO, *PATIENT_DRUG_KEYS, "start_time"
    )
    with_allergies = aggregate_covering(
        prescriptions.withColumn("at", epoch_day("start_time").cast("bigint")),
        allergies,
        PATIENT_DRUG_KEYS,
        {
            "allergy_rows": running_sum(F.lit(1)),
            "known_since": running_min(F.col("start_date")),
            "worst": running_max(F.col("grade")),
        },
    )
    worst_severity = F.get(severities, (F.col("worst") - 1).cast("int")).alias(
        "worst_severity"
    )
    return with_allergies.where("allergy_rows > 0").select(
        *prescriptions.columns, "allergy_rows", "known_since", worst_severity
    )


def medication_eras(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Merge each patient's prescriptions of a drug into eras, allowing gaps of up to ``max_gap_days``."""
    periods = _read_prescription_periods(spark, data_dir).where("start <= end")
    eras = merge_intervals(
        periods,
        PATIENT_DRUG_KEYS,
        max_gap_days * DAY_SECONDS * 10**6,
        [F.count("*").alias("prescriptions")],
    )
    return eras.selectExpr(
        *PATIENT_DRUG_KEYS,
        "timestamp_micros(start) AS era_start",
        f"timestamp_micros(nullif(end, {OPEN_END})) AS era_end",
        "prescriptions",
    )


def concurrent_medication_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients who took each pair of drugs concurrently, and report the earliest overlap.

    Prescriptions of a drug are merged into continuous courses. Two courses overlap if one starts while the other is
    active. A patient has at most one active course per drug at a time, so the join produces only actual overlaps.
    """
    courses = materialize(
        merge_intervals(
            _read_prescription_periods(spark, data_dir).where("start < end"),
            PATIENT_DRUG_KEYS,
        )
    )
    overlaps = join_covering(
        courses.selectExpr("patient", "code AS started", "start AS at"),
        courses,
        ["patient"],
    )
    return (
        overlaps.where("started != code")
        .groupBy(
            F.least("started", "code").alias("code_a"),
            F.greatest("started", "code").alias("code_b"),
        )
        .agg(
            F.count_distinct("patient").alias("patients"),
            F.timestamp_micros(F.min("at")).alias("first_overlap"),
        )
    )


def insulin_sugar_response(
    spark: SparkSession, data_dir: str, wait_days: int = 30
) -> DataFrame:
    """Compare each patient's last blood sugar before starting insulin with the first at least ``wait_days`` after."""
    insulin_starts = (
        _read_insulin_prescriptions(spark, data_dir)
        .groupBy("patient")
        .agg(F.min("start_time").alias("insulin_start"))
    )
    sugar_tests = _read_blood_sugar_tests(spark, data_dir).where(
        is_known_time("obs_time")
    )
    readings = parse_numeric_readings(
        lookup_join(sugar_tests, insulin_starts, ["patient"])
    )
    with_elapsed = readings.withColumn(
        "since", seconds_between("insulin_start", "obs_time")
    )
    reading_sql = "(obs_time, value)"
    is_follow_up_sql = f"since >= {wait_days * DAY_SECONDS}"
    nearest_readings = with_elapsed.groupBy("patient").agg(
        F.expr(
            f"max_by({reading_sql}, (since, {LINE_NO})) FILTER (WHERE since <= 0) AS before"
        ),
        F.expr(
            f"max_by({reading_sql}, (-since, {LINE_NO})) FILTER (WHERE {is_follow_up_sql}) AS after"
        ),
    )
    return insulin_starts.join(nearest_readings, "patient", "left").selectExpr(
        "patient",
        "insulin_start",
        "before.obs_time AS before_time",
        "before.value AS before_value",
        "after.obs_time AS after_time",
        "after.value AS after_value",
        "after.value - before.value AS value_change",
    )


def insulin_monitoring_gaps(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """List living patients on insulin with no blood sugar test in ``year``, and their latest provider for follow-up.

    Results are computed as of the end of that year; later rows are ignored.
    """
    year_start = midnight(date(year, 1, 1))
    year_end = midnight(date(year + 1, 1, 1))

    def get_latest_times(df: DataFrame, time_column: str, alias: str) -> DataFrame:
        return (
            df.where(F.col(time_column) < year_end)
            .groupBy("patient")
            .agg(F.max(time_column).alias(alias))
        )

    living_patients = read_distinct_patients(spark, data_dir, "deathdate").where(
        "deathdate IS NULL"
    )
    encounters = read_table(spark, data_dir, "encounters").where(
        F.col("start_time") < year_end
    )
    return (
        get_latest_times(
            _read_insulin_prescriptions(spark, data_dir),
            "start_time",
            "last_insulin_start",
        )
        .join(living_patients.selectExpr(f"{PATIENT_ID} AS patient"), "patient")
        .join(
            get_latest_times(
                _read_blood_sugar_tests(spark, data_dir), "obs_time", "last_test"
            ),
            "patient",
            "left",
        )
        .where(F.col("last_test").isNull() | (F.col("last_test") < year_start))
        .join(
            last_per_key(
                encounters, ["patient"], ["provider"], F.struct("start_time", LINE_NO)
            ),
            "patient",
            "left",
        )
        .selectExpr(
            f"patient AS {PATIENT_ID}",
            "last_insulin_start",
            "last_test",
            "provider AS last_provider",
        )
    )


def _read_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "medications").dropna(
        subset=[*PATIENT_DRUG_KEYS, "start_time"]
    )


def _read_prescription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    start = F.unix_micros("start_time").alias("start")
    end = end_micros("stop_time").alias("end")
    return _read_prescriptions(spark, data_dir).select(
        *PATIENT_DRUG_KEYS, start, end, LINE_NO
    )


def _read_insulin_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    medications = read_table(spark, data_dir, "medications").dropna(
        subset=["patient", "start_time"]
    )
    return medications.where(contains_any("description", "insulin"))


def _read_blood_sugar_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations").where(
        f"code = '{BLOOD_SUGAR_CODE}' AND patient IS NOT NULL"
    )
