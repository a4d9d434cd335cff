"""Condition prevalence, comorbidity and survival analysis."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.times import age_in_years
from chartloom.operators.itemsets import (
    count_co_occurrences,
    mine_frequent_itemsets,
    find_nearest_baskets,
    to_baskets,
)
from chartloom.plans.inputs import read_distinct_patients
from chartloom.schema import PATIENT_ID
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table

AGE_BAND_SQL = "CASE WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64' ELSE '65+' END"


def condition_prevalence(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 7, 1)
) -> DataFrame:
    """Compute each condition's point prevalence among patients alive on ``as_of_date``, by gender and age band."""
    as_of_sql = f"DATE '{as_of_date}'"
    strata_cols = ["gender", "age_band"]
    living_patients = (
        read_distinct_patients(spark, data_dir, "birthdate", "deathdate", "gender")
        .where(
            f"birthdate <= {as_of_sql} AND (deathdate IS NULL OR deathdate > {as_of_sql})"
        )
        .withColumn("age", age_in_years("birthdate", as_of_date))
        .selectExpr(
            PATIENT_ID,
            "coalesce(upper(gender), 'unknown') AS gender",
            f"{AGE_BAND_SQL} AS age_band",
        )
    )
    active_diagnoses = _read_diagnoses(spark, data_dir).where(
        f"start_date <= {as_of_sql} AND (stop_date IS NULL OR stop_date > {as_of_sql})"
    )
    cases = (
        active_diagnoses.select(PATIENT_ID, "code")
        .distinct()
        .join(living_patients, PATIENT_ID)
    )
    return (
        cases.groupBy("code", *strata_cols)
        .agg(F.count("*").alias("patients"))
        .join(
            living_patients.groupBy(*strata_cols).agg(F.count("*").alias("population")),
            strata_cols,
        )
        .selectExpr(
            "code",
            *strata_cols,
            "patients",
            "population",
            "patients / population AS prevalence",
        )
    )


def survival_after_diagnosis(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Estimate Kaplan-Meier survival from the first diagnosis of each condition, censored at ``last_day``.

    Patients are pre-aggregated by follow-up duration, so each window partition has at most one row per day.
    """
    censor_date_sql = f"DATE '{last_day}'"
    first_diagnoses = (
        _read_diagnoses(spark, data_dir)
        .groupBy(PATIENT_ID, "code")
        .agg(F.min("start_date").alias("entry"))
    )
    follow_up_counts = (
        first_diagnoses.join(
            read_distinct_patients(spark, data_dir, "deathdate"), PATIENT_ID
        )
        .withColumn(
            "days_since_diagnosis",
            F.expr(f"datediff(least(deathdate, {censor_date_sql}), entry)"),
        )
        .where("days_since_diagnosis >= 0")
        .groupBy("code", "days_since_diagnosis")
        .agg(
            F.expr("count(*) AS leaving"),
            F.expr(f"count_if(deathdate <= {censor_date_sql}) AS deaths"),
        )
    )
    code_window = Window.partitionBy("code")
    at_risk = F.sum("leaving").over(code_window.orderBy(F.desc("days_since_diagnosis")))
    death_counts = follow_up_counts.withColumn("at_risk", at_risk).where("deaths > 0")
    survival = F.product(F.expr("1 - deaths / at_risk")).over(
        code_window.orderBy("days_since_diagnosis")
    )
    return death_counts.select(
        "code", "days_since_diagnosis", "at_risk", "deaths", survival.alias("survival")
    )


def comorbidity_pairs(
    spark: SparkSession, data_dir: str, min_patients: int = 3
) -> DataFrame:
    """Count patients per condition pair. ``lift`` is the ratio of that count to the one expected under independence."""
    baskets = materialize(_read_diagnosis_sets(spark, data_dir))
    pairs = count_co_occurrences(baskets, min_patients).toDF(
        "code_a", "code_b", "patients_both", "patients_a", "patients_b"
    )
    lift_sql = f"patients_both * {baskets.count()}D / (CAST(patients_a AS DOUBLE) * patients_b)"
    return pairs.withColumn("lift", F.expr(lift_sql))


def frequent_condition_sets(
    spark: SparkSession,
    data_dir: str,
    min_patients: int = 3,
    support_divisor: int = 200,
) -> DataFrame:
    """Mine condition sets with at least ``min_patients`` patients and a minimum support of ``1 / support_divisor``."""
    baskets = materialize(_read_diagnosis_sets(spark, data_dir))
    patient_count = baskets.count()
    return mine_frequent_itemsets(
        baskets,
        patient_count,
        max(min_patients, math.ceil(patient_count / support_divisor)),
    ).selectExpr(
        "array_join(items, '|') AS codes",
        "size(items) AS set_size",
        "freq AS patients",
        f"try_divide(freq, {patient_count}) AS support",
    )


def similar_patients(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    min_similarity: float = 0.4,
    min_codes: int = 3,
) -> DataFrame:
    """Find each patient's ``k`` nearest neighbors by shared diagnoses, so clinicians can compare treatments."""
    baskets = _read_diagnosis_sets(spark, data_dir).where(f"size(items) >= {min_codes}")
    return find_nearest_baskets(baskets, k, min_similarity).toDF(
        "patient", "similar_patient", "shared_codes", "similarity"
    )


def _read_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    conditions = read_table(spark, data_dir, "conditions").dropna(
        subset=["patient", "code"]
    )
    return conditions.withColumnRenamed("patient", PATIENT_ID)


def _read_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_baskets(_read_diagnoses(spark, data_dir), PATIENT_ID, "code")
