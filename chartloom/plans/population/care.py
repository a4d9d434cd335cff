"""Population care metrics: common treatments, immunization coverage, allergic reactions and provider referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import (
    DAY_SECONDS,
    is_known_time,
    seconds_between,
    utc_year,
)
from chartloom.functions.values import clean_code, clean_code_sql
from chartloom.operators.graphs import page_rank
from chartloom.operators.ordered import (
    running_max,
    with_running_aggregates,
    top_per_key,
)
from chartloom.operators.skew import find_hot_keys
from chartloom.plans.clinical.medication import SEVERITIES
from chartloom.plans.inputs import (
    read_distinct_encounters,
    read_distinct_patients,
    union_tables,
)
from chartloom.schema import LINE_NO, PATIENT_ID
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table, read_tables

TREATMENT_KINDS = {"medications": "medication", "procedures": "procedure"}


def treatments_by_condition(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` medications and procedures per condition by patient count, each with a source line."""
    group_cols = ["condition_code", "kind"]
    treatments = union_tables(
        read_tables(spark, data_dir, TREATMENT_KINDS),
        lambda r: [
            f"{clean_code_sql('reasoncode')} AS condition_code",
            f"'{TREATMENT_KINDS[r.name]}' AS kind",
            "code AS treatment_code",
        ],
    ).dropna()
    treatment_counts = treatments.groupBy(*group_cols, "treatment_code").agg(
        F.count_distinct(PATIENT_ID).alias("patients"),
        F.min(LINE_NO).alias("cited_line_no"),
    )
    top_treatments = top_per_key(
        treatment_counts,
        group_cols,
        [F.desc("patients"), "treatment_code"],
        k,
        "treatment_rank",
    )
    patient_totals = treatments.groupBy(*group_cols).agg(
        F.count_distinct(PATIENT_ID).alias("treated")
    )
    return top_treatments.join(patient_totals, group_cols).selectExpr(
        *group_cols,
        "treatment_rank",
        "treatment_code",
        "patients",
        "patients / treated AS share",
        "cited_line_no",
    )


def immunization_coverage(
    spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2025
) -> DataFrame:
    """Compute immunization coverage by year, county and vaccine among patients alive for the entire year.

    Every vaccine has a row for every county, so counties with no vaccinations are reported with zero coverage.
    """
    group_cols = ["calendar_year", "county"]
    doses = read_table(spark, data_dir, "immunizations").dropna(subset="code")
    patients = read_distinct_patients(
        spark, data_dir, "birthdate", "deathdate", "county"
    ).fillna({"county": "unknown"})
    alive_all_year_sql = "year(birthdate) < calendar_year AND (deathdate IS NULL OR year(deathdate) > calendar_year)"
    explode_years_sql = f"explode(sequence({first_year}, {last_year})) AS calendar_year"
    eligible_counts = (
        patients.selectExpr("*", explode_years_sql)
        .where(alive_all_year_sql)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("eligible"))
    )

    yearly_doses = doses.select(
        F.col("patient").alias(PATIENT_ID),
        "code",
        utc_year("given_time").alias("calendar_year"),
    )
    vaccinated_counts = (
        yearly_doses.distinct()
        .join(patients, PATIENT_ID)
        .where(alive_all_year_sql)
        .groupBy(*group_cols, "code")
        .count()
    )
    # Both sides are already aggregated, and this many-to-many join produces exactly one row per output row.
    coverage_grid = eligible_counts.join(
        doses.select("code").distinct().selectExpr("code", explode_years_sql),
        "calendar_year",
    )
    return coverage_grid.join(
        vaccinated_counts, [*group_cols, "code"], "left"
    ).selectExpr(
        *group_cols,
        "code",
        "eligible",
        "coalesce(count, 0) AS vaccinated",
        "coalesce(count, 0) / eligible AS coverage",
    )


def allergy_reaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by severity and distinct patients per allergen and reaction, unpivoting both reaction columns."""
    reactions = read_table(spark, data_dir, "allergies").selectExpr(
        "code AS allergen_code",
        "patient",
        "stack(2, reaction1, severity1, reaction2, severity2) AS (reaction, severity)",
    )
    return (
        reactions.dropna(subset=["allergen_code", "reaction"])
        .groupBy("allergen_code", clean_code("reaction").alias("reaction_code"))
        .agg(
            F.count("*").alias("reports"),
            *(
                F.expr(f"count_if(severity = '{severity}') AS {severity.lower()}")
                for severity in SEVERITIES
            ),
            F.count_distinct("patient").alias("patients"),
        )
    )


def provider_referral_rank(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Rank providers by PageRank on the referral graph.

    A referral is inferred when a patient's next encounter is with a different provider within ``within_days`` days.
    """
    encounters = read_distinct_encounters(
        spark, data_dir, "patient", "provider", "start_time", LINE_NO
    )
    with_previous = with_running_aggregates(
        encounters.dropna(subset=["patient", "provider"])
        .where(is_known_time("start_time"))
        .drop("encounter_id"),
        ["patient"],
        ["start_time", LINE_NO],
        {
            "before": running_max(
                F.struct("start_time", LINE_NO, "provider"), with_current=False
            )
        },
        hot=find_hot_keys(read_table(spark, data_dir, "encounters"), ["patient"]),
    )
    in_referral_window = (
        seconds_between("before.start_time", "start_time") <= within_days * DAY_SECONDS
    )
    referrer = F.when(in_referral_window, F.nullif("before.provider", "provider"))
    # Keep encounters without a referrer as null-source edges so that every provider becomes a node.
    edges = materialize(
        with_previous.groupBy(
            referrer.alias("source"), F.col("provider").alias("target")
        ).count()
    )

    endpoints_sql = "stack(2, target, IF(source IS NULL, 0, count), 0L, source, 0L, count) AS (node, incoming, outgoing)"
    providers = materialize(
        edges.selectExpr(endpoints_sql)
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("referrals_in"),
            F.sum("outgoing").alias("referrals_out"),
        )
    )
    scores = page_rank(
        providers.select("node"),
        edges.dropna(subset="source").withColumnRenamed("count", "weight"),
    )
    return providers.join(scores, "node").withColumnRenamed("node", "provider")
