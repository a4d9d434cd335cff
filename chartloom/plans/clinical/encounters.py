"""Encounter and hospital stay reports: per-encounter rollups, readmissions and daily inpatient census."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.times import DAY_SECONDS, seconds_between
from chartloom.functions.values import to_money
from chartloom.operators.ordered import running_min, with_running_aggregates
from chartloom.operators.skew import HotKeys, find_hot_keys
from chartloom.plans.inputs import (
    read_distinct_encounters,
    read_hospital_stays,
    union_tables,
)
from chartloom.schema import RESOURCE
from chartloom.sources.tables import read_table, read_tables

READMISSION_DAYS = 30

# Maps each child resource of an encounter to its cost column, or None if it has no cost.
COST_COLUMNS = {
    "conditions": None,
    "immunizations": "base_cost",
    "medications": "totalcost",
    "observations": None,
    "procedures": "base_cost",
}


def encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encounter's row count per clinical resource and its total treatment cost.

    The resources are unioned and aggregated before a single join, which avoids fan-out between them.
    """
    records = union_tables(
        read_tables(spark, data_dir, COST_COLUMNS),
        lambda resource: [
            "encounter AS encounter_id",
            f"{COST_COLUMNS[resource.name] or '0D'} AS cost",
        ],
    )
    count_columns = {
        resource: f"{resource.removesuffix('s')}_rows" for resource in COST_COLUMNS
    }
    totals = records.groupBy("encounter_id").agg(
        *(
            F.expr(f"count_if({RESOURCE} = '{resource}') AS {name}")
            for resource, name in count_columns.items()
        ),
        F.sum(F.when(F.col("cost") != 0, to_money("cost"))).alias("cost"),
    )
    encounters = read_distinct_encounters(
        spark, data_dir, "patient", "encounterclass", "start_time"
    )
    rolled_up = encounters.join(totals, "encounter_id", "left").fillna(
        0, list(count_columns.values())
    )
    return rolled_up.withColumn("treatment_cost", to_money("cost")).drop("cost")


def with_next_stay(stays: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return the completed ``stays`` with ``next_encounter_id``, ``gap_seconds`` and ``readmitted`` added.

    Admissions and discharges are scanned in reverse chronological order, so a running minimum finds the next
    admission for each discharge without a self-join on patient.
    """
    events = stays.selectExpr(
        "*", "stack(2, start_time, true, stop_time, false) AS (time, admitted)"
    )
    with_next_admission = with_running_aggregates(
        events.dropna(subset="time"),
        ["patient"],
        [F.desc("time"), "admitted", "encounter_id"],
        {
            "next": running_min(
                F.when(F.col("admitted"), F.struct("start_time", "encounter_id"))
            )
        },
        hot=hot_keys,
    )
    gap_seconds = seconds_between("stop_time", "next.start_time")
    return with_next_admission.where("NOT admitted").select(
        *stays.columns,
        F.col("next.encounter_id").alias("next_encounter_id"),
        gap_seconds.alias("gap_seconds"),
        F.coalesce(gap_seconds <= READMISSION_DAYS * DAY_SECONDS, F.lit(False)).alias(
            "readmitted"
        ),
    )


def readmissions_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient's next admission after each completed hospital stay and flag readmissions within 30 days."""
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, "encounters").where("encounterclass = 'inpatient'"),
        ["patient"],
    )
    return with_next_stay(
        read_hospital_stays(spark, data_dir, "organization"), hot_keys
    ).selectExpr(
        "encounter_id",
        "patient",
        "organization",
        "stop_time AS discharged",
        "next_encounter_id",
        "gap_seconds",
        "readmitted",
    )


def daily_inpatient_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Count open stays and distinct patients per hospital at each midnight, omitting days with none.

    Each stay becomes two deltas, +1 on admission and -1 on discharge, regardless of its length. Deltas are aggregated
    by day before each running total, so window partitions are bounded by the number of days in the period.
    """
    first_epoch_day, last_epoch_day = (
        (day - date(1970, 1, 1)).days for day in (first_day, last_day)
    )
    stays = (
        read_hospital_stays(spark, data_dir, "organization")
        .dropna(subset="organization")
        .selectExpr(
            "organization",
            "patient",
            f"greatest(ceil(unix_seconds(start_time) / {DAY_SECONDS}), {first_epoch_day}) AS arrival",
            f"least(ceil(unix_seconds(stop_time) / {DAY_SECONDS}), {last_epoch_day + 1}) AS departure",
        )
    )
    deltas = stays.where("arrival < departure").selectExpr(
        "*", "stack(2, arrival, 1, departure, -1) AS (day, change)"
    )
    by_patient = deltas.groupBy("organization", "patient", "day").agg(
        F.sum("change").alias("change")
    )
    open_stays = F.sum("change").over(
        Window.partitionBy("organization", "patient").orderBy("day")
    )
    by_day = (
        by_patient.withColumn("open", open_stays)
        .groupBy("organization", "day")
        .agg(
            F.expr("sum(change) AS stays"),
            F.expr("count_if(open > 0) - count_if(open - change > 0) AS patients"),
        )
    )
    organization_window = Window.partitionBy("organization").orderBy("day")
    occupancy = by_day.withColumns(
        {
            "stays": F.sum("stays").over(organization_window),
            "patients": F.sum("patients").over(organization_window),
            "until": F.lead("day").over(organization_window),
        }
    )
    census = occupancy.where("stays > 0").withColumn(
        "day", F.expr("explode(sequence(day, until - 1))")
    )
    return census.selectExpr(
        "organization",
        "date_from_unix_date(CAST(day AS INT)) AS census_date",
        "stays",
        "patients",
    )
