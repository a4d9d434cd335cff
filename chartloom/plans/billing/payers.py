"""Rebuild the payers table from the records that reference each payer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import midnight, utc_date
from chartloom.functions.values import to_money, total
from chartloom.operators.columns import union_all
from chartloom.operators.intervals import merge_intervals
from chartloom.operators.ordered import first_per_key
from chartloom.plans.inputs import union_tables
from chartloom.schema import RESOURCE
from chartloom.sources.tables import read_tables

_PAID_RESOURCES = ("encounters", "medications")
_ENCOUNTER_BILLED_RESOURCES = ("procedures", "immunizations")


def payer_summary(
    spark: SparkSession, data_dir: str, until: date = date(2026, 1, 1)
) -> DataFrame:
    """Summarize covered and uncovered services and amounts by payer, plus customers and member months before ``until``.

    An encounter or prescription is covered if the payer paid any part of it. Procedures and immunizations inherit
    their encounter's coverage; encounters are deduplicated by id, keeping the first row. A member month is a calendar
    month in which a patient had any coverage, counted once even if coverage periods overlap.
    """
    resources = (*_PAID_RESOURCES, *_ENCOUNTER_BILLED_RESOURCES)
    tables = read_tables(spark, data_dir, (*resources, "payer_transitions"))
    payment_columns = ["payer", "payer_coverage", "total_claim_cost"]
    service_counts = (
        union_tables(
            {name: tables[name] for name in _ENCOUNTER_BILLED_RESOURCES},
            lambda _: ["encounter AS id"],
        )
        .groupBy("id")
        .agg(
            *(
                F.expr(f"count_if({RESOURCE} = '{name}') AS {name}")
                for name in _ENCOUNTER_BILLED_RESOURCES
            )
        )
    )
    deduplicated = first_per_key(
        tables["encounters"].dropna(subset="id"), ["id"], payment_columns
    ).join(service_counts, "id", "left")
    encounters = union_all(
        [
            deduplicated,
            tables["encounters"].where("id IS NULL").select(*payment_columns),
        ]
    )
    payer_records = union_all(
        [
            encounters.withColumns(
                {"encounters": F.lit(1), "cost": F.col("total_claim_cost")}
            ),
            tables["medications"].selectExpr(
                "payer", "payer_coverage", "totalcost AS cost", "1 AS medications"
            ),
            _count_member_months(tables["payer_transitions"], until),
        ]
    )
    is_covered_sql = "coalesce(payer_coverage > 0, false)"
    coverage_counts = (
        F.expr(
            f"coalesce(sum({resource}) FILTER (WHERE {condition}), 0) AS {status}_{resource}"
        )
        for resource in resources
        for status, condition in (
            ("covered", is_covered_sql),
            ("uncovered", f"NOT {is_covered_sql}"),
        )
    )
    return (
        payer_records.dropna(subset="payer")
        .groupBy("payer")
        .agg(
            total("payer_coverage").alias("amount_covered"),
            to_money(total("cost") - total("payer_coverage")).alias("amount_uncovered"),
            *coverage_counts,
            F.count("months").alias("unique_customers"),
            F.expr("coalesce(sum(months), 0) AS member_months"),
        )
    )


def _count_member_months(transitions: DataFrame, until: date) -> DataFrame:
    """Return ``payer`` and ``months`` per member, plus rows with null ``months`` so that every payer is retained."""
    inclusive_end = F.least("end_date", midnight(until)) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    periods = (
        transitions.dropna(subset=["payer", "patient"])
        .withColumn("last_moment", inclusive_end)
        .where("start_date <= last_moment")
        .select(
            "payer",
            "patient",
            _month_index("start_date").alias("start"),
            (_month_index("last_moment") + 1).alias("end"),
        )
    )
    merged_periods = merge_intervals(periods, ["payer", "patient"])
    member_months = (
        merged_periods.groupBy("payer", "patient")
        .agg(F.expr("sum(end - start) AS months"))
        .drop("patient")
    )
    return union_all([member_months, transitions.select("payer")])


def _month_index(column: str) -> Column:
    return (F.year(utc_date(column)) * 12 + F.month(utc_date(column))).cast("bigint")
