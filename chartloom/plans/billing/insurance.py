"""Match charges to insurance periods and find coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import DAY_SECONDS, utc_year
from chartloom.functions.values import total
from chartloom.operators.intervals import aggregate_covering, end_micros
from chartloom.operators.ordered import running_max, with_running_aggregates
from chartloom.plans.billing.ledger import deduplicate_transactions
from chartloom.schema import LINE_NO
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table


def charges_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges by year and by the payer covering the patient at the time, or ``uncovered`` if there is none.

    If periods overlap, the charge is attributed to the one with the latest start, so it is counted exactly once.
    """
    ledger = read_table(spark, data_dir, "claims_transactions")
    charges = deduplicate_transactions(
        ledger, "patientid", "txn_type", "fromdate", "amount"
    )
    charges = charges.where("txn_type = 'CHARGE' AND fromdate IS NOT NULL").select(
        F.col(LINE_NO).alias("charge"),
        F.col("patientid").alias("patient"),
        F.unix_micros("fromdate").alias("at"),
        utc_year("fromdate").alias("calendar_year"),
        "amount",
    )
    periods = _read_insurance_periods(spark, data_dir, "payer").dropna(subset="payer")
    latest_coverage_agg = {"cover": running_max(F.struct("start", LINE_NO, "payer"))}
    return (
        aggregate_covering(
            materialize(charges), periods, ["patient"], latest_coverage_agg
        )
        .groupBy(F.expr("coalesce(cover.payer, 'uncovered') AS payer"), "calendar_year")
        .agg(
            F.count("*").alias("charges"),
            F.count_distinct("patient").alias("patients"),
            total("amount").alias("charged"),
        )
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between insurance periods during which a patient had no coverage."""
    coverage_end_agg = {"covered_until": running_max(F.col("end"), with_current=False)}
    periods = with_running_aggregates(
        _read_insurance_periods(spark, data_dir),
        ["patient"],
        ["start", LINE_NO],
        coverage_end_agg,
    )
    return periods.where("start > covered_until").selectExpr(
        "patient",
        "timestamp_micros(covered_until) AS gap_start",
        "timestamp_micros(start) AS gap_end",
        f"(start - covered_until) / {DAY_SECONDS * 10**6} AS gap_days",
    )


def _read_insurance_periods(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    transitions = read_table(spark, data_dir, "payer_transitions").dropna(
        subset="patient"
    )
    start = F.unix_micros("start_date").alias("start")
    end = end_micros("end_date").alias("end")
    return transitions.select("patient", start, end, LINE_NO, *columns).where(
        "start < end"
    )
