"""Distribution of lifetime expenses across patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.values import to_money
from chartloom.operators.ordered import running_sum, with_running_aggregates
from chartloom.plans.inputs import read_distinct_patients
from chartloom.schema import PATIENT_ID


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank patients by lifetime expenses and compute the cumulative share of total expenses at each rank.

    The ranking is global, but is computed in parallel over range partitions.
    """
    patients = read_distinct_patients(spark, data_dir, "healthcare_expenses").where(
        "healthcare_expenses > 0"
    )
    ranked = with_running_aggregates(
        patients.select(PATIENT_ID, to_money("healthcare_expenses").alias("expenses")),
        [],
        [F.desc("expenses"), PATIENT_ID],
        {"cost_rank": running_sum(F.lit(1)), "spent": running_sum(F.col("expenses"))},
    )
    totals = ranked.selectExpr(
        "struct(count(*) AS patients, sum(expenses) AS spent)"
    ).scalar()
    return ranked.withColumn("overall", totals).selectExpr(
        PATIENT_ID,
        "expenses",
        "cost_rank",
        "CAST((100 * cost_rank + overall.patients - 1) DIV overall.patients AS INT) AS top_percent",
        "try_divide(CAST(spent AS DOUBLE), CAST(overall.spent AS DOUBLE)) AS cumulative_share",
    )
