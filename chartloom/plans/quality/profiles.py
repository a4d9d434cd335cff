"""Profile the resource tables for column completeness, code usage and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.values import clean_code
from chartloom.operators.profiling import profile_completeness
from chartloom.plans.inputs import read_clinical_events, union_tables
from chartloom.schema import LINE_NO, PATIENT_ID, RESOURCE
from chartloom.sources.tables import read_export


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing (null, NaN or empty) and distinct values in every column of every resource."""
    return profile_completeness(
        {
            resource: table.drop(LINE_NO)
            for resource, table in read_export(spark, data_dir).items()
        }
    )


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each clinical code with its most frequent description and counts of description variants, rows and patients.

    When ``spellings`` is greater than one, counting distinct descriptions overcounts a patient's codes.
    """
    group_cols = [RESOURCE, "code"]
    coded_events = (
        read_clinical_events(spark, data_dir)
        .where("code IS NOT NULL")
        .withColumn("code", clean_code("code"))
    )
    description_stats = (
        coded_events.groupBy(*group_cols, "description")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "min_by(description, (-count, description)) FILTER (WHERE description IS NOT NULL) AS description"
            ),
            F.expr("count(description) AS spellings"),
            F.expr("sum(count) AS row_count"),
        )
    )
    return description_stats.join(
        coded_events.groupBy(*group_cols).agg(
            F.count_distinct(PATIENT_ID).alias("patients")
        ),
        group_cols,
    )


def approx_heavy_patients(
    spark: SparkSession, data_dir: str, threshold_divisor: int = 1000
) -> DataFrame:
    """Find heavy-hitter patient keys, such as catch-all records, with at least ``1 / threshold_divisor`` of the rows.

    Reads only the key column, and partial aggregation shuffles one count per key per task. The counts are exact.
    """
    tables = read_export(spark, data_dir, all_columns=False)
    key_counts = (
        union_tables(tables).dropna(subset=PATIENT_ID).groupBy(PATIENT_ID).count()
    )
    total_rows = key_counts.agg(F.sum("count")).scalar()
    counts_with_total = key_counts.select(
        PATIENT_ID, F.col("count").alias("approx_rows"), total_rows.alias("total_rows")
    )
    return counts_with_total.where(f"approx_rows * {threshold_divisor} >= total_rows")
