"""Approximate aggregations over observations, the largest table, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import utc_year
from chartloom.plans.inputs import parse_numeric_readings
from chartloom.sources.storage import prepare_output_folder, write_table
from chartloom.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14

QUANTILES = {"p025": 0.025, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p975": 0.975}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_patients_per_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per observation code and year. Rows with a null year cover all years.

    Writes ``sketches``, one per code and year, which :func:`estimate_patients_per_code` can merge for any year range.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    observations = read_table(spark, data_dir, "observations").dropna(
        subset=["patient", "code", "obs_time"]
    )
    # HLL sketches ignore empty strings, so hash the keys first to count all of them.
    yearly_sketches = observations.groupBy(
        "code", utc_year("obs_time").alias("calendar_year")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("patient"), SKETCH_BITS).alias("sketch"),
    )
    sketches = write_table(yearly_sketches, f"{output_path}/sketches")
    yearly_estimates = sketches.withColumn(
        "approx_patients", F.hll_sketch_estimate("sketch")
    ).drop("sketch")
    return yearly_estimates.unionByName(
        estimate_patients_per_code(sketches), allowMissingColumns=True
    )


def estimate_patients_per_code(
    sketches: DataFrame, years: range | None = None
) -> DataFrame:
    """Merge stored sketches into row counts and distinct patient estimates per code for ``years`` (default: all)."""
    selected_sketches = (
        sketches
        if years is None
        else sketches.where(F.col("calendar_year").isin(*years))
    )
    return selected_sketches.groupBy("code").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
    )


def approx_observation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and the central 95% reference range of numeric observations per code and unit."""
    readings = parse_numeric_readings(
        read_table(spark, data_dir, "observations").dropna(subset=["code", "units"])
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = readings.groupBy("code", "units").agg(
        F.count("*").alias("readings"), quantiles.alias("at")
    )
    return stats.selectExpr(
        "code",
        "units",
        "readings",
        *(f"at[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )
