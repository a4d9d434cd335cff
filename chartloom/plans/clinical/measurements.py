"""Vital signs, statistics and trends from observations, whose value column mixes numbers and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import DAY_SECONDS, is_known_time, seconds_between
from chartloom.functions.values import parse_column
from chartloom.operators.ordered import running_sum, with_running_aggregates
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.plans.inputs import parse_numeric_readings
from chartloom.schema import LINE_NO
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table

PULSE_CODE = "7103-9"
BLOOD_SUGAR_CODE = "5201-6"
KILOGRAMS_PER_POUND = 0.45359237

# Maps each vital sign to its observation code and accepted units. An empty tuple accepts any unit.
VITAL_SIGNS = {
    "height_cm": ("7101-4", ("cm",)),
    "weight_kg": ("7102-2", ("kg", "lb")),
    "pulse": (PULSE_CODE, ()),
    "upper_pressure": ("7104-8", ()),
    "lower_pressure": ("7105-5", ()),
}

MIN_TREND_READINGS = 3
MIN_TREND_DAYS = 365
FLAT_SLOPE_THRESHOLD = 1e-6
YEAR_SECONDS = 365.25 * DAY_SECONDS


def vitals_per_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter with the latest reading of each vital sign, in metric units, and the BMI."""
    codes = [code for code, _ in VITAL_SIGNS.values()]
    observations = (
        read_table(spark, data_dir, "observations")
        .where(F.col("code").isin(codes))
        .dropna(subset="encounter")
    )
    sign_labels = (
        F.when(
            (F.col("code") == code)
            & (F.col("units").isin(*units) if units else F.lit(True)),
            sign,
        )
        for sign, (code, units) in VITAL_SIGNS.items()
    )
    readings = parse_numeric_readings(
        observations.withColumn("sign", F.coalesce(*sign_labels)).dropna(subset="sign")
    )
    metric_value_sql = f"IF(sign = 'weight_kg' AND units = 'lb', value * {KILOGRAMS_PER_POUND}D, value)"
    latest_values = (
        F.expr(
            f"max_by({metric_value_sql}, (obs_time, {LINE_NO})) FILTER (WHERE sign = '{s}') AS {s}"
        )
        for s in VITAL_SIGNS
    )
    bmi_sql = (
        "IF(height_cm > 0, try_divide(weight_kg, pow(height_cm / 100, 2)), NULL) AS bmi"
    )
    return readings.groupBy("encounter").agg(*latest_values).selectExpr("*", bmi_sql)


def observation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric and non-numeric counts, range, mean, median and standard deviation per measure (code and unit).

    The median is exact. It is derived from cumulative counts over the distinct values, so no task has to hold all of
    a measure's values in memory.
    """
    # A struct join key makes the joins null-safe for measures without units.
    observations = (
        read_table(spark, data_dir, "observations")
        .dropna(subset="code")
        .withColumn("measure", F.struct("code", "units"))
    )
    value_counts = materialize(
        observations.groupBy(
            "measure", parse_column("obs_value", "double").alias("value")
        ).count()
    )
    summary_stats = value_counts.groupBy("measure").agg(
        F.expr("sum(IF(value IS NULL, 0, count)) AS numeric_rows"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS other_rows"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(
            "sum(value * count) / sum(count) FILTER (WHERE value IS NOT NULL) AS mean_value"
        ),
    )
    numeric_counts = value_counts.where("value IS NOT NULL")
    hot_keys = find_hot_keys(numeric_counts, ["measure"])
    cumulative_counts = with_running_aggregates(
        numeric_counts,
        ["measure"],
        ["value"],
        {"up_to": running_sum(F.col("count"))},
        hot=hot_keys,
    )
    is_median_sql = "2 * (up_to - count) <= numeric_rows AND numeric_rows <= 2 * up_to"
    sum_of_squares_sql = (
        "sum(IF(min_value = max_value, 0, count * pow(value - mean_value, 2)))"
    )
    distribution_stats = (
        lookup_join(
            cumulative_counts,
            summary_stats,
            ["measure"],
            spread_by=["value"],
            hot=hot_keys,
        )
        .groupBy("measure")
        .agg(
            F.expr(f"avg(value) FILTER (WHERE {is_median_sql}) AS median_value"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares_sql}, sum(count) - 1)) AS stddev_value"
            ),
        )
    )
    patient_counts = observations.groupBy("measure").agg(
        F.count_distinct("patient").alias("patients")
    )
    return (
        summary_stats.join(patient_counts, "measure")
        .join(distribution_stats, "measure", "left")
        .select(
            "measure.*",
            "numeric_rows",
            "other_rows",
            "patients",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "stddev_value",
        )
    )


def observation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per patient and measure, for series of three or more readings spanning at least a year."""
    keys = ["patient", "code", "units"]
    readings = parse_numeric_readings(
        read_table(spark, data_dir, "observations")
        .dropna(subset=keys)
        .where(is_known_time("obs_time"))
    )
    reading = F.struct("obs_time", LINE_NO, "value")
    series = readings.groupBy(*keys).agg(
        F.count("*").alias("readings"),
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        (F.regr_slope("value", F.unix_seconds("obs_time")) * YEAR_SECONDS).alias(
            "slope"
        ),
    )
    has_min_span = (
        seconds_between("first.obs_time", "last.obs_time")
        >= MIN_TREND_DAYS * DAY_SECONDS
    )
    return series.where(
        (F.col("readings") >= MIN_TREND_READINGS) & has_min_span
    ).selectExpr(
        *keys,
        "readings",
        "first.value AS first_reading",
        "last.value AS last_reading",
        f"IF(abs(slope) < {FLAT_SLOPE_THRESHOLD}, 0D, slope) AS slope_per_year",
    )
