"""Models of healthcare utilization and cost."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.merge import cohort
from chartloom.plans.inputs import (
    read_patient_list,
    read_distinct_patients,
    union_tables,
)
from chartloom.plans.models.training import age_sql, feature_vector, fit_and_reload
from chartloom.schema import PATIENT_ID, RESOURCE
from chartloom.sources.reports import write_report
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.tables import read_tables

# Resource -> (column to count distinct values of, output column name).
UTILIZATION_COUNTS: Mapping[str, tuple[str, str]] = {
    "encounters": ("id", "encounters"),
    "conditions": ("code", "conditions"),
    "medications": ("code", "medications"),
    "procedures": ("code", "procedure_codes"),
}
COUNT_COLUMNS = tuple(name for _, name in UTILIZATION_COUNTS.values())

# Patient ID prefixes that define the holdout set. They match 25% of random UUIDs.
HOLDOUT_ID_PREFIXES = ("0", "1", "2", "3")

# Predictions are clamped between one cent and the maximum value of the money type.
EXPENSE_RANGE = (0.01, 1e16)


def with_utilization_counts(
    spark: SparkSession, data_dir: str, patients: DataFrame
) -> DataFrame:
    """Add distinct counts of encounters, inpatient ``stays``, and condition, medication and procedure codes."""
    events = union_tables(
        read_tables(spark, data_dir, UTILIZATION_COUNTS),
        lambda r: [
            f"{UTILIZATION_COUNTS[r.name][0]} AS item",
            *(["encounterclass"] if r.name == "encounters" else []),
        ],
    )
    grouped_items = events.dropna(subset="item").groupBy(PATIENT_ID, RESOURCE, "item")
    counts = (
        grouped_items.agg(F.expr("any(encounterclass = 'inpatient') AS stay"))
        .groupBy(PATIENT_ID)
        .agg(
            *(
                F.expr(f"count_if({RESOURCE} = '{resource}') AS {name}")
                for resource, (_, name) in UTILIZATION_COUNTS.items()
            ),
            F.expr("count_if(stay) AS stays"),
        )
    )
    return patients.join(counts, PATIENT_ID, "left").fillna(
        0, [*COUNT_COLUMNS, "stays"]
    )


def expense_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_date: date = date(2026, 1, 1),
) -> DataFrame:
    """Predict lifetime expenses from utilization and age on ``as_of_date`` to help identify cost outliers.

    Fits a ridge regression to log expenses. Writes ``model``, ``predictions`` and a report comparing the holdout
    error with the holdout variance. Returns actual and predicted expenses for every patient.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    age_expr = age_sql("birthdate", f"DATE '{as_of_date}'")
    feature_exprs = [
        age_expr,
        f"ln(1 + {age_expr})",
        *(f"ln(1 + {column})" for column in (*COUNT_COLUMNS, "stays")),
    ]
    patients = read_distinct_patients(
        spark, data_dir, "birthdate", "healthcare_expenses"
    )
    features_df = materialize(
        with_utilization_counts(spark, data_dir, patients).select(
            PATIENT_ID,
            F.left(PATIENT_ID, F.lit(1)).isin(*HOLDOUT_ID_PREFIXES).alias("held_out"),
            F.col("healthcare_expenses").alias("actual_expenses"),
            feature_vector(feature_exprs).alias("features"),
        )
    )
    training_df = features_df.where("NOT held_out AND actual_expenses > 0").withColumn(
        "label", F.log("actual_expenses")
    )
    model = fit_and_reload(
        LinearRegression(regParam=0.01, solver="normal"),
        training_df,
        f"{output_path}/model",
    )

    log_min, log_max = map(math.log, EXPENSE_RANGE)
    prediction_sql = f"exp(least(greatest(prediction, {log_min}D), {log_max}D)) AS predicted_expenses"
    scored = (
        features_df.withColumn("prediction", F.lit(log_min))
        if model is None
        else model.transform(features_df)
    )
    predictions = scored.selectExpr(
        PATIENT_ID, "held_out", "actual_expenses", prediction_sql
    )
    predictions = write_table(predictions, f"{output_path}/predictions")
    metrics = predictions.where("held_out AND actual_expenses > 0").selectExpr(
        "count(*) AS held_out_patients",
        "avg(pow(ln(predicted_expenses / actual_expenses), 2)) AS mean_squared_log_error",
        "var_pop(ln(actual_expenses)) AS log_variance",
    )
    write_report(
        spark,
        f"{output_path}/report.json",
        {"trained": model is not None, **metrics.first().asDict()},
    )
    return predictions


def patient_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Cluster patients into ``k`` segments using k-means on four log-transformed utilization counts.

    Patients with identical counts form one weighted point, so iteration cost does not scale with cohort size.
    Writes ``model`` and ``segments`` (centroid and size per segment). Returns every patient's counts and segment.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    patients = materialize(
        with_utilization_counts(
            spark, data_dir, cohort(read_patient_list(spark, data_dir))
        ).drop("stays")
    )
    feature_exprs = {column: f"ln(1 + {column})" for column in COUNT_COLUMNS}
    features = feature_vector(list(feature_exprs.values()))
    weighted_points = materialize(patients.groupBy(*COUNT_COLUMNS).count()).withColumn(
        "features", features
    )
    k_means = KMeans(k=k, seed=1, tol=0.01, weightCol="count", predictionCol="segment")
    model = fit_and_reload(k_means, weighted_points, f"{output_path}/model", min_rows=2)
    if model is None:
        segmented = patients.withColumn("segment", F.lit(0))
    else:
        segmented = model.transform(patients.withColumn("features", features)).drop(
            "features"
        )
    centroid_aggs = (
        F.expr(f"avg({expr}) AS log_{column}") for column, expr in feature_exprs.items()
    )
    write_table(
        segmented.groupBy("segment").agg(
            F.count("*").alias("patients"), *centroid_aggs
        ),
        f"{output_path}/segments",
    )
    return segmented
