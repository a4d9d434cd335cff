"""Predict 30-day hospital readmission risk at discharge."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import DAY_SECONDS, midnight, utc_date
from chartloom.operators.columns import union_all
from chartloom.operators.ordered import running_sum, with_running_aggregates
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.plans.clinical.encounters import with_next_stay
from chartloom.plans.inputs import (
    read_clinical_events,
    read_hospital_stays,
    read_distinct_patients,
)
from chartloom.plans.models.training import age_sql, feature_vector, fit_and_reload
from chartloom.schema import LINE_NO, PATIENT_ID
from chartloom.sources.reports import write_report
from chartloom.sources.storage import materialize, prepare_output_folder, write_table

FEATURES = (
    age_sql("birthdate", "discharge_day"),
    f"ln(1 + (unix_seconds(stop_time) - unix_seconds(start_time)) / {DAY_SECONDS})",
    "ln(1 + coalesce(admissions, 0))",
    "ln(1 + coalesce(diagnoses, 0))",
)

# Fallback risk score for every stay when the training set is empty.
DEFAULT_RISK = 0.5


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: date = date(2022, 12, 1),
    score_from: date = date(2023, 1, 1),
    score_until: date = date(2025, 12, 1),
) -> DataFrame:
    """Fit a logistic regression on earlier discharges and predict readmission risk for later ones.

    The one-month gap keeps training labels from leaking outcomes from the scoring period. Writes ``model``,
    ``scores`` and a report with the area under the ROC curve. Returns the scored stays with their true labels.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    discharges = materialize(build_discharge_features(spark, data_dir))
    stop_time = F.col("stop_time")
    train_df = discharges.where(stop_time < midnight(train_until)).withColumn(
        "label", F.col("readmitted").cast("double")
    )
    test_df = discharges.where(
        (stop_time >= midnight(score_from)) & (stop_time < midnight(score_until))
    )

    model = fit_and_reload(
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
        train_df,
        f"{output}/model",
    )
    if model is None:
        predictions = test_df.withColumn("risk", F.lit(DEFAULT_RISK))
    else:
        predictions = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    scores = write_table(
        predictions.select("encounter_id", "patient", "readmitted", "risk"),
        f"{output}/scores",
    )
    write_report(
        spark,
        f"{output}/report.json",
        {"trained": model is not None, **_compute_auc(scores)},
    )
    return scores


def build_discharge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each discharge's label and ``features``: age, length of stay, and cumulative admissions and diagnoses."""
    stays = materialize(read_hospital_stays(spark, data_dir))
    diagnoses = read_clinical_events(spark, data_dir, ["conditions"]).dropna(
        subset=[PATIENT_ID, "event_time"]
    )
    history = union_all(
        [
            stays.selectExpr(
                "patient", "start_time AS time", "encounter_id", "1 AS admissions"
            ),
            diagnoses.selectExpr(
                f"{PATIENT_ID} AS patient",
                "event_time AS time",
                LINE_NO,
                "1 AS diagnoses",
            ),
        ]
    )
    hot_keys = find_hot_keys(history, ["patient"])
    # History rows have a null label and sort first on ties, so counts include events at the exact discharge time.
    cumulative_counts = with_running_aggregates(
        union_all(
            [
                history,
                with_next_stay(stays, hot_keys).withColumn("time", F.col("stop_time")),
            ]
        ),
        ["patient"],
        ["time", "readmitted", "encounter_id", LINE_NO],
        {name: running_sum(F.col(name)) for name in ("admissions", "diagnoses")},
        hot=hot_keys,
    ).where("readmitted IS NOT NULL")
    birthdates = read_distinct_patients(spark, data_dir, "birthdate").withColumnRenamed(
        PATIENT_ID, "patient"
    )
    return (
        lookup_join(
            cumulative_counts,
            birthdates,
            ["patient"],
            "left",
            spread_by=["encounter_id"],
            hot=hot_keys,
        )
        .withColumn("discharge_day", utc_date("stop_time"))
        .select(
            "encounter_id",
            "patient",
            "stop_time",
            "readmitted",
            feature_vector(FEATURES).alias("features"),
        )
    )


def _compute_auc(scores: DataFrame) -> dict[str, float | None]:
    """Compute exact ROC AUC: the probability that a positive example outranks a negative one, counting ties as half."""
    counts_by_risk = scores.groupBy("risk").agg(
        F.expr("count_if(readmitted) AS back"),
        F.expr("count_if(NOT readmitted) AS others"),
    )
    ranked = with_running_aggregates(
        counts_by_risk, [], ["risk"], {"others_so_far": running_sum(F.col("others"))}
    )
    metrics = ranked.selectExpr(
        "coalesce(sum(back + others), 0) AS scored_stays",
        "coalesce(sum(back), 0) AS readmitted",
        "try_divide(sum(back * (others_so_far - others / 2)), double(sum(back)) * sum(others)) AS area_under_roc",
    )
    return metrics.first().asDict()
