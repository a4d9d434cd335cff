"""Recommend medications for encounters based on prescription history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import midnight
from chartloom.functions.values import clean_code
from chartloom.operators.ordered import top_per_key
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.plans.inputs import read_distinct_encounters
from chartloom.session import run_concurrently
from chartloom.sources.reports import write_report
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.tables import read_table

MAX_SUGGESTIONS = 3

# Model table name -> (key columns, maximum candidates per key), ordered from most to least specific.
MODEL_TABLES = {
    "by_patient": (("patient", "reason"), 1),
    "by_reason": (("reason",), MAX_SUGGESTIONS),
    "overall": ((), MAX_SUGGESTIONS),
}


def treatment_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Suggest up to three medications for each encounter with a reason code on or after ``cutoff_date``.

    The model is trained only on earlier prescriptions. The patient's most frequent medication for the reason ranks
    first, followed by the most frequent for that reason across patients. Unseen reasons fall back to the most
    frequent overall. Writes ``model``, ``suggestions`` and a report of the hit rate: the share of encounters with
    prescriptions where a suggested medication was prescribed.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    medications = read_table(spark, data_dir, "medications").dropna(subset="code")
    train_suggestion_model(
        medications.where(F.col("start_time") < midnight(cutoff_date)),
        f"{output_path}/model",
    )

    encounters = read_distinct_encounters(
        spark, data_dir, "patient", "reasoncode", "start_time"
    )
    test_encounters = materialize(
        encounters.dropna(subset="reasoncode").where(
            F.col("start_time") >= midnight(cutoff_date)
        )
    )
    suggestions = write_table(
        suggest(test_encounters, f"{output_path}/model"), f"{output_path}/suggestions"
    )

    prescriptions = medications.selectExpr(
        "encounter AS encounter_id", "code AS medication_code"
    ).distinct()
    encounter_hits = (
        prescriptions.join(test_encounters, "encounter_id", "left_semi")
        .join(suggestions, ["encounter_id", "medication_code"], "left")
        .groupBy("encounter_id")
        .agg(F.expr("sign(count(suggestion_rank)) AS hit"))
    )
    metrics = encounter_hits.selectExpr(
        "count(*) AS testable_visits", "avg(hit) AS hit_share"
    )
    write_report(spark, f"{output_path}/report.json", metrics.first().asDict())
    return suggestions


def train_suggestion_model(prescriptions: DataFrame, model_dir: str) -> None:
    """Save the most frequently prescribed medications per patient and reason, per reason, and overall."""
    training_df = prescriptions.withColumn("reason", clean_code("reasoncode"))

    def write_model_table(table_name: str) -> None:
        keys, top_k = MODEL_TABLES[table_name]
        counts = training_df.groupBy(*keys, "code").count()
        order_by = [F.desc("count"), "code"]
        top_codes = (
            top_per_key(counts.dropna(), keys, order_by, top_k, "rank")
            if keys
            else counts.orderBy(*order_by).limit(top_k)
        )
        ranked_codes = F.expr(
            f"sort_array(collect_list((-count AS order, code))).code AS {table_name}"
        )
        write_table(
            top_codes.groupBy(*keys).agg(ranked_codes), f"{model_dir}/{table_name}"
        )

    run_concurrently(
        prescriptions.sparkSession,
        [partial(write_model_table, table_name) for table_name in MODEL_TABLES],
    )


def suggest(encounters: DataFrame, model_dir: str) -> DataFrame:
    """Return ranked suggestions from a saved model. Requires ``encounter_id``, ``patient`` and ``reasoncode``."""
    encounters = encounters.withColumn("reason", clean_code("reasoncode"))
    candidates = encounters
    for table_name, (keys, _) in MODEL_TABLES.items():
        model_df = encounters.sparkSession.read.parquet(f"{model_dir}/{table_name}")
        if keys:
            candidates = lookup_join(
                candidates,
                model_df,
                keys,
                "left",
                ["encounter_id"],
                find_hot_keys(encounters, keys),
            )
        else:
            candidates = candidates.withColumn(table_name, model_df.scalar())
    top_codes_sql = f"slice(array_distinct(flatten(array_compact(array({', '.join(MODEL_TABLES)})))), 1, {MAX_SUGGESTIONS})"
    ranked = candidates.selectExpr("encounter_id", f"posexplode({top_codes_sql})")
    return ranked.selectExpr(
        "encounter_id", "pos + 1 AS suggestion_rank", "col AS medication_code"
    )
