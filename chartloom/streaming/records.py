"""Streaming jobs that maintain the record counts and the billing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.plans.inputs import read_patient_list, union_tables
from chartloom.plans.records.summaries import DESCRIBED_RESOURCES
from chartloom.schema import LINE_NO, PATIENT_ID, RESOURCE, RESOURCES
from chartloom.sources.partitioned import PartitionedTable
from chartloom.sources.storage import materialize, prepare_output_folder
from chartloom.sources.versioned import KeyedTable
from chartloom.streaming.runner import (
    append_sink,
    catch_up,
    combining_sink,
    stream_table,
    upsert_sink,
)

STREAMED_RESOURCES = tuple(resource for resource in RESOURCES if resource != "patients")


def stream_record_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``summary``: each listed patient's max rows in any resource and distinct medications and conditions.

    The table is seeded with one row per patient in the patient list. Descriptions are deduplicated per patient before
    counting, so the aggregation state holds simple counters rather than a growing set.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    records = union_tables(
        {
            resource: stream_table(spark, data_dir, resource)
            for resource in STREAMED_RESOURCES
        },
        lambda r: ["description"] if r.name in DESCRIBED_RESOURCES else [],
    ).dropna(subset=PATIENT_ID)
    distinct_descriptions = (
        records.dropna(subset="description")
        .select(PATIENT_ID, RESOURCE, "description")
        .distinct()
    )
    increments = records.selectExpr(PATIENT_ID, f"{RESOURCE} AS counter").unionByName(
        distinct_descriptions.selectExpr(
            PATIENT_ID, f"'unique_' || {RESOURCE} AS counter"
        )
    )
    distinct_counters = [f"unique_{resource}" for resource in DESCRIBED_RESOURCES]
    counts = increments.groupBy(PATIENT_ID).agg(
        *(
            F.expr(f"count_if(counter = '{name}') AS {name}")
            for name in (*STREAMED_RESOURCES, *distinct_counters)
        )
    )

    initial_summary = (
        read_patient_list(spark, data_dir)
        .groupBy(PATIENT_ID)
        .count()
        .selectExpr(
            PATIENT_ID,
            "0L AS streamed_rows",
            "count AS total_records",
            *(f"0L AS {name}" for name in distinct_counters),
        )
    )
    summary = KeyedTable(
        spark, f"{output}/summary", [PATIENT_ID], initial_summary.schema
    )
    summary.upsert(initial_summary, version=0)

    def summarize(updates: DataFrame) -> DataFrame:
        listed_patients = summary.read(before=1).select(PATIENT_ID, "total_records")
        # Materialize first: the state store needs the batch fully evaluated, however the join is optimized.
        return (
            materialize(updates)
            .join(listed_patients, PATIENT_ID)
            .selectExpr(
                PATIENT_ID,
                f"{' + '.join(STREAMED_RESOURCES)} AS streamed_rows",
                f"greatest(total_records, {', '.join(STREAMED_RESOURCES)}) AS total_records",
                *distinct_counters,
            )
        )

    catch_up(spark, output, {"summary": upsert_sink(counts, summary, summarize)})
    return summary.read()


def ledger_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of :func:`stream_ledger_once`, with all transaction columns."""
    resource = RESOURCES["claims_transactions"]
    first_row = F.min_by(
        F.struct(LINE_NO, *(f.name for f in resource.fields if f.name != "id")), LINE_NO
    ).alias("first")

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("id").agg(
            first_row, F.sum("deliveries").alias("deliveries")
        )
        return grouped.select("id", "first.*", "deliveries")

    return PartitionedTable(
        spark,
        f"{output_dir}/ledger",
        f"{resource.ddl}, deliveries bigint",
        ["id"],
        combine=deduplicate,
    )


def stream_ledger_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``ledger``: transactions deduplicated by id, keeping the first source row and a delivery count.

    The row with the lowest line number is kept even if it arrives late, so the ledger is independent of arrival
    order. Rows with a null id are written to ``quarantine``. Returns the ledger's main columns.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    transactions = stream_table(spark, data_dir, "claims_transactions")
    ledger = ledger_table(spark, output)
    ledger_sink = combining_sink(
        transactions.dropna(subset="id").withColumn("deliveries", F.lit(1)), ledger
    )
    quarantine_sink = append_sink(
        transactions.where("id IS NULL"), f"{output}/quarantine"
    )
    catch_up(spark, output, {"ledger": ledger_sink, "quarantine": quarantine_sink})
    return ledger.read().select(
        "id",
        LINE_NO,
        "claimid",
        "patientid",
        "txn_type",
        "fromdate",
        "amount",
        "payments",
        "deliveries",
    )
