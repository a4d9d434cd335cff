"""Streaming jobs that process whole files: clinic deliveries and merged patient files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.csv_text import non_empty_fields_map
from chartloom.functions.grading import verdict
from chartloom.functions.times import utc_date
from chartloom.operators.audit import pass_counts, passes, query_errors
from chartloom.operators.text_tables import RECORD_NO
from chartloom.schema import PATIENT_ID, RESOURCE
from chartloom.session import run_concurrently
from chartloom.sources.file_logs import (
    DELIVERY_LOG,
    DELIVERY_LOG_SCHEMA,
    KEY_NAME,
    PATIENT_ARCHIVE,
    PATIENT_ARCHIVE_SCHEMA,
    parse_keyed_records,
    get_merged_files,
    resource_files,
)
from chartloom.sources.partitioned import PartitionedTable
from chartloom.sources.storage import materialize, prepare_output_folder
from chartloom.sources.versioned import AppendOnlyTable, KeyedTable
from chartloom.streaming.runner import (
    append_sink,
    batch_sink,
    catch_up,
    stream_files,
    upsert_sink,
)

STORE_SCHEMA = f"""{PATIENT_ID} string, {RESOURCE} string, path string, {RECORD_NO} bigint, arrived_at timestamp,
    fields map<string, string>"""


def delivered_records_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the records table that :func:`stream_split_deliveries` writes to."""
    return PartitionedTable(
        spark, f"{output_dir}/records", STORE_SCHEMA, [PATIENT_ID, RESOURCE]
    )


def read_delivered_slice(
    spark: SparkSession, output_dir: str, patient_id: str, resource: str
) -> DataFrame:
    """Read the delivered records for one patient and resource, scanning a single partition."""
    lookup_key = spark.range(1).select(
        F.lit(patient_id).alias(PATIENT_ID), F.lit(resource).alias(RESOURCE)
    )
    partition_df = delivered_records_table(spark, output_dir).read(near=lookup_key)
    return partition_df.where(
        (F.col(PATIENT_ID) == patient_id) & (F.col(RESOURCE) == resource)
    )


def stream_split_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records of newly delivered files to ``records``, partitioned by a hash of patient and resource.

    ``paths`` tracks every ingested file, so duplicates are skipped however late they arrive. Ragged records go to
    ``quarantine``. Returns the record count, file count and latest arrival time per patient and resource.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    records_table = delivered_records_table(spark, output)
    quarantine_table = AppendOnlyTable(spark, f"{output}/quarantine")
    paths_table = PartitionedTable(spark, f"{output}/paths", "path string", ["path"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_paths = paths_table.read(before=batch_id, near=batch_df.select("path"))
        files = materialize(
            resource_files(
                batch_df.dropDuplicates(["path"]).join(seen_paths, "path", "left_anti")
            )
        )
        records = parse_keyed_records(files, [RESOURCE, "path", "arrived_at", "names"])
        fields = F.map_filter(
            non_empty_fields_map("names", "fields"), lambda name, _: name != KEY_NAME
        ).alias("fields")
        valid = records.dropna(subset=PATIENT_ID).select(
            PATIENT_ID, RESOURCE, "path", RECORD_NO, "arrived_at", fields
        )
        ragged = records.where("ragged").selectExpr(
            "path", RECORD_NO, "'ragged' AS reason", "raw"
        )
        run_concurrently(
            spark,
            [
                lambda: records_table.add(valid, batch_id),
                lambda: quarantine_table.append(ragged, batch_id),
                lambda: paths_table.add(files.select("path"), batch_id),
            ],
        )

    deliveries = stream_files(spark, f"{data_dir}/{DELIVERY_LOG}", DELIVERY_LOG_SCHEMA)
    catch_up(spark, output, {"records": batch_sink(deliveries, process_batch)})
    return (
        records_table.read()
        .groupBy(PATIENT_ID, RESOURCE)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("path").alias("files"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def stream_audit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit new merged files, upserting pass counts and verdicts to ``daily`` and appending failures to ``errors``."""
    output = prepare_output_folder(spark, data_dir, output_dir)
    files = get_merged_files(
        stream_files(spark, f"{data_dir}/{PATIENT_ARCHIVE}", PATIENT_ARCHIVE_SCHEMA)
    )
    audited = files.withColumn("success", passes("names"))
    errors = F.array_compact(query_errors("names")).alias("errors")
    failed = audited.where("NOT success").select(
        PATIENT_ID, "path", "modified_at", errors
    )
    stats = audited.groupBy(utc_date("modified_at").alias("audit_date")).agg(
        *pass_counts()
    )
    stats = stats.withColumn("verdict", verdict("passed", "patients"))

    daily = KeyedTable(spark, f"{output}/daily", ["audit_date"], stats.schema)
    catch_up(
        spark,
        output,
        {
            "daily": upsert_sink(stats, daily),
            "errors": append_sink(failed, f"{output}/errors"),
        },
    )
    return daily.read()
