"""Inspect and normalize the headers of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.csv_text import header_names, replace_header
from chartloom.functions.names import (
    ID_FIRST_KEY_NAMES,
    first_present,
    prefixed_name,
    escape_dot_segment,
)
from chartloom.schema import PATIENT_ID, RESOURCE
from chartloom.sources.file_logs import (
    parse_keyed_records,
    read_delivery_log,
    resource_files,
    get_resource_headers,
)
from chartloom.sources.listings import record_written_files
from chartloom.sources.named_files import measure_files, write_whole_files
from chartloom.sources.storage import prepare_output_folder


def prefix_resource_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy each delivered file to ``deliveries/<batch>/<resource>.csv`` with its columns prefixed exactly once.

    The prefix prevents column name collisions when resources are merged; join keys keep their names.
    Only the header changes, and the job is idempotent on its own output. Returns each column's original name,
    along with its new name and the record count read from the written file. Files from an earlier run that are no
    longer delivered are marked as withdrawn.
    """
    root = f"{prepare_output_folder(spark, data_dir, output_dir)}/deliveries"
    log = read_delivery_log(spark, data_dir)
    new_names = F.transform("header", lambda name: prefixed_name(name, RESOURCE))
    files = resource_files(log).select(
        escape_dot_segment("path").alias("path"),
        replace_header("file_text", new_names).alias("file_text"),
    )
    parts = write_whole_files(files, root)
    record_written_files(parts.select("path"), root)
    file_stats = measure_files(parts, root).select(
        F.col("path").alias("stored_as"),
        header_names("header").alias("new_name"),
        "records",
    )
    headers = get_resource_headers(log).selectExpr("path", "header AS old_name")
    joined = file_stats.join(
        headers.withColumn("stored_as", escape_dot_segment("path")), "stored_as"
    )
    columns = joined.selectExpr(
        "path", "records", "posexplode(arrays_zip(old_name, new_name))"
    )
    return columns.selectExpr("path", "pos + 1 AS column_no", "col.*", "records")


def detect_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient key column and distinct patient count for each delivered file.

    ``first_match`` is the column that would be chosen by prioritizing a resource's own ID. Where it differs from
    ``key_column``, using it would split the file on the wrong column and drop all its rows.
    """
    log = read_delivery_log(spark, data_dir)
    records = parse_keyed_records(
        resource_files(log).where("key_name IS NOT NULL"), ["path"]
    )
    patient_counts = records.groupBy("path").agg(
        F.count_distinct(PATIENT_ID).alias("patients")
    )
    return (
        get_resource_headers(log)
        .join(patient_counts, "path", "left")
        .select(
            "path",
            RESOURCE,
            first_present("header", ID_FIRST_KEY_NAMES).alias("first_match"),
            F.expr("key_name AS key_column"),
            F.expr("IF(key_name IS NULL, NULL, coalesce(patients, 0)) AS patients"),
        )
    )
