"""Read collections of CSV files as tables with one row per file.

The delivery log holds clinics' exports, ``<batch>/<resource>.csv``. The patient archive holds one folder per
patient, ``patients/patient_<id>/``. Each is read from a Parquet table of paths and file contents if one exists, which
avoids scanning millions of small files, and otherwise from the folder tree itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.functions.csv_text import header_line, header_names
from chartloom.functions.names import (
    MERGED_FILE,
    PATIENT_FILE_PATH,
    RESOURCE_FILE_PATH,
    unprefixed_name,
    patient_id_from_path,
    patient_key_name,
    single_prefix,
)
from chartloom.operators.columns import compute_once
from chartloom.operators.text_tables import explode_records
from chartloom.schema import PATIENT_ID, RESOURCE, Field
from chartloom.sources.listings import exclude_stale_files
from chartloom.sources.storage import as_uri, exists, materialize, repartition_if_small

DELIVERY_LOG = "resource_files.parquet"
DELIVERY_LOG_SCHEMA = "path string, arrived_at timestamp, file_text string"
PATIENT_ARCHIVE = "patient_files.parquet"
PATIENT_ARCHIVE_SCHEMA = "path string, modified_at timestamp, file_text string"

# Placeholder for the patient key in a delivered file's column names, whatever the file calls that column.
KEY_NAME = "<patient key>"
KEY_FIELD = Field(PATIENT_ID, "string", KEY_NAME)


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every CSV file under ``root`` as a row of relative ``path``, ``modified_at`` and ``file_text``.

    Empty files are included with a null ``modified_at``. Stale files from earlier export runs are excluded.
    """
    if not exists(spark, root):
        raise InputError(f"The folder {root} does not exist.")
    scan = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(root)
    )
    depth = len(re.findall("[^/]+", as_uri(spark, root)))
    path = F.regexp_replace("path", rf"\A(?:[^/]++/++){{{depth}}}", "").alias("path")
    non_empty = scan.select(
        path,
        F.expr("modificationTime AS modified_at"),
        F.expr("string(content) AS file_text"),
    )
    # Spark includes empty files in inputFiles() but skips them in the scan.
    all_paths = spark.createDataFrame(
        pa.table({"path": pa.array(map(unquote, scan.inputFiles()), pa.string())})
    )
    empty = (
        all_paths.select(path)
        .join(scan.select(path), "path", "left_anti")
        .withColumn("file_text", F.lit(""))
    )
    return exclude_stale_files(
        non_empty.unionByName(empty, allowMissingColumns=True), root
    )


def read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``path``, ``arrived_at`` and ``file_text`` of every delivered file, deduplicated by path.

    Duplicates are detected from the paths alone and dropped by row position, to avoid shuffling file contents.
    """
    if not exists(spark, f"{data_dir}/{DELIVERY_LOG}"):
        return read_file_tree(spark, f"{data_dir}/deliveries").withColumnRenamed(
            "modified_at", "arrived_at"
        )
    log_df = spark.read.schema(DELIVERY_LOG_SCHEMA).parquet(
        f"{data_dir}/{DELIVERY_LOG}"
    )
    indexed = log_df.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    first_seen = (
        indexed.groupBy("path")
        .agg(F.min("place").alias("first"), F.count("*").alias("times"))
        .where("times > 1")
    )
    duplicates = materialize(
        indexed.join(first_seen, "path").where("place != first").select("place")
    )
    return indexed.join(duplicates, "place", "left_anti").drop("place")


def read_patient_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``path``, ``modified_at`` and ``file_text`` of every patient file, for jobs that parse records."""
    return repartition_if_small(_open_archive(spark, data_dir), "path")


def read_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_patient_archive`, but keep only each file's header line and skip the shuffle."""
    return _open_archive(spark, data_dir).withColumn(
        "file_text", header_line("file_text")
    )


def _open_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    if exists(spark, f"{data_dir}/{PATIENT_ARCHIVE}"):
        return spark.read.schema(PATIENT_ARCHIVE_SCHEMA).parquet(
            f"{data_dir}/{PATIENT_ARCHIVE}"
        )
    return read_file_tree(spark, f"{data_dir}/patients").withColumn(
        "path", F.concat(F.lit("patients/"), "path")
    )


def resource_files(
    log_df: DataFrame, resource: str | None = None, prefixed_keys: bool = False
) -> DataFrame:
    """Select the ``<batch>/<resource>.csv`` files from a deduplicated log, optionally for a single resource.

    Adds ``batch``, ``resource``, the original ``header``, ``key_name`` (the patient key's column name) and
    ``names`` (the header without resource prefixes, with :data:`KEY_NAME` in place of the key). The key is matched
    against the original header, unless ``prefixed_keys`` allows it a prefix like any other column.
    """
    if resource is not None:
        log_df = log_df.where(F.col("path").endswith(f"/{resource}.csv"))
    files = (
        log_df.where(F.col("path").rlike(RESOURCE_FILE_PATH))
        .withColumn("batch", F.regexp_extract("path", RESOURCE_FILE_PATH, 1))
        .withColumn(RESOURCE, F.regexp_extract("path", RESOURCE_FILE_PATH, 2))
    )
    match_col = "names" if prefixed_keys else "header"
    files = compute_once(files, "header", header_names("file_text"))
    files = compute_once(
        files,
        "names",
        F.transform("header", lambda name: unprefixed_name(name, RESOURCE)),
    )
    files = compute_once(files, "key_name", patient_key_name(match_col, RESOURCE))
    names_expr = f"zip_with({match_col}, names, (spelling, name) -> IF(spelling = key_name, '{KEY_NAME}', name))"
    return compute_once(files, "names", F.expr(names_expr))


def get_resource_headers(log_df: DataFrame) -> DataFrame:
    """Like :func:`resource_files`, but drop ``file_text``."""
    return resource_files(log_df).drop("file_text")


def parse_keyed_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`resource_files` into records and add ``patient_id``.

    ``patient_id`` is null if the record is ragged, the file has no key column or the key is empty.
    """
    with_key_index = files.withColumn(
        "key_place", F.expr(f"CAST(array_position(names, '{KEY_NAME}') AS INT) - 1")
    )
    key = F.expr("IF(ragged, NULL, nullif(get(fields, key_place), ''))")
    return explode_records(with_key_index, [*keep_cols, "key_place"]).withColumn(
        PATIENT_ID, key
    )


def get_patient_folder_files(archive: DataFrame) -> DataFrame:
    """Select the files directly inside patient folders, adding ``patient_id``, ``file_name`` and ``header``."""
    files = archive.where(F.col("path").rlike(PATIENT_FILE_PATH)).withColumns(
        {
            PATIENT_ID: patient_id_from_path("path"),
            "file_name": F.substring_index("path", "/", -1),
        }
    )
    return compute_once(files, "header", header_names("file_text"))


def get_merged_files(archive: DataFrame, file_name: str = MERGED_FILE) -> DataFrame:
    """Select each patient's merged file, adding ``names``: its header with duplicated prefixes collapsed."""
    files = get_patient_folder_files(
        archive.where(F.col("path").endswith(f"/{file_name}"))
    )
    return compute_once(files, "names", F.transform("header", single_prefix))
