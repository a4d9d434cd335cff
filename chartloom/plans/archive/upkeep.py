"""Maintenance jobs for patient folders: resume interrupted merges, compare backups and list leftover files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.csv_text import join_fields, split_fields, split_records
from chartloom.functions.names import BACKUP_FILE, MERGED_FILE
from chartloom.operators.columns import compute_once
from chartloom.operators.skew import find_hot_keys
from chartloom.operators.text_tables import RECORD_NO, explode_records, zip_slices
from chartloom.schema import PATIENT_ID, POS
from chartloom.sources.file_logs import (
    get_patient_folder_files,
    get_merged_files,
    read_patient_archive,
)
from chartloom.sources.named_files import write_named_files
from chartloom.sources.storage import materialize, prepare_output_folder


def resume_folder_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the slices of every folder whose merged file is missing or empty, writing to a separate directory tree.

    Slices are concatenated column-wise in file name order, and columns are deduplicated by name, keeping the
    leftmost. Each file is written atomically. Returns every non-empty field of the new files.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    archive = read_patient_archive(spark, data_dir)
    is_slice = f"endswith(file_name, '.csv') AND NOT startswith(file_name, '{MERGED_FILE.removesuffix('.csv')}')"
    slices = get_patient_folder_files(archive).where(f"{is_slice} AND size(header) > 0")
    slices = slices.selectExpr(
        PATIENT_ID, "file_name AS slice", "header AS names", "file_text"
    )
    slices = materialize(
        slices.join(_get_completed_folders(archive), PATIENT_ID, "left_anti")
    )

    records = explode_records(slices, [PATIENT_ID, "slice"]).withColumn(
        POS, F.col(RECORD_NO) - 1
    )
    headers, merged = zip_slices(
        slices, records, [PATIENT_ID], find_hot_keys(records, [PATIENT_ID])
    )
    header_lines = headers.selectExpr(PATIENT_ID, "0L AS line_no", "names AS fields")
    lines = merged.selectExpr(
        PATIENT_ID, f"{POS} + 1 AS line_no", "fields"
    ).unionByName(header_lines)
    path = F.format_string(f"patients/patient_%s/{MERGED_FILE}", PATIENT_ID)
    write_named_files(
        lines.select(
            path.alias("path"), "line_no", join_fields("fields").alias("line")
        ),
        output_path,
    )

    cells = merged.selectExpr(
        PATIENT_ID, POS, "posexplode(arrays_zip(names, fields)) AS (place, cell)"
    )
    return cells.where("cell.fields != ''").selectExpr(
        PATIENT_ID,
        POS,
        "place + 1 AS column_no",
        "cell.names AS column_name",
        "cell.fields AS field_value",
    )


def leftover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slices and backups remaining in folders with a completed merge, with their sizes in bytes.

    Nothing is deleted. Files in incomplete folders are excluded because they are the only copy of their data.
    """
    archive = read_patient_archive(spark, data_dir)
    candidate_files = get_patient_folder_files(archive).where(
        f"endswith(file_name, '.csv') AND file_name != '{MERGED_FILE}'"
    )
    file_metadata = candidate_files.selectExpr(
        PATIENT_ID,
        "path",
        f"IF(file_name = '{BACKUP_FILE}', 'backup', 'slice') AS kind",
        "CAST(octet_length(file_text) AS BIGINT) AS bytes",
    )
    return file_metadata.join(_get_completed_folders(archive), PATIENT_ID, "left_semi")


def backup_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merged file with its backup, distinguishing header repairs from data changes.

    Columns are matched by name after fixing duplicated prefixes, and records by position. Fields are compared as strings.
    """
    archive = read_patient_archive(spark, data_dir)

    def select_version(file_name: str, prefix: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {prefix}_{column}"
            for column in ("header", "names", "file_text")
        )
        return get_merged_files(archive, file_name).selectExpr(
            PATIENT_ID, *aliased_columns
        )

    # Force a sort-merge join: file contents are far larger in memory than on disk, so Spark might wrongly broadcast them.
    file_pairs = select_version(MERGED_FILE, "current").join(
        select_version(BACKUP_FILE, "backup").hint("merge"), PATIENT_ID
    )
    index_pairs_sql = """transform(array_intersect(current_names, backup_names), name -> (
        CAST(array_position(current_names, name) AS INT) - 1 AS current,
        CAST(array_position(backup_names, name) AS INT) - 1 AS backup))"""
    record_pairs = F.arrays_zip(
        *(
            split_records(f"{prefix}_file_text").alias(prefix)
            for prefix in ("current", "backup")
        )
    )
    header_diffs = compute_once(file_pairs, "pairs", F.expr(index_pairs_sql)).select(
        PATIENT_ID,
        "pairs",
        F.expr(
            "size(filter(pairs, p -> current_header[p.current] != backup_header[p.backup])) AS renamed_columns"
        ),
        F.expr(
            "size(current_names) + size(backup_names) - 2 * size(pairs) AS unpaired_columns"
        ),
        record_pairs.alias("records"),
    )
    records = header_diffs.selectExpr("* EXCEPT (records)", "inline_outer(records)")
    records = compute_once(records, "current", split_fields("current"))
    records = compute_once(records, "backup", split_fields("backup"))
    changed_cells_sql = (
        "size(filter(pairs, p -> get(current, p.current) != get(backup, p.backup)))"
    )
    diff_summary = records.groupBy(
        PATIENT_ID, "renamed_columns", "unpaired_columns"
    ).agg(
        F.expr("count(current) AS current_records"),
        F.expr("count(backup) AS backup_records"),
        F.expr(f"sum({changed_cells_sql}) AS changed_cells"),
    )
    return diff_summary.selectExpr(
        "*",
        "unpaired_columns = 0 AND changed_cells = 0 AND current_records = backup_records AS same_data",
    )


def _get_completed_folders(archive: DataFrame) -> DataFrame:
    return (
        get_patient_folder_files(archive)
        .where(f"file_name = '{MERGED_FILE}' AND size(header) > 0")
        .select(PATIENT_ID)
    )
