"""Export the archive as a SQL script with one table per patient, and check types and names before exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import sql_column_name, table_name
from chartloom.functions.sql_text import EMPTY, INTEGER, REAL, TEXT, type_name
from chartloom.functions.values import ascii_lower
from chartloom.operators.columns import compute_once
from chartloom.operators.skew import lookup_join
from chartloom.operators.sql_script import file_statements, write_script
from chartloom.operators.text_tables import (
    split_by_size,
    explode_records_distributed,
    infer_type_ranks_distributed,
    with_type_ranks,
)
from chartloom.schema import PATIENT_ID
from chartloom.sources.file_logs import (
    get_merged_files,
    read_archive_headers,
    read_patient_archive,
)
from chartloom.sources.reports import write_report
from chartloom.sources.storage import materialize, prepare_output_folder


def export_sql_script(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``script``, which drops, creates and populates one table per merged file, and report the table count.

    Column types are inferred separately for each patient's file. Returns the statements, numbered per patient.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    statements = file_statements(
        _get_exported_files(read_patient_archive(spark, data_dir))
    )
    write_report(
        spark,
        f"{output_path}/report.json",
        {"patient_tables": write_script(statements, f"{output_path}/script")},
    )
    return statements


def patient_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL type that the script assigns to each column of each patient's table."""
    return _infer_column_type_ranks(spark, data_dir).select(
        PATIENT_ID, "column_name", type_name(F.col("rank")).alias("sql_type")
    )


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files in which each column is inferred as empty, integer, real or text, and select the widest type."""
    type_ranks = {
        "empty_files": EMPTY,
        "integer_files": INTEGER,
        "real_files": REAL,
        "text_files": TEXT,
    }
    counts = (
        F.expr(f"count_if(rank = {rank}) AS {name}")
        for name, rank in type_ranks.items()
    )
    return (
        _infer_column_type_ranks(spark, data_dir)
        .groupBy("column_name")
        .agg(*counts, type_name(F.max("rank")).alias("common_type"))
    )


def sql_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient table names, and column names within a file, that collide after being sanitized for SQL.

    In the script, colliding tables would overwrite each other, and colliding columns would make ``CREATE`` fail.
    """
    files = _get_exported_files(read_archive_headers(spark, data_dir))
    files = compute_once(
        files,
        "folded",
        F.transform("names", lambda name: ascii_lower(sql_column_name(name))),
    )
    name_counts_sql = """IF(size(array_distinct(folded)) = size(folded), NULL,
        zip_with(names, folded, (name, own) -> (name AS source_name, size(filter(folded, f -> f = own)) AS uses)))"""
    files = materialize(
        files.select(PATIENT_ID, F.expr(f"{name_counts_sql} AS columns"))
    )

    duplicate_columns = files.select(PATIENT_ID, F.inline("columns")).where("uses > 1")
    column_collisions = duplicate_columns.select(
        PATIENT_ID,
        F.lit("column").alias("kind"),
        "source_name",
        sql_column_name(F.col("source_name")).alias("sql_name"),
        F.expr("CAST(uses AS BIGINT) AS group_size"),
    )
    sql_name = table_name(PATIENT_ID)
    table_names = files.select(
        PATIENT_ID, sql_name.alias("sql_name"), ascii_lower(sql_name).alias("folded")
    )
    duplicate_names = table_names.groupBy("folded").count().where("count > 1")
    table_collisions = lookup_join(
        table_names, duplicate_names, ["folded"], spread_by=[PATIENT_ID]
    ).selectExpr(
        PATIENT_ID,
        "'table' AS kind",
        f"{PATIENT_ID} AS source_name",
        "sql_name",
        "count AS group_size",
    )
    return table_collisions.unionByName(column_collisions)


def _get_exported_files(archive: DataFrame) -> DataFrame:
    return get_merged_files(archive).where("size(header) > 0")


def _infer_column_type_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    small_files, large_files = split_by_size(
        _get_exported_files(read_patient_archive(spark, data_dir))
    )
    files = with_type_ranks(small_files).select(PATIENT_ID, "names", "ranks")
    if large_files is not None:
        files = files.unionByName(
            infer_type_ranks_distributed(
                large_files,
                explode_records_distributed(large_files, [PATIENT_ID]),
                PATIENT_ID,
            )
        )
    return files.selectExpr(
        PATIENT_ID, "inline(arrays_zip(names, ranks)) AS (column_name, rank)"
    )
