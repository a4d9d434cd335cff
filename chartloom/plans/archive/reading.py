"""Read the merged files as tables, resolving columns by name because headers can differ between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import string_array_literal
from chartloom.functions.values import clean_code_sql, parse_column
from chartloom.operators.columns import search
from chartloom.operators.patient_queries import UTILIZATION_SUMMARY, answer
from chartloom.operators.text_tables import RECORD_NO, TableLayout, read_records
from chartloom.plans.records.publishing import PRESCRIPTIONS_ARGS, PRESCRIPTIONS_QUERY
from chartloom.schema import PATIENT_ID, POS, RESOURCES, Field
from chartloom.sources.catalog import materialize_query
from chartloom.sources.file_logs import get_merged_files, read_patient_archive
from chartloom.sources.storage import prepare_output_folder, write_table

ARCHIVE_VIEW = "archived_records"

DECLARED_COLUMNS = tuple(
    Field(
        f"{resource.name}_{field.csv_name}",
        field.data_type,
        f"{resource.name}_{field.csv_name}",
    )
    for resource in RESOURCES.values()
    for field in resource.data_fields
)

# Column names reserved for internal use, with or without a resource prefix.
_RESERVED_COLUMNS = (
    PATIENT_ID,
    POS,
    *(f"{r}_{name}" for r in RESOURCES for name in ("", PATIENT_ID, POS)),
)


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return the ``patient_id`` and ``columns`` of each merged file."""
    return files.selectExpr(PATIENT_ID, "names AS columns")


def read_merged_records(
    files: DataFrame, layout: TableLayout, outer: bool = False
) -> DataFrame:
    """Parse the merged files into rows with ``patient_id``, ``pos`` and the ``layout`` columns.

    With ``outer``, a file without records yields one row that is null except for ``patient_id``.
    """
    records = read_records(files, layout, [PATIENT_ID], outer)
    return records.selectExpr(
        PATIENT_ID,
        f"{RECORD_NO} - 1 AS {POS}",
        f"* EXCEPT ({PATIENT_ID}, {RECORD_NO}, raw, ragged)",
    )


def build_archive_layout(
    manifest: DataFrame, declared_fields: Sequence[Field] = DECLARED_COLUMNS
) -> TableLayout:
    """Build a layout with the columns of all files: declared fields first, then the rest as strings, most frequent first."""
    extra_columns = F.explode(
        F.array_except(
            "columns",
            string_array_literal([field.csv_name for field in declared_fields]),
        )
    )
    column_counts = (
        manifest.select(extra_columns.alias("name"))
        .groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
    )
    return TableLayout.covering(
        declared_fields,
        [row.name for row in column_counts.collect()],
        _RESERVED_COLUMNS,
    )


def read_merged_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all merged files into one typed table for the whole archive.

    Writes ``merged``, with the columns of all files, and ``manifest``, which lists each file's columns. Values that
    cannot be parsed as their column's type become null. Returns a subset of the stored columns covering each type.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    files = get_merged_files(read_patient_archive(spark, data_dir))
    manifest = write_table(build_file_manifest(files), f"{output_path}/manifest")
    return write_table(
        read_merged_records(files, build_archive_layout(manifest)),
        f"{output_path}/merged",
    ).selectExpr(
        PATIENT_ID,
        POS,
        "patients_LAST AS last_name",
        "medications_DESCRIPTION AS medication",
        "observations_CODE AS observation_code",
        "observations_VALUE AS observation_value",
        f"{clean_code_sql('procedures_CODE')} AS procedure_code",
        "patients_BIRTHDATE AS birth_date",
        "encounters_START AS encounter_start",
        "claims_transactions_CHARGEID AS charge_id",
        "claims_transactions_AMOUNT AS amount",
    )


def archive_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the utilization summary directly from the merged files, without loading a database.

    Returns one row per merged file. A file without records has zeros and no latest encounter.
    """
    layout = TableLayout.of_text(
        {column: column for column in UTILIZATION_SUMMARY.required}
    )
    merged = read_merged_records(
        get_merged_files(read_patient_archive(spark, data_dir)), layout, outer=True
    )
    return answer(
        merged.withColumn(
            "encounters_START", parse_column("encounters_START", "timestamp")
        ),
        UTILIZATION_SUMMARY,
    )


def search_patient_files(
    spark: SparkSession,
    data_dir: str,
    column: str = "medications_DESCRIPTION",
    pattern: str = "%insulin%",
) -> DataFrame:
    """Find the records of all merged files whose ``column`` matches a ``LIKE`` pattern, ignoring ASCII case."""
    files = get_merged_files(read_patient_archive(spark, data_dir)).where(
        F.array_contains("names", column)
    )
    return search(
        read_merged_records(files, TableLayout.of_text({"field_value": column})),
        "field_value",
        pattern,
    )


def adhoc_archive_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = PRESCRIPTIONS_QUERY,
    args: Mapping[str, Any] = PRESCRIPTIONS_ARGS,
) -> DataFrame:
    """Run ad hoc SQL directly on the merged files. The default query summarizes insulin prescriptions per patient.

    ``:table`` refers to a view with ``patient_id``, ``pos`` and the typed columns of all files, so the same query runs
    here and on the published records. Only the columns that the query uses are cast. Any SQL failure, including
    at runtime, raises :class:`QueryError`.
    """
    files = get_merged_files(read_patient_archive(spark, data_dir))
    read_merged_records(
        files, build_archive_layout(build_file_manifest(files))
    ).createOrReplaceTempView(ARCHIVE_VIEW)
    return materialize_query(spark, query, {"table": ARCHIVE_VIEW, **args})
