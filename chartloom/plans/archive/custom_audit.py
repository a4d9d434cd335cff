"""Validate user-defined queries against every merged file to find which patients they succeed or fail for."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartloom.errors import InputError, QueryError
from chartloom.operators.checked_queries import (
    CheckedQuery,
    build_failed_outcomes,
    numeric_aggregate,
    ratio,
    run_checked_query,
)
from chartloom.operators.columns import union_all
from chartloom.operators.text_tables import TableLayout
from chartloom.plans.archive.reading import build_file_manifest, read_merged_records
from chartloom.schema import PATIENT_ID
from chartloom.session import run_concurrently
from chartloom.sources.catalog import explaining_failure
from chartloom.sources.file_logs import (
    get_merged_files,
    read_archive_headers,
    read_patient_archive,
)
from chartloom.sources.storage import materialize, prepare_output_folder, write_table

EXAMPLE_QUERIES = (
    CheckedQuery(
        "Peak Readings",
        numeric_aggregate("max", "observations_VALUE"),
        where={"observations_TYPE": "= 'numeric'"},
        group_by=["observations_CODE"],
    ),
    CheckedQuery(
        "Expense Ratio",
        ratio(
            numeric_aggregate("max", "patients_HEALTHCARE_EXPENSES"),
            numeric_aggregate("max", "patients_HEALTHCARE_COVERAGE"),
        ),
    ),
    CheckedQuery("Medication Cost", numeric_aggregate("sum", "medications_TOTALCOST")),
)


def audit_custom_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    queries: Sequence[CheckedQuery] = EXAMPLE_QUERIES,
) -> DataFrame:
    """Run the named queries on every merged file and record each result or failure reason.

    A missing column, non-numeric value or division by zero fails only that patient's row. A query that Spark cannot
    run is marked ``query_failed`` for all patients and does not affect other queries. Files are parsed only once.
    Writes and returns ``outcomes``, and writes just the failures to ``errors``.
    """
    if len({query.name for query in queries}) != len(queries) or not queries:
        raise InputError(
            "The audit needs at least one query, and a different name for each."
        )
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    layout = TableLayout.of_text(
        {column: column for query in queries for column in query.required}
    )
    records, manifest = run_concurrently(
        spark,
        [
            lambda: materialize(
                read_merged_records(
                    get_merged_files(read_patient_archive(spark, data_dir)), layout
                )
            ),
            lambda: materialize(
                build_file_manifest(
                    get_merged_files(read_archive_headers(spark, data_dir))
                )
            ),
        ],
    )

    def run_query(query: CheckedQuery) -> DataFrame:
        try:
            with explaining_failure(query.name):
                return materialize(run_checked_query(records, manifest, query))
        except QueryError as error:
            return build_failed_outcomes(manifest, query, str(error))

    outcomes = union_all(
        run_concurrently(spark, [partial(run_query, query) for query in queries])
    )
    outcomes = write_table(outcomes, f"{output_path}/outcomes")
    write_table(
        outcomes.where("status != 'ok'").select(PATIENT_ID, "query_name", "error"),
        f"{output_path}/errors",
    )
    return outcomes
