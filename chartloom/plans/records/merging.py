"""Build and query merged patient records from the resource tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.functions.values import matches_like
from chartloom.operators.columns import prefix_columns, with_patient_key
from chartloom.operators.merge import (
    count_resource_rows,
    filter_by_patient,
    merge_records,
    patients_and_hot_keys,
    restrict_to_cohort,
)
from chartloom.operators.ordered import number_rows
from chartloom.operators.skew import find_hot_keys
from chartloom.plans.inputs import read_patient_list
from chartloom.schema import LINE_NO, PATIENT_ID, POS, RESOURCES, resource_from_columns
from chartloom.session import run_concurrently
from chartloom.sources.buckets import BucketedFolder
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.tables import read_export, read_table

LINE_NUMBER_COLUMNS = tuple(f"{resource}_{LINE_NO}" for resource in RESOURCES)

OVERVIEW_COLUMNS = (
    "patients_last_name",
    "conditions_description",
    "medications_description",
    "procedures_code",
    "encounters_id",
    "encounters_start_time",
    "observations_obs_value",
    "claims_transactions_amount",
)

CHART_COLUMNS = {
    "allergies": ["description"],
    "claims_transactions": ["id"],
    "conditions": ["description"],
    "encounters": ["start_time"],
    "immunizations": ["description"],
    "medications": ["description"],
    "observations": ["code", "obs_value"],
    "patients": ["last_name"],
    "payer_transitions": ["payer"],
    "procedures": ["description"],
}


def prefix_resource_columns(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None
) -> dict[str, DataFrame]:
    """Key each table by ``patient_id`` and select ``columns`` (default: all) as ``<resource>_<column>``."""
    prefixed_tables = {}
    for name, table in tables.items():
        all_exprs = [
            f"{LINE_NO} AS {quoted(f'{name}_{LINE_NO}')}",
            f"* EXCEPT ({PATIENT_ID}, {LINE_NO})",
        ]
        declared_key = RESOURCES[name].key if name in RESOURCES else None
        keyed = with_patient_key(
            table, name, declared_key if declared_key in table.columns else None
        )
        selected = keyed.selectExpr(
            PATIENT_ID, LINE_NO, *(columns.get(name, ()) if columns else all_exprs)
        )
        prefixed_tables[name] = prefix_columns(
            selected, name, keep=(PATIENT_ID, LINE_NO)
        )
    return prefixed_tables


def rename_to_csv_columns(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Prepare tables for merging, using the merged CSV column names, such as ``patients_FIRST``."""
    fields = {
        name: resource_from_columns(name, table.dtypes).data_fields
        for name, table in tables.items()
    }
    columns = {
        name: [f"{quoted(f.name)} AS {quoted(f.csv_name)}" for f in fields[name]]
        for name in tables
    }
    return prefix_resource_columns(tables, columns)


def merge_patient_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all resources of every listed patient into one wide table, by row position.

    Writes ``merged``, with every column of every resource, and ``manifest``, with each patient's row count
    per resource. Returns the written rows with their source line numbers and ``OVERVIEW_COLUMNS``.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    resources = prefix_resource_columns(read_export(spark, data_dir))
    manifest, hot_keys = patients_and_hot_keys(
        materialize(count_resource_rows(resources))
    )
    merged, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                merge_records(resources, manifest.select(PATIENT_ID), hot=hot_keys),
                f"{output}/merged",
            ),
            lambda: write_table(manifest, f"{output}/manifest"),
        ],
    )
    return merged.select(PATIENT_ID, POS, *LINE_NUMBER_COLUMNS, *OVERVIEW_COLUMNS)


def patient_chart_lookup(
    spark: SparkSession,
    data_dir: str,
    patient_id: str | None = None,
    all_columns: bool = False,
    published_dir: str | None = None,
) -> DataFrame:
    """Return one patient's merged record, with ``CHART_COLUMNS`` or all columns. An unknown ID returns no rows.

    To serve charts, publish the records once and pass that output folder as ``published_dir``: a lookup then reads
    one small bucket without a shuffle. Otherwise the ID filter is pushed down to a scan of every resource table.
    ``patient_id`` defaults to the lowest ID among patients with a prescription.
    """
    if published_dir is None or patient_id is None:
        tables = read_export(spark, data_dir, all_columns)
        resources = prefix_resource_columns(
            tables, None if all_columns else CHART_COLUMNS
        )
        if patient_id is None:
            medicated = resources["patients"].join(
                resources["medications"].select(PATIENT_ID).distinct(), PATIENT_ID
            )
            patient_id = medicated.agg(F.min(PATIENT_ID)).first()[0]
        if published_dir is None:
            return merge_records(
                {
                    name: filter_by_patient(df, patient_id)
                    for name, df in resources.items()
                }
            )
    return _get_published_chart(
        BucketedFolder.at(spark, f"{published_dir}/records"), patient_id, all_columns
    )


def _get_published_chart(
    records: BucketedFolder, patient_id: str | None, all_columns: bool
) -> DataFrame:
    """Read a patient's published record, mapping CSV column names back to the resource tables' column names."""
    csv_to_chart = {
        f"{r.name}_{f.csv_name}": f"{r.name}_{f.name}"
        for r in RESOURCES.values()
        for f in r.fields
    }
    chart_to_csv = {csv_to_chart.get(name, name): name for name in records.schema.names}
    defaults = [
        PATIENT_ID,
        POS,
        *(
            f"{resource}_{name}"
            for resource, names in CHART_COLUMNS.items()
            for name in names
        ),
    ]
    exprs = (
        f"{quoted(chart_to_csv[name])} AS {quoted(name)}"
        for name in (chart_to_csv if all_columns else defaults)
    )
    return records.read_patient(patient_id).selectExpr(*exprs)


def medication_search(
    spark: SparkSession, data_dir: str, pattern: str = "%insulin%"
) -> DataFrame:
    """Return prescriptions whose description matches a ``LIKE`` pattern, with their position in the merged record."""
    detail_columns = [
        "code",
        "description",
        "start_time",
        "stop_time",
        "reasondescription",
    ]
    # Non-matching rows still count towards the position, so keep them but null their details to reduce shuffle size.
    match = F.when(matches_like("description", pattern), F.struct(*detail_columns))
    medications = with_patient_key(
        read_table(spark, data_dir, "medications"), "medications"
    ).dropna(subset=PATIENT_ID)
    hot_keys = find_hot_keys(medications, [PATIENT_ID])
    numbered = number_rows(
        medications.select(PATIENT_ID, LINE_NO, match.alias("match")),
        [PATIENT_ID],
        [LINE_NO],
        POS,
        hot_keys,
    )
    matches = restrict_to_cohort(
        numbered.where("match IS NOT NULL"),
        read_patient_list(spark, data_dir),
        hot_keys,
    )
    return matches.select(LINE_NO, PATIENT_ID, POS, "match.*")
