"""Merge delivered resources into one record per patient across all batches, without a predefined schema."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.csv_text import non_empty_fields_map
from chartloom.functions.names import (
    make_unique_names,
    plain_name,
    quoted,
    string_array_literal,
    text_literal,
)
from chartloom.operators.merge import apply_per_patient, cohort
from chartloom.operators.ordered import number_rows
from chartloom.operators.skew import HotKeys, find_hot_keys
from chartloom.operators.text_tables import RECORD_NO
from chartloom.schema import PATIENT_ID, POS, RESOURCE
from chartloom.session import run_concurrently
from chartloom.sources.buckets import BUCKET, BucketedFolder, bucket_of, buckets_for
from chartloom.sources.catalog import publish_table
from chartloom.sources.file_logs import (
    KEY_NAME,
    parse_keyed_records,
    read_delivery_log,
    resource_files,
)
from chartloom.sources.reports import write_report
from chartloom.sources.storage import materialize, prepare_output_folder, write_table

DELIVERED_TABLE = "all_delivered_records"


def merge_any_resources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = DELIVERED_TABLE,
) -> DataFrame:
    """Split, merge and publish every delivered resource that has a patient key, regardless of its name or schema.

    All batches are treated as one export: the cohort is the union of all ``patients.csv`` files, and records are
    numbered per patient and resource, ordered by path and position in the file. Values remain strings. Writes:

    - ``slices``: each record's ``cells``, bucketed by patient (see :class:`BucketedFolder`);
    - ``records``: the wide catalog table ``table``, with one column per delivered column;
    - ``columns``: a mapping from each ``resource`` and ``column_name`` to its ``sql_name`` in that table;
    - ``manifest``: row counts per patient and resource;
    - ``quarantine`` for malformed records, ``keyless_files``, and a report stating whether a usable patient list exists.

    Returns every non-empty cell as read back from the published table.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    files = resource_files(read_delivery_log(spark, data_dir))
    non_key_cells = F.map_filter(
        non_empty_fields_map("names", "fields"), lambda name, _: name != KEY_NAME
    )
    cells = F.when(F.col(PATIENT_ID).isNotNull(), non_key_cells)
    records = parse_keyed_records(files, [RESOURCE, "path", "names"]).select(
        PATIENT_ID,
        RESOURCE,
        "path",
        RECORD_NO,
        cells.alias("cells"),
        F.expr("IF(ragged, raw, NULL) AS raw"),
    )
    records, headers = run_concurrently(
        spark,
        [
            lambda: materialize(records),
            lambda: materialize(files.select("path", RESOURCE, "key_name", "names")),
        ],
    )
    keyed = records.dropna(subset=PATIENT_ID).drop("raw")
    num_buckets = buckets_for([records])
    patients = cohort(keyed.where(f"{RESOURCE} = 'patients'"))
    hot_keys, columns = run_concurrently(
        spark,
        [
            lambda: find_hot_keys(keyed, [PATIENT_ID]),
            lambda: _build_merged_schema(headers),
        ],
    )

    def add_row_numbers(df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        return number_rows(
            df, [PATIENT_ID, RESOURCE], ["path", RECORD_NO], POS, subset_hot_keys
        )

    def merge_by_position(df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        cells_by_resource = F.expr(
            f"map_from_entries(collect_list(({RESOURCE}, cells))) AS parts"
        )
        select_exprs = (
            f"parts[{text_literal(c[RESOURCE])}][{text_literal(c['header_name'])}] AS {quoted(c['sql_name'])}"
            for c in columns.to_pylist()
        )
        return (
            add_row_numbers(df, subset_hot_keys)
            .groupBy(PATIENT_ID, POS)
            .agg(cells_by_resource)
            .selectExpr(PATIENT_ID, POS, *select_exprs)
        )

    malformed = records.where("raw IS NOT NULL").selectExpr(
        "path", RECORD_NO, "'ragged' AS reason", "raw"
    )
    patient_count, keyless_file_count, *_ = run_concurrently(
        spark,
        [
            lambda: publish_table(
                apply_per_patient(
                    keyed, patients, merge_by_position, hot_keys, num_buckets
                ),
                table,
                f"{output}/records",
                num_buckets,
            ),
            lambda: write_table(
                headers.where("key_name IS NULL").select("path"),
                f"{output}/keyless_files",
            ).count(),
            lambda: _write_slices(
                apply_per_patient(
                    keyed, patients, add_row_numbers, hot_keys, num_buckets
                ),
                num_buckets,
                output,
            ),
            lambda: write_table(spark.createDataFrame(columns), f"{output}/columns"),
            lambda: write_table(malformed, f"{output}/quarantine"),
        ],
    )
    report = {
        "table": table,
        "patients": patient_count,
        "usable_patient_list": patient_count > 0,
        "keyless_files": keyless_file_count,
    }
    write_report(spark, f"{output}/report.json", report)
    return _unpivot_cells(spark.table(table), columns)


def _build_merged_schema(headers: DataFrame) -> pa.Table:
    """Build the merged table's schema, with one row per column of each resource that has a patient key."""
    names = F.explode(F.array_remove("names", KEY_NAME))
    source_columns = sorted(
        headers.where("key_name IS NOT NULL")
        .select(RESOURCE, names)
        .distinct()
        .collect()
    )
    prefixed_names = [f"{resource}_{name}" for resource, name in source_columns]
    columns = {
        RESOURCE: [resource for resource, _ in source_columns],
        "header_name": [name for _, name in source_columns],
        "column_name": prefixed_names,
        "sql_name": make_unique_names(
            map(plain_name, prefixed_names), taken=[PATIENT_ID, BUCKET]
        ),
    }
    return pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))


def _write_slices(slices: DataFrame, buckets: int, output: str) -> None:
    bucketed = slices.select("*", bucket_of(PATIENT_ID, buckets)).sortWithinPartitions(
        BUCKET, PATIENT_ID, RESOURCE, POS
    )
    stored = write_table(bucketed, f"{output}/slices", partition_by=BUCKET)
    BucketedFolder(
        slices.sparkSession, f"{output}/slices", buckets, slices.schema
    ).mark_complete()
    row_counts = F.expr(
        f"map_from_entries(sort_array(collect_list(({RESOURCE}, count)))) AS resource_rows"
    )
    write_table(
        stored.groupBy(PATIENT_ID, RESOURCE)
        .count()
        .groupBy(PATIENT_ID)
        .agg(row_counts),
        f"{output}/manifest",
    )


def _unpivot_cells(merged: DataFrame, columns: pa.Table) -> DataFrame:
    values_sql = f"CAST(array({', '.join(map(quoted, columns['sql_name'].to_pylist()))}) AS ARRAY<STRING>)"
    non_null_cells = merged.selectExpr(
        PATIENT_ID, POS, f"posexplode({values_sql}) AS (place, field_value)"
    ).dropna()
    labels = (
        string_array_literal(columns[name].to_pylist())[F.col("place")].alias(name)
        for name in (RESOURCE, "column_name")
    )
    return non_null_cells.select(PATIENT_ID, POS, *labels, "field_value")
