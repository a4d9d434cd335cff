"""Load delivered files into typed tables and quarantine invalid records."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import RESOURCE_FILE_PATH, make_unique_names, quoted
from chartloom.functions.values import TYPE_PATTERNS, clean_code, parse_sql
from chartloom.operators.columns import compute_once, union_all
from chartloom.operators.text_tables import (
    COLUMN_INDEXES,
    RECORD_NO,
    TableLayout,
    explode_records,
    with_column_indexes,
    read_records,
    select_columns,
)
from chartloom.schema import PATIENT_ID, RESOURCE, RESOURCES, Field
from chartloom.session import run_concurrently
from chartloom.sources.file_logs import (
    KEY_FIELD,
    KEY_NAME,
    read_delivery_log,
    resource_files,
)
from chartloom.sources.reports import write_report
from chartloom.sources.storage import (
    list_child_names,
    exists,
    materialize,
    prepare_output_folder,
    read_json,
    write_table,
)


def load_resource_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all deliveries into one typed table per resource, each registered as a SQL view named after the resource.

    Columns are aligned by name, the patient key becomes ``patient_id``, and each row keeps its ``source_path``
    and ``record_no``. Records with the wrong number of fields, or with a value that cannot be parsed as its declared
    type, go to ``quarantine`` instead. Returns counts of files and of loaded, ragged and mistyped records.

    ``catalog.json`` maps each view to its table's folder; names that differ only in case get a numeric suffix. A rerun
    replaces the catalog: views of resources no longer delivered are dropped, and their folders are listed as withdrawn.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    files = resource_files(read_delivery_log(spark, data_dir), prefixed_keys=True)
    files = files.select(
        F.expr("path AS source_path"),
        "names",
        _typed_columns().alias("typed"),
        "file_text",
        RESOURCE,
    )
    files = materialize(files, partition_by=RESOURCE)

    def write_quarantine() -> DataFrame:
        records = _with_rejection_reason(
            explode_records(files, [RESOURCE, "source_path", "typed"])
        )
        rejected = records.where("reason IS NOT NULL").select(
            RESOURCE, "source_path", RECORD_NO, "reason", "misfit", "raw"
        )
        return write_table(rejected, f"{output}/quarantine").selectExpr(
            RESOURCE, "reason AS counted_as"
        )

    layouts = _build_resource_layouts(files)
    # Resource names come from delivered paths, so escape them before using them in folder names.
    folders = {resource: f"resource={quote(resource, safe='')}" for resource in layouts}
    paths = {
        resource: f"{output}/tables/{folder}" for resource, folder in folders.items()
    }
    load_tasks = [
        partial(_load_table, files, resource, layout, paths[resource])
        for resource, layout in layouts.items()
    ]
    rejected, *tables = run_concurrently(spark, [write_quarantine, *load_tasks])
    _replace_catalog_views(
        spark,
        output,
        dict(zip(make_unique_names(layouts), zip(folders.values(), tables))),
    )

    stored = spark.read.schema("source_path string").parquet(*paths.values())
    loaded = stored.select(
        F.regexp_extract("source_path", RESOURCE_FILE_PATH, 2), F.lit("loaded")
    )
    files_with_header = files.where("size(names) > 0").selectExpr(
        RESOURCE, "'files' AS counted_as"
    )
    count_exprs = (
        F.expr(f"count_if(counted_as = '{name}') AS {name}")
        for name in ("files", "loaded", "ragged", "mistyped")
    )
    return (
        files_with_header.union(rejected)
        .union(loaded)
        .groupBy(RESOURCE)
        .agg(*count_exprs)
    )


def ingest_observation_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivered observation, keeping lab codes and mixed-type values as strings.

    Valid records go to the ``observations`` table. Records with the wrong field count, no patient ID or an
    unparseable timestamp go to ``quarantine`` with their raw text. Returns every record with its ``status``.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    files = resource_files(
        read_delivery_log(spark, data_dir), "observations", prefixed_keys=True
    )
    fields = (KEY_FIELD, *RESOURCES["observations"].data_fields)
    records = read_records(
        files, TableLayout((*fields, Field("written_time", "string", "DATE"))), ["path"]
    )
    status_sql = f"""CASE WHEN ragged THEN 'ragged' WHEN {PATIENT_ID} IS NULL THEN 'no_patient'
        WHEN obs_time IS NULL AND written_time IS NOT NULL THEN 'bad_time' ELSE 'accepted' END"""
    value_exprs = (
        f"IF(ragged, NULL, {field.name}) AS {field.name}" for field in fields
    )
    validated = records.withColumns(
        {"status": F.expr(status_sql), "code": clean_code("code")}
    )
    validated = materialize(
        validated.selectExpr(
            "path",
            RECORD_NO,
            *value_exprs,
            "status",
            "IF(status = 'accepted', NULL, raw) AS raw",
        )
    )
    tables = run_concurrently(
        spark,
        [
            lambda: write_table(
                validated.where("status = 'accepted'").drop("raw"),
                f"{output}/observations",
            ),
            lambda: write_table(
                validated.where("status != 'accepted'"), f"{output}/quarantine"
            ),
        ],
    )
    return union_all(tables).select(
        "path",
        RECORD_NO,
        PATIENT_ID,
        "obs_time",
        "code",
        "obs_value",
        "units",
        "status",
    )


def _typed_columns() -> Column:
    """Return the name, index and declared type of each non-string column in a file."""
    type_entries = ", ".join(
        f"'{resource.name}/{field.csv_name}', '{field.data_type}'"
        for resource in RESOURCES.values()
        for field in resource.fields
        if field.data_type != "string"
    )
    columns_sql = f"transform(names, (name, place) -> (name, place, map({type_entries})[{RESOURCE} || '/' || name] AS type))"
    return F.expr(f"filter({columns_sql}, c -> c.type IS NOT NULL)")


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add ``misfit`` (the first column that fails type validation) and the rejection ``reason`` (null if valid)."""
    field_sql = "fields[c.place]"
    parse_failure_cases = " ".join(
        f"WHEN '{data_type}' THEN {parse_sql(field_sql, data_type)} IS NULL"
        for data_type in TYPE_PATTERNS
    )
    invalid_column_sql = f"IF(ragged, NULL, get(filter(typed, c -> {field_sql} != '' AND CASE c.type {parse_failure_cases} END), 0).name)"
    reason_sql = (
        "CASE WHEN ragged THEN 'ragged' WHEN misfit IS NOT NULL THEN 'mistyped' END"
    )
    return compute_once(records, "misfit", F.expr(invalid_column_sql)).withColumn(
        "reason", F.expr(reason_sql)
    )


def _build_resource_layouts(files: DataFrame) -> dict[str, TableLayout]:
    """Build a layout per delivered resource: declared fields first, then any extra columns found in its files."""
    column_counts = (
        files.select(RESOURCE, F.explode("names").alias("name"))
        .groupBy(RESOURCE, "name")
        .count()
    )
    by_resource = column_counts.groupBy(RESOURCE).agg(
        F.expr("sort_array(collect_list((-count AS order, name))).name")
    )

    layouts = {}
    # Sort declared resources first so they keep their view names if there is a collision.
    for resource, names in sorted(
        by_resource.collect(), key=lambda row: (row[0] not in RESOURCES, row[0])
    ):
        declared_fields = (
            RESOURCES[resource].data_fields if resource in RESOURCES else ()
        )
        declared_fields = (
            (KEY_FIELD, *declared_fields)
            if declared_fields or KEY_NAME in names
            else ()
        )
        extra_columns = [
            name
            for name in names
            if name not in {field.csv_name for field in declared_fields}
        ]
        layouts[resource] = TableLayout.covering(
            declared_fields, extra_columns, reserved=["source_path"]
        )
    return layouts


def _load_table(
    files: DataFrame, resource: str, layout: TableLayout, path: str
) -> DataFrame:
    indexed_files = with_column_indexes(
        files.where(F.col(RESOURCE) == resource), layout
    )
    records = _with_rejection_reason(
        explode_records(indexed_files, ["source_path", "typed", COLUMN_INDEXES])
    )
    return write_table(
        select_columns(
            records.where("reason IS NULL"), layout, ["source_path", RECORD_NO]
        ),
        path,
    )


def _replace_catalog_views(
    spark: SparkSession, output: str, views: dict[str, tuple[str, DataFrame]]
) -> None:
    """Replace this output's registered views with ``views``, a mapping of view name to (folder, table)."""
    path = f"{output}/catalog.json"
    for view in read_json(spark, path)["views"] if exists(spark, path) else ():
        spark.catalog.dropTempView(view)
    for view, (_, table) in views.items():
        table.createOrReplaceTempView(quoted(view))
    folders = {view: folder for view, (folder, _) in views.items()}
    stale_folders = sorted(
        set(list_child_names(spark, f"{output}/tables")) - set(folders.values())
    )
    write_report(spark, path, {"views": folders, "withdrawn": stale_folders})
