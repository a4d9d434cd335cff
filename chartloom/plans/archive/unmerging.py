"""Rebuild the resource tables from the merged files when the original tables are no longer available."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.names import quoted
from chartloom.functions.values import clean_code
from chartloom.operators.columns import project, union_all
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.operators.text_tables import TableLayout
from chartloom.plans.archive.reading import (
    DECLARED_COLUMNS,
    build_archive_layout,
    build_file_manifest,
    read_merged_records,
)
from chartloom.schema import PATIENT_ID, POS, RESOURCE, RESOURCES
from chartloom.session import run_concurrently
from chartloom.sources.file_logs import get_merged_files, read_patient_archive
from chartloom.sources.storage import materialize, prepare_output_folder, write_table


@dataclass(frozen=True)
class _ResourceColumns:
    """The columns of a merged table that belong to one resource."""

    resource: str
    layout: TableLayout

    @property
    def bare_names(self) -> dict[str, str]:
        prefix = f"{self.resource}_"
        return {
            f.name: f.name.removeprefix(prefix)
            for f in self.layout.fields
            if f.name.startswith(prefix)
        }


def unmerge_patient_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover one table per resource from the merged files.

    Rows after a resource's last non-empty record are padding and are dropped. Each table has
    ``patient_id``, ``pos`` and the resource's columns as raw strings, with the name prefix removed. Returns the
    recovered rows with their non-empty field count, code and description.
    """
    output_path = prepare_output_folder(spark, data_dir, output_dir)
    files = get_merged_files(read_patient_archive(spark, data_dir))
    layout = build_archive_layout(
        build_file_manifest(files),
        [replace(f, data_type="string") for f in DECLARED_COLUMNS],
    )
    column_groups = [_ResourceColumns(resource, layout) for resource in RESOURCES]

    # Materialize in a columnar format so the files are parsed once and each resource reads only its own columns.
    has_data_sql = ", ".join(
        f"{_non_empty_count_sql([*group.bare_names])} > 0 AS {group.resource}"
        for group in column_groups
    )
    merged = materialize(
        read_merged_records(files, layout).withColumn(
            "_in_use", F.expr(f"struct({has_data_sql})")
        )
    )
    max_pos_exprs = (
        F.expr(f"max({POS}) FILTER (WHERE _in_use.{resource}) AS {resource}")
        for resource in RESOURCES
    )
    end_positions = materialize(merged.groupBy(PATIENT_ID).agg(*max_pos_exprs))
    hot_keys = find_hot_keys(merged, [PATIENT_ID])

    def recover_resource(column_group: _ResourceColumns) -> DataFrame:
        aliased_columns = (
            f"{quoted(old)} AS {quoted(new)}"
            for old, new in column_group.bare_names.items()
        )
        padded_records = merged.selectExpr(PATIENT_ID, POS, *aliased_columns)
        resource_ends = end_positions.selectExpr(
            PATIENT_ID, f"{column_group.resource} AS _end"
        )
        records = lookup_join(
            padded_records, resource_ends, [PATIENT_ID], spread_by=[POS], hot=hot_keys
        ).where(f"{POS} <= _end")
        return _build_resource_overview(
            write_table(records.drop("_end"), f"{output_path}/{column_group.resource}"),
            column_group,
        )

    return union_all(
        run_concurrently(
            spark, [partial(recover_resource, group) for group in column_groups]
        )
    )


def _non_empty_count_sql(columns: list[str]) -> str:
    """Build SQL that counts non-empty string columns. Unlike a sum, the expression tree stays flat as columns are added."""
    return f"length(concat_ws('', {', '.join(f'left({quoted(column)}, 1)' for column in columns)}))"


def _build_resource_overview(
    table: DataFrame, column_group: _ResourceColumns
) -> DataFrame:
    non_empty_count = F.expr(_non_empty_count_sql([*column_group.bare_names.values()]))
    annotated = table.withColumns(
        {"_resource": F.lit(column_group.resource), "_filled": non_empty_count}
    )
    column_mapping = {
        PATIENT_ID: PATIENT_ID,
        "_resource": RESOURCE,
        POS: POS,
        "_filled": "filled_fields",
    }
    overview = project(
        annotated, {**column_mapping, "CODE": "code", "DESCRIPTION": "description"}
    )
    return overview.withColumn("code", clean_code("code"))
