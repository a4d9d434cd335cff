"""Incrementally load new rows into stored merged records, preserving the positions of existing rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.functions.times import as_timestamp_sql, midnight
from chartloom.operators.merge import cohort, merge_records, build_resource_manifest
from chartloom.operators.skew import repartition_for_join, bloom_filter_rows
from chartloom.plans.records.merging import LINE_NUMBER_COLUMNS, prefix_resource_columns
from chartloom.schema import PATIENT_ID, POS, RESOURCES
from chartloom.session import get_task_count
from chartloom.sources.storage import materialize, prepare_output_folder
from chartloom.sources.tables import read_export
from chartloom.sources.versioned import KeyedTable

MANIFEST_SCHEMA = f"{PATIENT_ID} string, resource_rows map<string, bigint>"

# A merged row includes every resource's columns, so it uses about as much memory as this many source rows.
_MERGED_ROW_WEIGHT = 5


class RecordStore:
    """Incrementally loaded merged records, with a manifest of row counts per patient and resource.

    A resource's new rows are positioned after its existing rows: they fill null padding first, then add merged rows.
    ``first_load`` and ``last_load`` hold the numbers of the loads that inserted and last updated each merged row.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.records = KeyedTable(spark, f"{base_dir}/merged", [PATIENT_ID, POS])
        self.manifest = KeyedTable(
            spark, f"{base_dir}/manifest", [PATIENT_ID], MANIFEST_SCHEMA
        )

    def load(
        self, resources: Mapping[str, DataFrame], cohort_df: DataFrame, load_no: int
    ) -> None:
        """Load rows for the patients in ``cohort_df`` as version ``load_no``, upserting only changed merged rows.

        Loads are idempotent: the manifest is written last, and both tables are derived from their state before this
        load. A retry, even after a failure between the two writes, completes the load without creating duplicates.
        """
        if self.manifest.has_version(load_no):
            return
        if self.records.latest_version(before=load_no) != self.manifest.latest_version(
            before=load_no
        ):
            raise InputError(
                f"Load {self.records.latest_version(before=load_no)} was stopped; repeat it first."
            )
        if not self.records.has_version(load_no):
            self.records.upsert(
                self._changed_records(resources, cohort_df, load_no), load_no
            )

        existing_counts = self.manifest.read().withColumnRenamed(
            "resource_rows", "stored"
        )
        total_counts_sql = "map_zip_with(stored, resource_rows, (resource, old, new) -> coalesce(old + new, old, new))"
        joined = build_resource_manifest(resources, cohort_df).join(
            existing_counts, PATIENT_ID, "left"
        )
        self.manifest.upsert(
            joined.selectExpr(
                PATIENT_ID,
                f"coalesce({total_counts_sql}, resource_rows) AS resource_rows",
            ),
            load_no,
        )

    def _changed_records(
        self, resources: Mapping[str, DataFrame], cohort_df: DataFrame, load_no: int
    ) -> DataFrame:
        load_cols = {"first_load": F.lit(load_no), "last_load": F.lit(load_no)}
        if self.records.latest_version() is None:
            return merge_records(resources, cohort_df).withColumns(load_cols)
        join_keys = [PATIENT_ID, POS]
        manifest = self.manifest.read()
        row_counts = manifest.selectExpr(
            PATIENT_ID, "array_max(map_values(resource_rows)) AS _height"
        )
        merged = materialize(
            merge_records(
                resources,
                cohort_df.join(row_counts, PATIENT_ID, "left"),
                after=manifest,
            )
        )
        # Most existing rows are unchanged, so prune them with a Bloom filter before the shuffle.
        existing = bloom_filter_rows(
            self.records.read(), merged.where(f"{POS} < _height"), join_keys
        )
        num_partitions = get_task_count(
            merged.sparkSession, _MERGED_ROW_WEIGHT * merged.count()
        )
        incoming, existing = (
            repartition_for_join(df, join_keys, num_partitions)
            for df in (merged.drop("_height").withColumns(load_cols), existing)
        )
        # Force a sort-merge join: sparse rows are far larger in memory than on disk, so auto-broadcast is unsafe.
        joined = incoming.alias("new").join(
            existing.hint("merge").alias("old"), join_keys, "left"
        )
        coalesce_exprs = (
            f"coalesce(old.{c}, new.{c}) AS {c}"
            for c in incoming.columns
            if c not in (PATIENT_ID, POS, "last_load")
        )
        return joined.selectExpr(PATIENT_ID, POS, *coalesce_exprs, "new.last_load")


def append_to_merged_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2025,
) -> DataFrame:
    """Load the merged records from before ``cutoff_year``, then append the remaining rows as an incremental load.

    The initial load includes the patient list, undeclared resources and undated rows. Returns the merged rows
    changed by the incremental load, marked ``updated`` if they already existed and ``inserted`` otherwise.
    """
    store = RecordStore(spark, prepare_output_folder(spark, data_dir, output_dir))
    tables = read_export(spark, data_dir)
    is_new = dict.fromkeys(tables, F.lit(False)) | {
        name: F.coalesce(
            F.expr(as_timestamp_sql(r, r.event_time))
            >= midnight(date(cutoff_year, 1, 1)),
            F.lit(False),
        )
        for name, r in RESOURCES.items()
        if name != "patients"
    }
    history = prefix_resource_columns(
        {name: df.where(~is_new[name]) for name, df in tables.items()}
    )
    increment = prefix_resource_columns(
        {name: df.where(is_new[name]) for name, df in tables.items()}
    )

    cohort_df = cohort(history["patients"])
    store.load(history, cohort_df, load_no=cutoff_year - 1)
    store.load(increment, cohort_df, load_no=cutoff_year)
    changed_rows = store.records.read().where(F.col("last_load") == cutoff_year)
    action_sql = "IF(first_load < last_load, 'updated', 'inserted') AS action"
    return changed_rows.selectExpr(PATIENT_ID, POS, action_sql, *LINE_NUMBER_COLUMNS)
