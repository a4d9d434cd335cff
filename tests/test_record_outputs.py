"""Test the outputs of resource table jobs, including reruns and invalid input."""

import json
import sqlite3
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.errors import InputError, QueryError
from chartloom.plans import archive, quality, records
from chartloom.plans.records.appending import RecordStore
from chartloom.schema import RESOURCES
from chartloom.session import session_settings
from chartloom.sources import catalog
from chartloom.sources.catalog import run_sql
from chartloom.sources.tables import ALLOW_MISSING_SETTING
from chartloom.sources.versioned import KeyedTable
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_scanned_folders,
    read_parquet_records,
    collect_rows,
)


def test_merge_writes_expected_columns_and_manifest(spark, odd, output):
    records.merge_patient_records(spark, odd, output)
    assert_matches_sql(
        records.merge_patient_records(spark, odd, output), "merge_patient_records", odd
    )
    columns = [
        f"{r.name}_{name}"
        for r in RESOURCES.values()
        for name in ("line_no", *(f.name for f in r.data_fields))
    ]
    assert spark.read.parquet(f"{output}/merged").columns == [
        "patient_id",
        "pos",
        *columns,
    ]
    row_counts = {
        key: {name: len(rows) for name, rows in tables.items()}
        for key, tables in brute_force.slices(odd).items()
    }
    assert dict(spark.read.parquet(f"{output}/manifest").collect()) == row_counts


def test_chart_lookup_handles_arbitrary_patient_ids(spark, odd):
    expected_count = max(map(len, brute_force.slices(odd)["0-catch-all"].values()))
    assert (
        records.patient_chart_lookup(spark, odd, "0-catch-all").count()
        == expected_count
    )
    assert (
        "patients_zip"
        in records.patient_chart_lookup(
            spark, odd, "0-catch-all", all_columns=True
        ).columns
    )
    assert records.patient_chart_lookup(spark, odd, "x' OR '1' = '1").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        "SELEC 1",
        "SELECT nothing FROM range(1)",
        "SELECT * FROM nowhere",
        "SELECT :unbound",
    ],
)
def test_invalid_sql_raises_query_error(spark, query):
    with pytest.raises(QueryError, match="The query failed") as exc_info:
        run_sql(spark, query)
    assert query in str(exc_info.value)


def test_sql_runtime_failure_raises_query_error(spark, odd):
    with pytest.raises(QueryError, match="DIVIDE_BY_ZERO"):
        records.adhoc_patient_sql(
            spark, odd, query="SELECT 1 / pos AS x FROM IDENTIFIER(:table)"
        )


def test_append_recovers_idempotently_from_failure_before_manifest_write(
    spark, odd, output, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_manifest_upsert(table, rows, version):
        if table.folder.endswith("manifest") and version == 2025:
            raise InterruptedError
        original_upsert(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_manifest_upsert)
        records.append_to_merged_records(spark, odd, output)
    for _ in range(2):
        assert_matches_sql(
            records.append_to_merged_records(spark, odd, output),
            "append_to_merged_records",
            odd,
        )

    store = RecordStore(spark, output)
    row_counts = {
        key: {name: len(rows) for name, rows in tables.items()}
        for key, tables in brute_force.slices(odd).items()
    }
    assert dict(store.manifest.read().collect()) == row_counts
    assert store.records.read().count() == sum(
        max(counts.values()) for counts in row_counts.values()
    )


def test_deduplication_removes_exactly_the_reported_rows(spark, odd, output):
    removed = {
        (resource, line_no)
        for resource, line_no, _ in collect_rows(
            quality.remove_repeated_rows(spark, odd, output)
        )
    }
    for name in RESOURCES:
        expected = [
            row["line_no"]
            for row in read_parquet_records(odd, f"ehr_{name}")
            if (name, row["line_no"]) not in removed
        ]
        assert [
            row["line_no"] for row in read_parquet_records(output, f"ehr_{name}")
        ] == expected
    assert quality.remove_repeated_rows(spark, output).isEmpty()


def test_excluded_rows_are_quarantined_with_status(spark, odd, output):
    report_df = (
        quality.cohort_exclusion_report(spark, odd, output)
        .where("status != 'kept'")
        .drop("distinct_keys")
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df.groupBy("resource", "status").count(), report_df)
    descriptions = {
        row["line_no"]: row["description"]
        for row in read_parquet_records(odd, "ehr_conditions")
    }
    for row in quarantine_df.where("resource = 'conditions'").collect():
        assert json.loads(row.row).get("description") == descriptions[row.line_no]


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    records.publish_and_query_utilization(
        spark, odd, output_dir, table="served_records"
    )
    return output_dir


def test_patient_table_query_scans_only_matching_buckets(
    spark, odd, published, monkeypatch
):
    monkeypatch.setattr(catalog, "materialize", lambda df: df)
    expected_counts = {
        key: max(map(len, tables.values()))
        for key, tables in brute_force.slices(odd).items()
    }
    patient_df = records.query_patient_table(
        spark, odd, published, "SELECT * FROM PATIENT_0_catch_all"
    )
    assert (
        patient_df.count() == expected_counts["0-catch-all"]
        and len(get_scanned_folders(patient_df)) == 1
    )
    union_query = "SELECT count(*) FROM `patient_../6%2F` UNION ALL SELECT count(*) FROM patient_0_catch_all"
    counts = collect_rows(
        records.query_patient_table(spark, odd, published, union_query)
    )
    assert counts == [(expected_counts["../6%2F"],), (expected_counts["0-catch-all"],)]
    assert not spark.catalog.tableExists("patient_0_catch_all")


def test_unknown_or_ambiguous_patient_table_raises_query_error(spark, tmp_path, output):
    input_dir = made_up.write_tables(
        tmp_path / "in", patients=[{"id": "b 2"}, {"id": "B-2"}, {"id": "c"}]
    )
    error_cases = {
        "* FROM patient_x": "no patient",
        "* FROM patient_b_2": "several",
        "1 / pos FROM patient_c": "DIVIDE",
    }
    for query, message in (
        error_cases | {"* FROM elsewhere": "cannot be found"}
    ).items():
        with pytest.raises(QueryError, match=message):
            records.query_patient_table(spark, input_dir, output, f"SELECT {query}")


def test_missing_table_raises_unless_allowed(spark, tmp_path):
    pq.write_table(
        pa.table({"line_no": [1], "id": ["a"]}), tmp_path / "ehr_patients.parquet"
    )
    with pytest.raises(InputError, match=ALLOW_MISSING_SETTING):
        records.clinical_record_counts(spark, str(tmp_path))
    with session_settings(spark, {ALLOW_MISSING_SETTING: "true"}):
        assert collect_rows(records.clinical_record_counts(spark, str(tmp_path))) == [
            ("a", 1, 0, 0)
        ]
