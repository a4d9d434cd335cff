"""Tests for the delivery and archive jobs: file outputs, recovery after interruption, and reruns."""

import json
import sqlite3
from collections import Counter
from contextlib import closing
from pathlib import Path

import pytest

from chartloom.errors import QueryError
from chartloom.operators.checked_queries import (
    CheckedQuery,
    count_distinct,
    numeric_aggregate,
)
from chartloom.plans import archive, deliveries
from chartloom.plans.archive.reading import build_archive_layout
from chartloom.plans.deliveries.building import DeliveredRecords
from tests.support import brute_force, made_up
from tests.support.compare import assert_same_rows, read_report, collect_rows
from tests.support.made_up import utc_datetime


def read_output_script(script_dir):
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(script_dir).glob("part-*"))
    )


def test_prefixing_preserves_records_and_is_idempotent(spark, odd, output):
    deliveries.prefix_resource_files(spark, odd, output)
    for file in brute_force.read_delivered_files(odd):
        assert (
            brute_force.parse_csv(
                Path(output, "deliveries", file.path).read_bytes().decode()
            )[1]
            == file.records
        )
    rerun_df = deliveries.prefix_resource_files(spark, output)
    assert not rerun_df.isEmpty() and rerun_df.where("old_name != new_name").isEmpty()


def test_catalog_load_creates_typed_views_and_quarantines_invalid_records(
    spark, odd, tmp_path, output
):
    deliveries.load_resource_catalog(spark, odd, output)
    csv_by_path = {
        "a/patients.csv": "Id,ZIP,INCOME,ward,WARD\n1,01930,8.0,w,W\n2,,many,,\n3,1\n",
        "b/patients.csv": "patients_patients_ZIP,patients_Id\nNone,4\n",
        "b/providers.csv": "Id,NAME\n9,Made-up Clinic\n",
    }
    data_dir = made_up.write_file_table(
        tmp_path / "in",
        "resource_files",
        [
            (path, utc_datetime("2026-01-01"), text)
            for path, text in csv_by_path.items()
        ],
    )
    summary_df = deliveries.load_resource_catalog(spark, data_dir, output)

    assert_same_rows(summary_df, [("patients", 2, 2, 1, 1), ("providers", 1, 1, 0, 0)])
    patients_df = spark.sql(
        "SELECT source_path, record_no, patient_id, zip, income, WARD, ward_2 FROM patients"
    )
    assert_same_rows(
        patients_df,
        [
            ("a/patients.csv", 1, "1", "01930", 8, "W", "w"),
            ("b/patients.csv", 1, "4", "None", *[None] * 3),
        ],
    )
    assert collect_rows(spark.sql("SELECT Id, NAME FROM providers")) == [
        ("9", "Made-up Clinic")
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "record_no", "reason", "misfit", "raw"
    )
    assert_same_rows(
        quarantine_df,
        [(2, "mistyped", "INCOME", "2,,many,,"), (3, "ragged", None, "3,1")],
    )


def test_rejected_observations_preserve_raw_text(spark, odd, output):
    status_counts = Counter(
        row.status
        for row in deliveries.ingest_observation_files(spark, odd, output).collect()
    )
    assert (
        spark.read.parquet(f"{output}/observations").count()
        == status_counts["accepted"]
    )
    records_by_path = {
        file.path: file.records
        for file in brute_force.read_delivered_files(odd, "observations")
    }
    quarantined_rows = spark.read.parquet(f"{output}/quarantine").collect()
    assert (
        len(quarantined_rows) == status_counts.total() - status_counts["accepted"] > 0
    )
    for row in quarantined_rows:
        assert (
            brute_force.parse_csv(row.raw)[0]
            == records_by_path[row.path][row.record_no - 1]
        )


def test_build_resumes_after_interruption_and_ingests_late_files(
    spark, odd, tmp_path, output, monkeypatch
):
    initial_input = [
        file
        for file in made_up.make_edge_case_deliveries()
        if not file[0].endswith(("1/medications.csv", "2/patients.csv"))
    ]
    initial_input = made_up.write_file_table(
        tmp_path / "early", "resource_files", initial_input
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveredRecords, "_write_scripts", raise_interrupted)
        deliveries.build_records_from_deliveries(spark, initial_input, output)
    with monkeypatch.context() as patch:
        patch.setattr(DeliveredRecords, "_merge", raise_interrupted)
        for _ in range(2):
            resumed_rows = collect_rows(
                deliveries.build_records_from_deliveries(spark, initial_input, output)
            )
            assert_same_rows(
                resumed_rows, brute_force.build_records_from_deliveries(initial_input)
            )

    files = list(brute_force.read_delivered_files(initial_input))
    expected_problems = [
        (file.batch, file.path, "keyless_file") for file in files if not file.key
    ]
    expected_problems += [
        (batch, None, "no_patient_list")
        for batch in {f.batch for f in files} - {row[0] for row in resumed_rows}
    ]
    store = DeliveredRecords(spark, output)
    assert_same_rows(store.problems.read(), expected_problems)
    assert store.quarantine.read().count() == sum(
        len(record) != len(file.header) for file in files for record in file.records
    )
    assert_same_rows(
        deliveries.build_records_from_deliveries(spark, odd, output),
        brute_force.build_records_from_deliveries(odd),
    )


def test_batch_scripts_rebuild_records_in_sqlite(spark, sample, output):
    summary_rows = deliveries.build_records_from_deliveries(
        spark, sample, output
    ).collect()
    observation_files = {
        file.batch: file
        for file in brute_force.read_delivered_files(sample, "observations")
    }
    for batch in {row.batch for row in summary_rows} & set(observation_files):
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.executescript(
                read_output_script(f"{output}/scripts/load_no=0/batch={batch}")
            )
            for row in (row for row in summary_rows if row.batch == batch):
                file, table = observation_files[
                    batch
                ], "patient_" + row.patient_id.replace("-", "_")
                assert connection.execute(
                    f"SELECT count(*) FROM {table}"
                ).fetchone() == (row.total_records,)
                if expected_dates := [
                    (file.get(record, "DATE"),)
                    for patient_id, _, record in file.keyed()
                    if patient_id == row.patient_id
                ]:
                    assert (
                        connection.execute(
                            f"SELECT observations_DATE FROM {table}"
                        ).fetchmany(len(expected_dates))
                        == expected_dates
                    )


def test_patient_upsert_is_order_independent_and_idempotent(
    spark, odd, tmp_path, output
):
    latest_updates_dir = made_up.write_tables(
        tmp_path / "newest", **made_up.make_edge_case_tables()
    )
    made_up.write_file_table(
        Path(latest_updates_dir),
        "resource_files",
        [
            f
            for f in made_up.make_edge_case_deliveries()
            if f[1] >= utc_datetime("2026-01-04")
        ],
    )
    deliveries.upsert_patient_updates(spark, latest_updates_dir, output)
    for _ in range(2):
        assert_same_rows(
            deliveries.upsert_patient_updates(spark, odd, output),
            brute_force.upsert_patient_updates(odd),
        )
    assert spark.read.parquet(str(max(Path(output, "patients").iterdir()))).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "odd_and_hot"])
def test_sql_script_starts_with_header_and_groups_statements_by_patient(
    spark, request, folder, output
):
    data_dir = request.getfixturevalue(folder)
    archive.export_sql_script(spark, data_dir, output)
    script = read_output_script(f"{output}/script")
    sql_by_patient = {}
    for patient_id, _, statement in brute_force.export_sql_script(data_dir):
        sql_by_patient[patient_id] = (
            sql_by_patient.get(patient_id, "") + statement + "\n"
        )
    assert script.startswith("-- Merged clinical records") and all(
        block in script for block in sql_by_patient.values()
    )
    assert read_report(output) == {"patient_tables": len(sql_by_patient)}


def test_sql_script_loads_archived_records_into_sqlite(spark, tmp_path, output):
    text = (
        'Id,patients_patients_chart.ref,n,x\nmrn-1,"it\'s ""made""\nup",1,1.5\n,,,2\n'
    )
    files = [
        (
            "patients/patient_mrn-1/merged_patient_data.csv",
            utc_datetime("2026-01-01"),
            text,
        )
    ]
    archive.export_sql_script(
        spark, made_up.write_file_table(tmp_path / "in", "patient_files", files), output
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(read_output_script(f"{output}/script") * 2)
        loaded_rows = connection.execute(
            "SELECT Id, patients_chart_ref, n, x FROM patient_mrn_1"
        ).fetchall()
    assert loaded_rows == [
        ("mrn-1", 'it\'s "made" up', 1, 1.5),
        (None, None, None, 2.0),
    ]


def test_archive_table_includes_all_source_columns(spark, odd, output):
    archive.read_merged_files(spark, odd, output)
    files_by_patient = {
        file.patient_id: file for file in brute_force.read_archived_files(odd)
    }
    manifest_df = spark.read.parquet(f"{output}/manifest")
    assert dict(manifest_df.collect()) == {
        patient_id: file.names for patient_id, file in files_by_patient.items()
    }
    fields = {
        field.csv_name: field for field in build_archive_layout(manifest_df).fields
    }
    for row in spark.read.parquet(f"{output}/merged").toArrow().to_pylist():
        file = files_by_patient[row["patient_id"]]
        for name, text in zip(file.names, file.records[row["pos"]]):
            assert row[fields[name].name] == brute_force.typed(
                text, fields[name].data_type
            )


def test_unmerged_tables_store_all_fields_under_unprefixed_names(spark, odd, output):
    archive.unmerge_patient_files(spark, odd, output)
    files_by_patient = {
        file.patient_id: file for file in brute_force.read_archived_files(odd)
    }
    for row in spark.read.parquet(f"{output}/conditions").collect():
        file = files_by_patient[row.patient_id]
        source_fields = zip(file.names, file.records[row.pos])
        expected = [
            (name.removeprefix("conditions_"), text)
            for name, text in source_fields
            if text and name.startswith("conditions_")
        ]
        stored_fields = list(row.asDict().items())[2:]
        assert_same_rows(
            [
                (name.removesuffix("_2").replace("_{", "${"), text)
                for name, text in stored_fields
                if text
            ],
            expected,
        )


def test_600_undeclared_columns_load_as_top_level_columns(spark, tmp_path):
    names = [f"X{n}" for n in range(600)]
    values = ",".join(map(str, range(600)))
    csv_by_path = {
        "patients/patient_a/merged_patient_data.csv": ",".join(
            f"observations_{n}" for n in names
        )
        + f"\n{values}",
        "deliveries/a/observations.csv": f"PATIENT,{','.join(names)}\na,{values}",
    }
    data_dir = made_up.write_files(tmp_path / "in", csv_by_path)
    archive.read_merged_files(spark, data_dir, f"{tmp_path}/read")
    assert {f"observations_{name}" for name in names} < set(
        spark.read.parquet(f"{tmp_path}/read/merged").columns
    )
    assert (
        archive.unmerge_patient_files(spark, data_dir, f"{tmp_path}/apart")
        .first()
        .filled_fields
        == 600
    )
    assert set(names) < set(
        spark.read.parquet(f"{tmp_path}/apart/observations").columns
    )
    last_sorted_column_sql = "SELECT observations_X99 FROM IDENTIFIER(:table)"
    assert collect_rows(
        archive.adhoc_archive_sql(spark, data_dir, last_sorted_column_sql)
    ) == [("99",)]
    deliveries.load_resource_catalog(spark, data_dir)
    assert collect_rows(spark.table("observations").select(*names)) == [
        tuple(values.split(","))
    ]


def test_archive_sql_runtime_failure_raises_query_error(spark, odd):
    with pytest.raises(QueryError, match="CAST_INVALID_INPUT"):
        archive.adhoc_archive_sql(
            spark,
            odd,
            "SELECT int(medications_DESCRIPTION) AS n FROM IDENTIFIER(:table)",
        )


def test_reload_replaces_catalog_and_case_variant_names_get_separate_views(
    spark, tmp_path, output
):
    csv_by_path = {
        "deliveries/a/patients.csv": "Id\n1\n",
        "deliveries/a/Patients.csv": "NOTE\nmade up\n",
    }
    deliveries.load_resource_catalog(
        spark, made_up.write_files(tmp_path / "both", csv_by_path), output
    )
    union_df = spark.sql(
        "SELECT patient_id FROM patients UNION ALL SELECT NOTE FROM Patients_2"
    )
    assert collect_rows(union_df) == [("1",), ("made up",)]
    del csv_by_path["deliveries/a/Patients.csv"]
    summary_df = deliveries.load_resource_catalog(
        spark, made_up.write_files(tmp_path / "one", csv_by_path), output
    )
    assert collect_rows(summary_df) == [
        ("patients", 1, 1, 0, 0)
    ] and not spark.catalog.tableExists("Patients_2")
    catalog = json.loads(Path(output, "catalog.json").read_text())
    assert catalog == {
        "views": {"patients": "resource=patients"},
        "withdrawn": ["resource=Patients"],
    }


def test_prefixing_handles_special_batch_names_and_removes_stale_files(
    spark, tmp_path, output
):
    files = [
        (f"{batch}/patients.csv", utc_datetime("2026-01-01"), "Id\n1\n")
        for batch in ("a", ".", "..", "%.")
    ]
    for run_index, delivered_files in enumerate([files, files[:1]]):
        data_dir = made_up.write_file_table(
            tmp_path / str(run_index), "resource_files", delivered_files
        )
        assert_same_rows(
            deliveries.prefix_resource_files(spark, data_dir, output),
            brute_force.prefix_resource_files(data_dir),
        )
        assert deliveries.detect_patient_keys(spark, output).count() == len(
            delivered_files
        )


def test_audit_isolates_bad_values_and_query_failures(spark, tmp_path, output):
    csv_by_patient = {
        "fine": "x\n2\n4\n",
        "word": "x\n2\nmany\n",
        "huge": "x\n900\n",
        "bare": "x\n",
        "other": "y\n1\n",
    }
    files = {
        f"patients/patient_{patient}/merged_patient_data.csv": text
        for patient, text in csv_by_patient.items()
    }
    data_dir = made_up.write_files(tmp_path / "in", files)
    queries = [
        CheckedQuery(
            "mean",
            numeric_aggregate("avg", "x").failing_if(
                lambda sql: f"{sql} > 300", "implausible", "too high"
            ),
        ),
        CheckedQuery("kinds", count_distinct("x")),
        CheckedQuery("broken", numeric_aggregate("no_such_function", "x")),
    ]
    outcomes = {
        row[:2]: row[2:]
        for row in collect_rows(
            archive.audit_custom_queries(spark, data_dir, output, queries)
        )
    }
    assert [outcomes[patient, "mean"] for patient in csv_by_patient] == [
        ("ok", 1, 3.0, None),
        ("bad_value", None, None, "x is not a number: many"),
        ("implausible", None, None, "too high"),
        ("ok", 1, None, None),
        ("missing_column", None, None, "missing: x"),
    ]
    assert [outcomes[patient, "kinds"][2] for patient in csv_by_patient] == [
        2.0,
        2.0,
        1.0,
        0.0,
        None,
    ]
    assert (
        outcomes["fine", "broken"][0] == "query_failed"
        and "no_such_function" in outcomes["fine", "broken"][3]
    )
    expected_errors = [
        (*key, outcome[3]) for key, outcome in outcomes.items() if outcome[0] != "ok"
    ]
    assert_same_rows(spark.read.parquet(f"{output}/errors"), expected_errors)
