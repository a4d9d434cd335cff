"""Test readers, writers and table storage. All files and patients are synthetic."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartloom.errors import StorageError
from chartloom.plans import archive, records
from chartloom.session import session_settings
from chartloom.sources import csv_files, partitioned, storage, versioned
from chartloom.sources.tables import ALLOW_MISSING_SETTING
from tests.support.compare import assert_same_rows, get_scanned_folders, collect_rows
from tests.support.made_up import EDGE_CASE_TEXTS, make_random_csv, write_files


def test_csv_directory_loads_as_typed_views(spark, tmp_path):
    file_contents = {
        "patients.csv": "\ufeffId,patients_patients_ZIP,BIRTHDATE,INCOME,ward.code\r\n"
        '007,01930,1990-02-03,8.0,"a\nb"\r\n',
        "observations.csv": "CODE,VALUE,patient\n8302-2,None,007\n8.0,,007\n",
        "fees.csv": "ID,FEE,NOTE,SERIAL\n1,2.5,1d,12345678901234567890\n,3,,1\n",
        "devices.csv": "",
        "notes.txt": "not a table",
    }
    tables = csv_files.load_resources(spark, write_files(tmp_path, file_contents))
    assert sorted(tables) == ["devices", "fees", "observations", "patients"]
    patients_df = spark.sql(
        "SELECT id, zip, birthdate, income, `ward.code`, city FROM patients"
    )
    assert collect_rows(patients_df) == [
        ("007", "01930", date(1990, 2, 3), 8, "a\nb", None)
    ]
    observations_df = (
        tables["observations"].orderBy("line_no").select("patient", "code", "obs_value")
    )
    assert collect_rows(observations_df) == [
        ("007", "8302-2", "None"),
        ("007", "8", None),
    ]
    assert [data_type for _, data_type in tables["fees"].dtypes[1:]] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    with session_settings(spark, {ALLOW_MISSING_SETTING: "true"}):
        assert collect_rows(records.clinical_record_counts(spark, str(tmp_path))) == [
            ("007", 2, 0, 0)
        ]


def test_line_numbers_preserve_order_across_splits_and_part_files(spark, tmp_path):
    part_files = {
        f"conditions.csv/part-{p}.csv": "PATIENT,CODE\n"
        + "".join(f"a,{p}-{n}\n" for n in range(900 * p))
        for p in (1, 2)
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.read_resource(
            spark, f"{write_files(tmp_path, part_files)}/conditions.csv", "conditions"
        )
        codes = [row.code for row in df.orderBy("line_no").collect()]
    assert codes == [f"{p}-{n}" for p in (1, 2) for n in range(900 * p)]


def test_multiline_csv_is_read_in_parallel_and_preserves_order(spark, tmp_path):
    rng = random.Random(1)
    notes = (
        [rng.choice(EDGE_CASE_TEXTS) for _ in range(300)]
        + ["a long\n\nnote\n" * 300]
        + ["plain"] * 300
    )
    text = make_random_csv(
        rng, [["PATIENT", "DESCRIPTION"], *(["a", note] for note in notes)]
    )
    path = f"{write_files(tmp_path, {'conditions.csv': text})}/conditions.csv"
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        df = csv_files.read_resource(spark, path, "conditions")
    assert [row.description or "" for row in df.orderBy("line_no").collect()] == notes


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path / "in", {"patients.csv": "Id,BIRTHDATE\na,1980-03-09\nb,3/9/1980\nc\n"}
    )
    with session_settings(spark, {csv_files.QUARANTINE_SETTING: f"{tmp_path}/aside"}):
        assert collect_rows(
            csv_files.read_resource(
                spark, f"{input_dir}/patients.csv", "patients"
            ).select("id")
        ) == [("a",)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside/patients-*")
    assert_same_rows(
        quarantine_df, [(2, "mistyped BIRTHDATE", "b,3/9/1980"), (3, "ragged", "c")]
    )
    assert "2 records" in caplog.text


def test_partitioned_table_compacts_and_prunes_partitions(spark, output, monkeypatch):
    monkeypatch.setattr(partitioned, "FAN_IN", 2)

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = partitioned.PartitionedTable(
        spark, output, "day bigint, n bigint", ["day"], F.col("day"), sum_by_day
    )
    history_df, batch_df = (
        spark.range(0, days, 200).selectExpr("id AS day", "1L AS n")
        for days in (2000, 1)
    )
    assert table.read().isEmpty()
    table.add(history_df, 0)
    for batch_id in (1, 1, 2, 3, 4, 0):
        table.add(batch_df, batch_id)
    assert_same_rows(
        table.read(), [(0, 5), *((day, 1) for day in range(200, 2000, 200))]
    )
    assert collect_rows(table.read(before=3, near=batch_df)) == [(0, 3)]
    assert sorted(
        folder.split("/")[-2][:3]
        for folder in get_scanned_folders(table.read(near=batch_df))
    ) == ["3-4", "4-1"]
    assert table.read(near=batch_df, within_days=200).count() == 2
    layers = sorted(Path(output, "layers").iterdir())
    assert [len(list(layer.glob("partition=*"))) for layer in layers] == [10] + [1] * 6


def test_keyed_table_upserts_deletes_compacts_and_ignores_replays(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table, expected = (
        versioned.KeyedTable(spark, output, ["key"], "key int, value int"),
        {},
    )
    assert collect_rows(table.read()) == []
    for version in range(6):
        updates_df = spark.createDataFrame(
            [(version, version), (0, version)], table.schema
        ).distinct()
        table.upsert(
            updates_df,
            version,
            delete=spark.createDataFrame([(version - 2 or -1,)], "key int"),
        )
        table.upsert(updates_df.selectExpr("key", "-1 AS value"), version)
        expected = {
            key: value for key, value in expected.items() if key != version - 2
        } | {version: version, 0: version}
        assert_same_rows(table.read(), expected.items())
    assert len(list(Path(output).glob("*-rows"))) == 2
    assert_same_rows(table.read(before=2), [(0, 1), (1, 1)])


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, output):
    table = versioned.AppendOnlyTable(spark, output)
    table.append(spark.range(2), 0)
    # Simulate an interrupted write by omitting the success marker.
    write_files(Path(output), {"000000000001-rows/part-0.parquet": "half a file"})
    assert table.latest_version() == 0 and table.read().count() == 2
    table.append(spark.range(3), 1)
    assert table.read().count() == 5


@pytest.mark.parametrize("inside", ["", "/merged", "/.."])
def test_rejects_output_path_overlapping_input(spark, odd, inside):
    with pytest.raises(StorageError, match="apart from the input"):
        records.merge_patient_records(spark, odd, odd + inside)


def test_rejects_output_directory_with_unmanaged_files(spark, odd, tmp_path):
    output_dir = write_files(tmp_path, {"merged/precious.txt": "made up"})
    with pytest.raises(StorageError, match="no job wrote"):
        records.merge_patient_records(spark, odd, output_dir)
    assert [path.name for path in tmp_path.rglob("*")] == ["merged", "precious.txt"]


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(
        storage.CHECKPOINT_SETTING, None
    ) or storage.get_shared_folder(spark)
    staged_file, *_ = storage.materialize(spark.range(3)).inputFiles()
    assert storage.as_uri(spark, staged_file).startswith(
        storage.as_uri(spark, checkpoint_dir)
    )


def test_temporary_stages_deletes_only_files_staged_in_context(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.temporary_stages():
        temp_files = storage.materialize(spark.range(3)).inputFiles()
    assert not any(storage.exists(spark, file) for file in temp_files)
    assert outer_df.count() == storage.materialize(spark.range(3)).count() == 3


def test_rolling_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = storage.RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    files = first_df.inputFiles()
    assert checkpoint.store(first_df.union(first_df)).count() == 6 and not any(
        storage.exists(spark, file) for file in files
    )


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)
