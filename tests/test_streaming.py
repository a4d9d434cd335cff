"""Test that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from chartloom import streaming
from chartloom.jobs import JOBS
from chartloom.session import session_settings
from chartloom.sources.partitioned import PartitionedTable
from chartloom.sources.versioned import AppendOnlyTable
from chartloom.streaming.files import delivered_records_table, read_delivered_slice
from chartloom.streaming.runner import BATCH_BYTES_SETTING
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_scanned_folders,
    read_parquet_records,
    sql_path,
)
from tests.support.made_up import utc_datetime


def write_input_batches(source_dir, target_dir, batch_indices=(0,), num_batches=1):
    """Split each table into random batches and write the selected ones as new files. The patients table is static."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        table_dir = Path(target_dir, path.name)
        table_dir.mkdir(parents=True, exist_ok=True)
        if path.stem == "ehr_patients":
            pq.write_table(table, table_dir / "all.parquet")
            continue
        row_indices = random.Random(1).sample(range(len(table)), len(table))
        for batch_index in batch_indices if row_indices else ():
            pq.write_table(
                table.take(row_indices[batch_index::num_batches]),
                table_dir / f"{uuid.uuid4()}.parquet",
            )


@pytest.fixture
def run_in_stages(spark, odd, tmp_path, output, monkeypatch):
    """Return a function that runs a job three times on incremental input and checks the final result.

    The second run fails after writing a micro-batch but before committing it, forcing a replay.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def inject_batch_failure(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_then_fail)

    def run(job):
        input_dir = str(tmp_path / "in")
        write_input_batches(odd, input_dir, [0], 3)
        JOBS[job](spark, input_dir, output)
        write_input_batches(odd, input_dir, [1], 3)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", inject_batch_failure)
            JOBS[job](spark, input_dir, output)
        write_input_batches(odd, input_dir, [2], 3)
        result_df = JOBS[job](spark, input_dir, output)
        if sql_path(job).exists():
            assert_matches_sql(result_df, job, odd)
        else:
            assert_same_rows(result_df, getattr(brute_force, job)(odd))

    return run


def test_transactions_with_null_id_are_quarantined_exactly_once(
    spark, run_in_stages, odd, output
):
    run_in_stages("stream_ledger_once")
    expected = [
        (row["line_no"],)
        for row in read_parquet_records(odd, "ehr_claims_transactions")
        if row["id"] is None
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_no"), expected
    )


def test_files_failing_audit_are_reported_exactly_once(
    spark, run_in_stages, odd, output
):
    run_in_stages("stream_audit_files")
    expected = [
        (file.path,)
        for file in brute_force.read_archived_files(odd)
        if not brute_force.passes(file)
    ]
    assert_same_rows(spark.read.parquet(f"{output}/errors").select("path"), expected)


def test_delivered_records_are_stored_or_quarantined_exactly_once(
    spark, run_in_stages, odd, output
):
    run_in_stages("stream_split_deliveries")
    files = list(brute_force.read_delivered_files(odd))
    valid_rows = [
        (key, f.path, index + 1, f.get(record, "CODE"))
        for f in files
        for key, index, record in f.keyed()
    ]
    stored_df = delivered_records_table(spark, output).read()
    slice_df = read_delivered_slice(spark, output, "0-catch-all", "conditions")
    assert (
        slice_df.count()
        == sum(
            key == "0-catch-all" and "/conditions" in path
            for key, path, *_ in valid_rows
        )
        > 0
    )
    assert (
        len({folder.rpartition("/")[2] for folder in get_scanned_folders(slice_df)})
        == 1
    )
    assert_same_rows(
        stored_df.select("patient_id", "path", "record_no", "fields.CODE"), valid_rows
    )
    malformed_rows = [
        (f.path, n)
        for f in files
        for n, record in enumerate(f.records, 1)
        if len(record) != len(f.header)
    ]
    assert_same_rows(
        AppendOnlyTable(spark, f"{output}/quarantine")
        .read()
        .select("path", "record_no"),
        malformed_rows,
    )


def test_late_arriving_reading_merges_two_sessions(spark, tmp_path, output):
    def write_readings(batch_name, *times):
        rows = [
            {
                "patient": "a",
                "code": "7103-9",
                "obs_value": "101",
                "obs_time": utc_datetime(f"2025-01-01 {t}"),
            }
            for t in times
        ]
        write_input_batches(
            made_up.write_tables(tmp_path / batch_name, observations=rows),
            tmp_path / "in",
        )

    write_readings("first", "10:00")
    write_readings("second", "10:50", "11:20")
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            streaming.stream_monitoring_sessions(
                spark, str(tmp_path / "in"), output
            ).count()
            == 3
        )
    write_readings("late", "10:25")
    sessions_df = streaming.stream_monitoring_sessions(
        spark, str(tmp_path / "in"), output
    )
    assert_same_rows(
        sessions_df.select("session_start", "readings"),
        [(utc_datetime("2025-01-01 10:00"), 3), (utc_datetime("2025-01-01 11:20"), 1)],
    )


def test_incremental_batch_scans_only_matching_history_partition(
    spark, tmp_path, output, monkeypatch
):
    encounters = [
        {"id": str(year), "patient": "a", "start_time": utc_datetime(f"{year}-03-01")}
        for year in range(2016, 2026)
    ]
    late_rows = [
        {
            "encounter": "2020",
            "patient": "a",
            "category": "laboratory",
            "obs_time": utc_datetime("2020-03-02"),
        }
    ]
    write_input_batches(
        made_up.write_tables(tmp_path / "history", encounters=encounters),
        tmp_path / "in",
    )
    streaming.stream_encounter_results(spark, str(tmp_path / "in"), output)

    scanned_folders = set()
    original_read = PartitionedTable.read

    def read_and_track_scans(table, **kwargs):
        scanned_folders.update(
            get_scanned_folders(df := original_read(table, **kwargs))
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_and_track_scans)
    write_input_batches(
        made_up.write_tables(tmp_path / "late", observations=late_rows), tmp_path / "in"
    )
    (result,) = streaming.stream_encounter_results(
        spark, str(tmp_path / "in"), output
    ).collect()
    assert (
        result.delay_seconds == 86_400
        and sum("/arrivals/" in folder for folder in scanned_folders) == 1
    )
    assert not list(Path(output).rglob("state"))
