"""Build, publish and export merged patient records from delivered batches of raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.csv_text import non_empty_fields_map
from chartloom.functions.names import RESOURCE_FILE_PATH
from chartloom.operators.ordered import number_rows
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.operators.sql_script import record_statements
from chartloom.operators.text_tables import RECORD_NO, zip_slices
from chartloom.schema import PATIENT_ID, POS, RESOURCE
from chartloom.session import run_concurrently
from chartloom.sources.file_logs import (
    KEY_NAME,
    parse_keyed_records,
    read_delivery_log,
    resource_files,
    get_resource_headers,
)
from chartloom.sources.storage import is_complete, materialize, prepare_output_folder
from chartloom.sources.versioned import AppendOnlyTable

BATCH_PATIENT_KEYS = ["batch", PATIENT_ID]


class DeliveredRecords:
    """A store of merged records from all processed batches, built incrementally in numbered loads.

    Each load first checkpoints its inputs in ``files``: all files of every batch that contains a new file. It then
    appends to ``quarantine``, ``manifest``, ``records`` and ``problems``, writes ``scripts``, and finally commits its
    batches to ``finished``. A restart skips completed steps. A batch that receives a new file is rebuilt, and
    its latest load supersedes earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.files = AppendOnlyTable(spark, f"{folder}/files")
        self.quarantine = AppendOnlyTable(spark, f"{folder}/quarantine")
        self.manifest = AppendOnlyTable(spark, f"{folder}/manifest")
        self.records = AppendOnlyTable(spark, f"{folder}/records")
        self.problems = AppendOnlyTable(spark, f"{folder}/problems")
        self.finished = AppendOnlyTable(spark, f"{folder}/finished")

    def catch_up(self, log: DataFrame) -> None:
        """Resume any interrupted load, then process new files in the delivery ``log``."""
        last_load_no = self.finished.latest_version()
        load_no = 0 if last_load_no is None else last_load_no + 1
        if self.files.has_version(load_no):
            self._run(
                _filter_log_to_files(log, self.files.read_version(load_no)), load_no
            )
            load_no += 1
        files = log.where(F.col("path").rlike(RESOURCE_FILE_PATH)).select(
            "path", "arrived_at"
        )
        if load_no > 0:
            files = files.withColumn("batch", F.substring_index("path", "/", 1))
            changed_batches = (
                files.join(self.files.read().select("path"), "path", "left_anti")
                .select("batch")
                .distinct()
            )
            files = materialize(files.join(changed_batches, "batch"))
            if files.isEmpty():
                return
            log = _filter_log_to_files(log, files)
        headers = get_resource_headers(log).select(
            "batch", "path", "arrived_at", RESOURCE, "key_name", "names"
        )
        self.files.append(headers, load_no)
        self._run(log, load_no)

    def published(self, table: AppendOnlyTable) -> DataFrame:
        """Return the ``records`` or ``manifest`` rows from each batch's latest committed load."""
        last_load_no = self.finished.latest_version()
        df = table.read(before=last_load_no + 1)
        if last_load_no == 0:
            return df
        latest_loads = (
            self.finished.read().groupBy("batch").agg(F.max("load_no").alias("load_no"))
        )
        return lookup_join(
            df,
            latest_loads,
            ["batch", "load_no"],
            spread_by=[c for c in (PATIENT_ID, POS) if c in df.columns],
        )

    def _run(self, log: DataFrame, load_no: int) -> None:
        files = self.files.read_version(load_no)
        if not all(
            table.has_version(load_no)
            for table in (self.quarantine, self.manifest, self.records)
        ):
            self._merge(resource_files(log), files, load_no)
        manifest = self.manifest.read_version(load_no)
        run_concurrently(
            self.spark,
            [
                lambda: self._write_scripts(manifest, load_no),
                lambda: self.problems.append(
                    _find_batch_problems(files, manifest), load_no
                ),
            ],
        )
        self.finished.append(
            files.select("batch", F.lit(load_no).alias("load_no")).distinct(), load_no
        )

    def _merge(self, file_contents: DataFrame, files: DataFrame, load_no: int) -> None:
        parsed = materialize(
            parse_keyed_records(file_contents, ["batch", "path", RESOURCE]).selectExpr(
                *BATCH_PATIENT_KEYS,
                f"{RESOURCE} AS slice",
                "path",
                RECORD_NO,
                "IF(ragged, raw, NULL) AS raw",
                "filter(fields, (field, place) -> place != key_place) AS fields",
            )
        )
        keyed = parsed.dropna(subset=PATIENT_ID)
        hot_keys = find_hot_keys(keyed, BATCH_PATIENT_KEYS)
        patients = (
            keyed.where("slice = 'patients'").select(*BATCH_PATIENT_KEYS).distinct()
        )
        matched = lookup_join(
            keyed, patients, BATCH_PATIENT_KEYS, spread_by=[RECORD_NO], hot=hot_keys
        )
        numbered = number_rows(
            matched.drop("path", "raw"),
            [*BATCH_PATIENT_KEYS, "slice"],
            [RECORD_NO],
            POS,
            hot_keys,
        )

        prefixed_names_sql = f"transform(array_remove(names, '{KEY_NAME}'), name -> {RESOURCE} || '_' || name) AS names"
        patient_files = (
            keyed.select(*BATCH_PATIENT_KEYS, "slice", "path")
            .distinct()
            .join(patients, BATCH_PATIENT_KEYS)
        )
        headers = lookup_join(
            patient_files,
            files.selectExpr("path", prefixed_names_sql),
            ["path"],
            spread_by=[PATIENT_ID],
        )
        layouts, merged = zip_slices(headers, numbered, BATCH_PATIENT_KEYS, hot_keys)

        load_no_col = F.lit(load_no).alias("load_no")
        malformed = parsed.where("raw IS NOT NULL").selectExpr(
            "path", RECORD_NO, "'ragged' AS reason", "raw"
        )
        new_rows = {
            self.records: merged.select(
                *BATCH_PATIENT_KEYS,
                POS,
                non_empty_fields_map("names", "fields").alias("cells"),
                load_no_col,
            ),
            self.manifest: layouts.select(
                *BATCH_PATIENT_KEYS,
                F.expr("slices AS resources"),
                F.expr("names AS columns"),
                load_no_col,
            ),
            self.quarantine: malformed,
        }
        run_concurrently(
            self.spark,
            [
                lambda table=table: table.append(new_rows[table], load_no)
                for table in new_rows
            ],
        )

    def _write_scripts(self, manifest: DataFrame, load_no: int) -> None:
        path = f"{self.folder}/scripts/load_no={load_no}"
        if not is_complete(self.spark, path):
            statements = record_statements(
                self.records.read_version(load_no), manifest, BATCH_PATIENT_KEYS
            )
            statements.select("batch", "statement").write.mode("overwrite").partitionBy(
                "batch"
            ).text(path)


def _filter_log_to_files(log: DataFrame, files: DataFrame) -> DataFrame:
    """Return the log entries for ``files``, pushing down their earliest arrival time so the scan skips older data."""
    min_arrival = F.timestamp_micros(
        F.lit(files.agg(F.min(F.unix_micros("arrived_at"))).first()[0])
    )
    recent_entries = log.where(
        (F.col("arrived_at") >= min_arrival) | F.col("arrived_at").isNull()
    )
    return recent_entries.join(files.select("path"), "path", "left_semi")


def _find_batch_problems(files: DataFrame, manifest: DataFrame) -> DataFrame:
    keyless_files = files.where("key_name IS NULL").selectExpr(
        "batch", "path", "'keyless_file' AS problem"
    )
    unmatched_batches = (
        files.select("batch")
        .distinct()
        .join(manifest.select("batch").distinct(), "batch", "left_anti")
    )
    return keyless_files.unionByName(
        unmatched_batches.selectExpr("batch", "'no_patient_list' AS problem"),
        allowMissingColumns=True,
    )


def build_records_from_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prefix, split, merge, publish and export every delivered batch in one resumable run.

    Each batch is processed independently with its own patient list. See :class:`DeliveredRecords` for the outputs. The
    SQL views ``delivered_records`` and ``delivered_manifest`` expose the result, where the ``cells`` map holds a
    merged row's values. Returns resource, record and distinct counts per batch and patient.
    """
    store = DeliveredRecords(spark, prepare_output_folder(spark, data_dir, output_dir))
    store.catch_up(read_delivery_log(spark, data_dir))
    records = store.published(store.records)
    manifest = store.published(store.manifest)
    records.createOrReplaceTempView("delivered_records")
    manifest.createOrReplaceTempView("delivered_manifest")

    counts = records.groupBy(*BATCH_PATIENT_KEYS).agg(
        F.expr("count(*) AS total_records"),
        F.expr(
            "count(DISTINCT cells['medications_DESCRIPTION']) AS unique_medications"
        ),
        F.expr("count(DISTINCT cells['conditions_DESCRIPTION']) AS unique_conditions"),
        F.expr("count(DISTINCT cells['procedures_CODE']) AS unique_procedures"),
    )
    return manifest.selectExpr(
        *BATCH_PATIENT_KEYS, "size(resources) AS resources"
    ).join(counts, BATCH_PATIENT_KEYS)
