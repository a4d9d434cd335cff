"""Update patient data from the patient lists that clinics deliver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.ordered import (
    last_per_key,
    running_max,
    with_running_aggregates,
)
from chartloom.operators.text_tables import RECORD_NO, TableLayout, read_records
from chartloom.plans.inputs import read_distinct_patients
from chartloom.schema import PATIENT_ID, RESOURCES
from chartloom.sources.file_logs import KEY_FIELD, read_delivery_log, resource_files
from chartloom.sources.storage import materialize, prepare_output_folder, write_table
from chartloom.sources.versioned import KeyedTable

PATIENT_COLUMNS = tuple(field.name for field in RESOURCES["patients"].data_fields)


def parse_delivered_patients(
    log: DataFrame, columns: Sequence[str] = PATIENT_COLUMNS
) -> DataFrame:
    """Parse valid records from delivered patient lists and add a ``delivery`` struct for ordering by recency."""
    fields = (
        field for field in RESOURCES["patients"].data_fields if field.name in columns
    )
    records = read_records(
        resource_files(log, "patients"),
        TableLayout((KEY_FIELD, *fields)),
        ["arrived_at", "path"],
    )
    valid_records = records.where(f"NOT ragged AND {PATIENT_ID} IS NOT NULL")
    return valid_records.selectExpr(
        PATIENT_ID, *columns, f"struct(arrived_at, path, {RECORD_NO}) AS delivery"
    )


def upsert_patients(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert the latest update for each patient, ignoring deliveries that are no newer than the existing row."""
    latest = last_per_key(
        updates, [PATIENT_ID], [*PATIENT_COLUMNS, "delivery"], "delivery"
    )
    existing = table.read().selectExpr(
        PATIENT_ID, "delivery AS stored_delivery", "action AS stored_action"
    )
    changes = latest.join(existing, PATIENT_ID, "left").where(
        "stored_delivery IS NULL OR delivery > stored_delivery"
    )
    action_sql = (
        "IF(stored_action IN ('untouched', 'updated'), 'updated', 'inserted') AS action"
    )
    table.upsert(
        changes.selectExpr(PATIENT_ID, *PATIENT_COLUMNS, "delivery", action_sql),
        table.latest_version() + 1,
    )


def upsert_patient_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically upsert the delivered patient lists into the ``patients`` table.

    The first run seeds the table with the registered patients. Returns each row with the ``action``
    applied since seeding and the path of its source delivery.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    updates = parse_delivered_patients(read_delivery_log(spark, data_dir))
    table = KeyedTable(
        spark,
        f"{output}/patients",
        [PATIENT_ID],
        updates.withColumn("action", F.lit("")).schema,
    )
    if table.latest_version() is None:
        seed_patients = read_distinct_patients(spark, data_dir, *PATIENT_COLUMNS)
        null_delivery = F.lit(None).cast(updates.schema["delivery"].dataType)
        table.upsert(
            seed_patients.withColumns(
                {"delivery": null_delivery, "action": F.lit("untouched")}
            ),
            version=0,
        )
    upsert_patients(table, updates)
    return table.read().selectExpr(
        PATIENT_ID,
        "last_name",
        "address",
        "city",
        "healthcare_expenses",
        "action",
        "delivery.path AS source_path",
    )


def patient_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``address_history``, an SCD Type 2 table of delivered patient addresses and their validity periods."""
    output = prepare_output_folder(spark, data_dir, output_dir)
    addresses = parse_delivered_patients(
        read_delivery_log(spark, data_dir), ["address", "city"]
    ).dropna(subset="address")
    addresses = addresses.withColumn("arrived_at", F.col("delivery.arrived_at"))
    versions = materialize(
        last_per_key(
            addresses, [PATIENT_ID, "arrived_at"], ["address", "city"], "delivery"
        )
    )

    period_start = F.expr(
        "IF(before.address = address AND before.city <=> city, NULL, struct(arrived_at, address, city))"
    )
    versions_with_periods = with_running_aggregates(
        versions,
        [PATIENT_ID],
        ["arrived_at"],
        {
            "before": running_max(
                F.struct("arrived_at", "address", "city"), with_current=False
            )
        },
        {
            "period": running_max(period_start),
            "last_period": running_max(period_start, with_current=False),
        },
    )
    # Each version counts towards its own period. A version that starts a period also sets the previous one's valid_to.
    period_events = versions_with_periods.selectExpr(
        PATIENT_ID,
        """stack(2, period, 1, CAST(NULL AS TIMESTAMP), nullif(last_period, period), 0, arrived_at)
           AS (period, versions, valid_to)""",
    )
    periods = (
        period_events.where("period IS NOT NULL")
        .groupBy(PATIENT_ID, "period")
        .agg(F.max("valid_to").alias("valid_to"), F.sum("versions").alias("versions"))
        .selectExpr(
            PATIENT_ID,
            "period.arrived_at AS valid_from",
            "valid_to",
            "period.address",
            "period.city",
            "versions",
        )
    )
    return write_table(periods, f"{output}/address_history")
