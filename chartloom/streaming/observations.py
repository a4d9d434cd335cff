"""Streaming jobs for observations: latest values, daily vitals, monitoring sessions and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import DAY_SECONDS, epoch_day, is_known_time, utc_date
from chartloom.operators.intervals import aggregate_covering, merge_intervals
from chartloom.operators.ordered import first_per_key, last_per_key, running_min
from chartloom.operators.skew import lookup_join
from chartloom.plans.clinical.measurements import PULSE_CODE
from chartloom.plans.inputs import parse_numeric_readings
from chartloom.schema import LINE_NO
from chartloom.sources.partitioned import PartitionedTable
from chartloom.sources.storage import materialize, prepare_output_folder
from chartloom.streaming.runner import (
    batch_sink,
    catch_up,
    combining_sink,
    stream_table,
)

HIGH_PULSE = 100
SESSION_GAP_MICROS = 30 * 60 * 10**6
RESULT_WINDOW_DAYS = 7

_DAY_MICROS = DAY_SECONDS * 10**6


def latest_observations_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of :func:`stream_latest_observations`."""
    keys = ["patient", "code"]
    values = ["obs_time", "obs_value", "units", LINE_NO]
    return PartitionedTable(
        spark,
        f"{output_dir}/latest",
        f"patient string, code string, obs_time timestamp, obs_value string, units string, {LINE_NO} bigint",
        keys,
        combine=lambda df: last_per_key(
            df, keys, values, F.struct("obs_time", LINE_NO)
        ),
    )


def stream_latest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``latest``: the latest observation per patient and code. Late data never overwrites a newer value."""
    output = prepare_output_folder(spark, data_dir, output_dir)
    observations = stream_table(spark, data_dir, "observations").dropna(
        subset=["patient", "code", "obs_time"]
    )
    latest = latest_observations_table(spark, output)
    catch_up(spark, output, {"latest": combining_sink(observations, latest)})
    return latest.read()


def daily_vitals_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of :func:`stream_daily_vitals`. It stores a daily ``total`` to derive the mean from."""

    def merge_daily_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("patient", "code", "units", "obs_date").agg(
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("total").alias("total"),
        )

    schema = """patient string, code string, units string, obs_date date, readings bigint, min_value double,
        max_value double, total double"""
    return PartitionedTable(
        spark,
        f"{output_dir}/daily",
        schema,
        ["patient"],
        F.unix_date("obs_date"),
        merge_daily_aggregates,
    )


def stream_daily_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily``: vital sign count, min, max and mean per patient and day. Late readings update their day."""
    output = prepare_output_folder(spark, data_dir, output_dir)
    measure_keys = ["patient", "code", "units"]
    vitals = (
        stream_table(spark, data_dir, "observations")
        .where("category = 'vital-signs'")
        .dropna(subset=measure_keys)
    )
    readings = parse_numeric_readings(vitals.where(is_known_time("obs_time"))).select(
        *measure_keys,
        utc_date("obs_time").alias("obs_date"),
        F.expr("1L AS readings"),
        *(F.col("value").alias(name) for name in ("min_value", "max_value", "total")),
    )
    daily = daily_vitals_table(spark, output)
    catch_up(spark, output, {"daily": combining_sink(readings, daily)})
    return daily.read().selectExpr("* EXCEPT (total)", "total / readings AS mean_value")


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`stream_monitoring_sessions`, merging sessions connected by late readings."""
    table = _sessions_table(spark, output_dir)
    # Sessions are partitioned by start day, so two that a later batch connects may be in different partitions.
    return _merge_sessions(table.read()) if table.batches() > 1 else table.read()


def stream_monitoring_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``sessions``: sessionize each patient's pulse readings (gaps under 30 minutes) and count high readings.

    Spark's session windows either require a watermark or rewrite every session in every batch. Instead, each batch
    writes its own sessions without reading earlier batches; adjacent sessions are merged on compaction and on read.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    sessions = _sessions_table(spark, output)

    def append_sessions(readings: DataFrame, batch_id: int) -> None:
        sessions.add(
            _merge_sessions(materialize(_preaggregate_sessions(readings))), batch_id
        )

    pulses = stream_table(spark, data_dir, "observations").where(
        f"code = '{PULSE_CODE}' AND patient IS NOT NULL"
    )
    readings = parse_numeric_readings(pulses.where(is_known_time("obs_time"))).select(
        "patient", "obs_time", "value"
    )
    catch_up(spark, output, {"sessions": batch_sink(readings, append_sessions)})
    return read_sessions(spark, output)


def _sessions_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    schema = """patient string, session_start timestamp, session_end timestamp, readings bigint, high_readings bigint,
        max_pulse double"""
    path = f"{output_dir}/sessions"
    return PartitionedTable(
        spark, path, schema, ["patient"], epoch_day("session_start"), _merge_sessions
    )


def _preaggregate_sessions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings into half-hour buckets before sorting. Readings in a bucket always share a session."""
    return (
        readings.groupBy(
            "patient",
            F.expr(f"unix_micros(obs_time) DIV {SESSION_GAP_MICROS} AS half_hour"),
        )
        .agg(
            F.min("obs_time").alias("session_start"),
            F.max("obs_time").alias("session_end"),
            F.count("*").alias("readings"),
            F.count_if(F.col("value") > HIGH_PULSE).alias("high_readings"),
            F.max("value").alias("max_pulse"),
        )
        .drop("half_hour")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    aggregations = [
        F.sum("readings").alias("readings"),
        F.sum("high_readings").alias("high_readings"),
        F.max("max_pulse").alias("max_pulse"),
    ]
    intervals = sessions.withColumns(
        {"start": F.unix_micros("session_start"), "end": F.unix_micros("session_end")}
    )
    return merge_intervals(
        intervals, ["patient"], SESSION_GAP_MICROS - 1, aggregations
    ).selectExpr(
        "patient",
        "timestamp_micros(start) AS session_start",
        "timestamp_micros(end) AS session_end",
        "readings",
        "high_readings",
        "max_pulse",
    )


def encounter_results_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the :func:`stream_encounter_results` output table. ``seen_by`` is the first matching encounter version."""
    values = ["patient", "encounter", "code", "obs_value", "at", "seen_by"]
    schema = f"""{LINE_NO} bigint, patient string, encounter string, code string, obs_value string, at bigint,
        seen_by struct<version: struct<{LINE_NO}: bigint, provider: string>, start: bigint>"""
    return PartitionedTable(
        spark,
        f"{output_dir}/results",
        schema,
        [LINE_NO],
        F.floor(F.col("at") / _DAY_MICROS),
        lambda df: first_per_key(df, [LINE_NO], values, "seen_by"),
    )


def stream_encounter_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``results``: lab results taken within a week of their encounter's start, enriched with its provider.

    Both streams are persisted to ``arrivals``. Each batch reads only the partitions within a week of its own rows and
    rejoins only the affected encounters. Unlike a stream-stream join, this can correct a result when an earlier
    version of its encounter arrives late.
    """
    output = prepare_output_folder(spark, data_dir, output_dir)
    join_keys = ["encounter", "patient"]
    labs = (
        stream_table(spark, data_dir, "observations")
        .where("category = 'laboratory'")
        .dropna(subset=[*join_keys, "obs_time"])
        .selectExpr(
            *join_keys, "unix_micros(obs_time) AS at", LINE_NO, "code", "obs_value"
        )
    )
    encounters = stream_table(spark, data_dir, "encounters").selectExpr(
        "id AS encounter",
        "patient",
        "unix_micros(start_time) AS start",
        f"struct({LINE_NO}, provider) AS version",
    )
    events = labs.unionByName(encounters.dropna(), allowMissingColumns=True)
    partition_day = F.floor(F.coalesce("at", "start") / _DAY_MICROS)
    arrivals = PartitionedTable(
        spark, f"{output}/arrivals", events.schema, join_keys, partition_day
    )
    results = encounter_results_table(spark, output)

    def join_labs_to_encounters(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df)
        arrivals.add(df, batch_id)
        if batch_id > 0:
            candidates = arrivals.read(
                before=batch_id, near=df, within_days=RESULT_WINDOW_DAYS
            )
            history = lookup_join(
                candidates,
                df.select(*join_keys).distinct(),
                join_keys,
                spread_by=[LINE_NO, "version"],
            )
            df = df.unionByName(materialize(history))
        windows = df.dropna(subset="start").selectExpr(
            *encounters.columns,
            f"start + {RESULT_WINDOW_DAYS * _DAY_MICROS + 1} AS end",
        )
        first_version = {"seen_by": running_min(F.struct("version", "start"))}
        matched = aggregate_covering(
            df.dropna(subset="at").select(*labs.columns),
            windows,
            join_keys,
            first_version,
        )
        results.add(matched.where("seen_by IS NOT NULL"), batch_id)

    catch_up(spark, output, {"results": batch_sink(events, join_labs_to_encounters)})
    encounter_exprs = [
        "seen_by.version.provider",
        "(at - seen_by.start) DIV 1000000 AS delay_seconds",
    ]
    return results.read().selectExpr("* EXCEPT (at, seen_by)", *encounter_exprs)
