"""Patient chart views that relate events by timestamp and content rather than by row position."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import UNKNOWN_TIME_SQL, midnight, seconds_between
from chartloom.functions.values import contains_any
from chartloom.operators.merge import apply_per_patient, cohort
from chartloom.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from chartloom.plans.inputs import (
    read_clinical_events,
    read_patient_list,
    read_distinct_patients,
)
from chartloom.schema import LINE_NO, PATIENT_ID, RESOURCE

SEARCH_TERMS = ("insulin", "sugar", "1%", "'s syndrome")


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each cohort patient's dated clinical events chronologically, with the time since the previous event."""
    events = read_clinical_events(spark, data_dir).where(
        f"event_time != {UNKNOWN_TIME_SQL}"
    )
    order_by = ["event_time", RESOURCE, LINE_NO]
    aggregates = {
        "event_no": running_sum(F.lit(1)),
        "previous": running_max(F.col("event_time"), with_current=False),
    }
    timeline = apply_per_patient(
        events.select(PATIENT_ID, *order_by, "code"),
        cohort(read_patient_list(spark, data_dir)),
        lambda df, hot: with_running_aggregates(
            df, [PATIENT_ID], order_by, aggregates, hot=hot
        ),
    )
    seconds_since_previous = seconds_between("previous", "event_time").alias(
        "seconds_since_previous"
    )
    return timeline.select(
        PATIENT_ID,
        "event_no",
        "event_time",
        RESOURCE,
        LINE_NO,
        "code",
        seconds_since_previous,
    )


def record_keyword_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Count matching descriptions per search term, cohort patient and resource, and cite the latest match.

    Terms are matched as literal substrings, ignoring ASCII case. All terms are searched in a single scan.
    """
    matched_terms = F.array_compact(
        F.array(
            *(
                F.when(contains_any("description", term), term)
                for term in dict.fromkeys(terms)
            )
        )
    )
    hits = (
        read_clinical_events(spark, data_dir)
        .where(contains_any("description", *terms))
        .withColumn("term", F.explode(matched_terms))
    )
    by_patient = hits.groupBy("term", PATIENT_ID, RESOURCE).agg(
        F.count("*").alias("hits"),
        F.max(F.struct("event_time", LINE_NO, "description")).alias("cited"),
    )
    return by_patient.join(
        cohort(read_patient_list(spark, data_dir)), PATIENT_ID
    ).selectExpr(
        "term",
        PATIENT_ID,
        RESOURCE,
        "hits",
        f"cited.{LINE_NO} AS cited_line_no",
        "cited.event_time AS cited_time",
        "cited.description AS cited_description",
    )


def active_problems_and_medications(
    spark: SparkSession, data_dir: str, day: date = date(2025, 7, 1)
) -> DataFrame:
    """List each living patient's active allergies, conditions and medications as of the start of ``day``."""
    as_of = midnight(day)
    events = read_clinical_events(
        spark, data_dir, ["allergies", "conditions", "medications"]
    ).where("code IS NOT NULL")
    active = events.where(
        (F.col("event_time") <= as_of)
        & (F.col("stop_time").isNull() | (F.col("stop_time") > as_of))
    )
    by_code = active.groupBy(PATIENT_ID, RESOURCE, "code").agg(
        F.max_by("description", LINE_NO).alias("description"),
        F.min("event_time").alias("active_since"),
        F.count("*").alias("active_rows"),
    )
    living_patients = read_distinct_patients(spark, data_dir, "deathdate").where(
        f"deathdate IS NULL OR deathdate > DATE '{day}'"
    )
    return by_code.join(living_patients, PATIENT_ID, "left_semi")
