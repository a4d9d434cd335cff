"""Test the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest

from chartloom.jobs import JOBS
from chartloom.operators.merge import merge_records
from chartloom.plans import clinical, population, records
from chartloom.plans.records.merging import prefix_resource_columns
from chartloom.session import session_settings
from chartloom.sources.file_logs import (
    get_merged_files,
    read_archive_headers,
    read_delivery_log,
    resource_files,
)
from chartloom.sources.tables import read_tables

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, odd, plan_of, job
):
    plan = plan_of(JOBS[job](spark, odd))
    assert not re.search("Python|MapInArrow|CartesianProduct|NestedLoop", plan)
    # Only the carry-over table for running aggregates is broadcast regardless of size, as it has one row per range.
    assert all("_into" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_merge_shuffles_records_once(spark, odd, plan_of):
    plan = plan_of(merge_records(prefix_resource_columns(read_tables(spark, odd))))
    # The other exchange shuffles only the cohort's patient IDs.
    assert plan.count("Exchange") == 2 and plan.count("Window ") == 1


def test_record_counts_prune_columns_to_keys_and_two_descriptions(spark, odd, plan_of):
    plan = plan_of(records.clinical_record_counts(spark, odd))
    columns = re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    assert (
        len(columns) == 12 and columns.count("description") == 2 and "Join" not in plan
    )


def test_chart_lookup_filter_is_pushed_down_to_every_scan(spark, odd, plan_of):
    filters = re.findall(
        r"PushedFilters: \[(.*?)\]",
        plan_of(records.patient_chart_lookup(spark, odd, "p1")),
    )
    assert len(filters) == 11 and all(
        ",p1)" in scan_filters for scan_filters in filters
    )


def test_code_filters_are_pushed_down_to_observation_scan(spark, odd, plan_of):
    assert "In(code, [7101-4" in plan_of(clinical.vitals_per_encounter(spark, odd))


def test_top_treatments_are_limited_before_shuffle(spark, odd, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(population.treatments_by_condition(spark, odd)),
    )


def test_delivery_deduplication_and_header_reads_do_not_shuffle_file_contents(
    spark, odd, capsys
):
    resource_files(read_delivery_log(spark, odd)).explain()
    get_merged_files(read_archive_headers(spark, odd)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
