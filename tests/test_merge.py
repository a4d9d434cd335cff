"""Tests for the positional merge that underlies the queries, audit and SQL script. All patient data is synthetic."""

import sqlite3

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.errors import InputError
from chartloom.operators.columns import union_all
from chartloom.operators.merge import merge_records
from tests.support.compare import assert_same_rows
from tests.support.made_up import utc_datetime


def resource(spark, columns_ddl, *rows):
    return spark.createDataFrame(
        [(line_no, *row) for line_no, row in enumerate(rows)],
        f"line_no long, patient_id string, {columns_ddl}",
    )


keys = st.lists(st.sampled_from(["a", "b", "c", None]), max_size=12)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.fixed_dictionaries({"patients": keys, "x": keys, "y": keys}), st.integers(1, 5)
)
def test_merge_preserves_known_patient_rows_in_order_for_any_partitioning(
    spark, tables, num_partitions
):
    resources = {
        name: resource(spark, f"{name} int", *zip(patient_ids, range(99))).repartition(
            num_partitions
        )
        for name, patient_ids in tables.items()
    }
    merged_rows = merge_records(resources).orderBy("pos").collect()
    assert {row.patient_id for row in merged_rows} == set(tables["patients"]) - {None}
    for patient_id in set(tables["patients"]) - {None}:
        patient_rows = [row for row in merged_rows if row.patient_id == patient_id]
        assert [row.pos for row in patient_rows] == list(
            range(max(patient_ids.count(patient_id) for patient_ids in tables.values()))
        )
        for name, patient_ids in tables.items():
            expected = [
                index
                for index, row_patient_id in enumerate(patient_ids)
                if row_patient_id == patient_id
            ]
            assert [row[name] for row in patient_rows] == expected + [None] * (
                len(patient_rows) - len(expected)
            )


def test_column_name_collision_uses_first_resource_containing_patient(spark):
    resources = {
        "patients": resource(spark, "name string", ("a", "A"), ("b", "B")),
        "second": resource(
            spark, "note string", ("a", "hidden"), ("a", "hidden too"), ("b", "shown")
        ),
        "first": resource(spark, "note string", ("a", None)),
    }
    merged_df = merge_records(resources).select("patient_id", "pos", "note")
    assert_same_rows(merged_df, [("a", 0, None), ("a", 1, None), ("b", 0, "shown")])


def test_merge_requires_patients_table(spark):
    with pytest.raises(InputError, match="no patients table"):
        merge_records({"x": resource(spark, "x int")})


@pytest.fixture(scope="module")
def resources(spark):
    patient_columns = """patients_FIRST string, patients_LAST string, patients_GENDER string, patients_BIRTHDATE string,
        patients_HEALTHCARE_EXPENSES double, patients_HEALTHCARE_COVERAGE double"""
    patients = [
        ("a-1", "Ada", "O'Made", "F", None, 10.5, 0.0),
        ("b", "Bo", "Up\nLine", "M", None, None, 2.0),
    ]
    encounters = [
        ("a-1", None),
        ("a-1", utc_datetime("2024-05-01")),
        ("a-1", utc_datetime("1970-01-01")),
    ]
    return {
        "patients": resource(spark, patient_columns, *patients),
        "procedures": resource(
            spark, "procedures_CODE string", *(("a-1", code) for code in "1233")
        ),
        "encounters": resource(spark, "encounters_START timestamp", *encounters),
        "conditions": resource(
            spark, "conditions_DESCRIPTION string", ("a-1", None), ("b", "Cough")
        ),
    }


def test_union_all_preserves_column_order_and_limits_plan_depth(spark):
    union_df = union_all(
        spark.range(n, n + 1, 1, 1).selectExpr("id", f"id AS own_{n}")
        for n in range(40)
    )
    assert union_df.columns == ["id", *(f"own_{n}" for n in range(40))]
    assert sorted(union_df.collect()) == [
        (n, *(n if column_index == n else None for column_index in range(40)))
        for n in range(40)
    ]
    plan = union_df._jdf.queryExecution().analyzed().treeString()
    assert max(line.find("Range") for line in plan.splitlines()) < 60
