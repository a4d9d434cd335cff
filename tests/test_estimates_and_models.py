"""Tests for approximate and ML jobs: error bounds, holdout performance and data leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import numpy as np
import pytest

from chartloom.jobs import JOBS
from chartloom.plans import models, population
from chartloom.plans.models.readmission import build_discharge_features
from chartloom.plans.population.sketches import QUANTILES, estimate_patients_per_code
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_nearest_neighbours,
    assert_same_rows,
    read_parquet_records,
    read_report,
    collect_rows,
    run_duckdb,
    sql_path,
)
from tests.support.made_up import utc_datetime


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["large", "odd_and_hot"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_patient_estimates_are_within_five_percent(spark, folder, output):
    def get_exact_counts(condition, grouping):
        sql = f"""SELECT {grouping}, count(*), count(DISTINCT patient) FROM ehr_observations
            WHERE patient IS NOT NULL AND code IS NOT NULL AND {condition} GROUP BY ALL"""
        return {row[:-2]: row[-2:] for row in collect_rows(run_duckdb(sql, folder))}

    def assert_within_tolerance(estimates, expected):
        assert {row[:-2] for row in estimates} == set(expected) and len(
            estimates
        ) == len(expected)
        for *key, row_count, estimate in estimates:
            exact_row_count, exact_patient_count = expected[tuple(key)]
            assert (
                row_count == exact_row_count
                and estimate > 0
                and abs(estimate - exact_patient_count)
                <= max(2, 0.05 * exact_patient_count)
            )

    has_obs_time = "obs_time IS NOT NULL"
    estimates = collect_rows(population.approx_patients_per_code(spark, folder, output))
    assert_within_tolerance(
        estimates,
        get_exact_counts(has_obs_time, "code, year(obs_time)")
        | get_exact_counts(has_obs_time, "code, NULL"),
    )
    year_range_df = estimate_patients_per_code(
        spark.read.parquet(f"{output}/sketches"), range(2021, 2025)
    )
    assert_within_tolerance(
        collect_rows(year_range_df),
        get_exact_counts("year(obs_time) BETWEEN 2021 AND 2024", "code"),
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = r"""SELECT code, units, list_sort(list(TRY_CAST(obs_value AS DOUBLE))) FROM ehr_observations
        WHERE code IS NOT NULL AND units IS NOT NULL AND regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?')
        GROUP BY ALL"""
    values_by_measure = {
        (code, units): values
        for code, units, values in collect_rows(run_duckdb(sql, folder))
    }
    for code, units, count, *estimates in collect_rows(
        population.approx_observation_percentiles(spark, folder)
    ):
        values = values_by_measure.pop((code, units))
        assert (
            count == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1
    assert not values_by_measure


def test_similar_patients_are_nearest_neighbours(spark, folder):
    diagnosis_sets = {
        patient: codes
        for patient, codes in brute_force.diagnosis_sets(folder).items()
        if len(codes) >= 3
    }
    assert_nearest_neighbours(
        collect_rows(population.similar_patients(spark, folder)), diagnosis_sets
    )


def test_readmission_model_meets_auc_threshold_on_holdout(spark, folder, output):
    scores = collect_rows(models.readmission_risk_model(spark, folder, output))
    holdout_sql = f"""SELECT encounter_id, patient, readmitted FROM ({sql_path("readmissions_30_days").read_text()})
        WHERE discharged >= '2023-01-01' AND discharged < '2025-12-01'"""
    assert_same_rows(
        [row[:3] for row in scores], collect_rows(run_duckdb(holdout_sql, folder))
    )
    assert all(0 <= risk <= 1 for *_, risk in scores)
    positive_scores, negative_scores = (
        [risk for *_, readmitted, risk in scores if readmitted == outcome]
        for outcome in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 60:
        auc = fmean(
            (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
        )
        assert auc >= 0.65 and read_report(output)["area_under_roc"] == pytest.approx(
            auc, abs=1e-12
        )


def test_readmission_features_exclude_post_discharge_data(spark, tmp_path):
    base_encounter = {"patient": "a", "encounterclass": "inpatient"}
    index_admission = {
        **base_encounter,
        "id": "first",
        "start_time": utc_datetime("2020-01-01"),
        "stop_time": utc_datetime("2020-01-03"),
    }
    readmission = {
        **base_encounter,
        "id": "second",
        "start_time": utc_datetime("2020-01-03 00:00:01"),
    }
    diagnoses = [
        {"patient": "a", "start_date": utc_datetime(day).date()}
        for day in ("2020-01-03", "2020-01-04")
    ]
    data_dir = made_up.write_tables(
        tmp_path, encounters=[index_admission, readmission], conditions=diagnoses
    )
    (discharge,) = build_discharge_features(spark, data_dir).collect()
    assert discharge.readmitted and list(discharge.features) == pytest.approx(
        [45, math.log(3), math.log(2), math.log(2)]
    )


def test_expense_model_scores_all_patients_and_meets_holdout_error_bound(
    spark, folder, output
):
    predictions = collect_rows(models.expense_model(spark, folder, output))
    patients = brute_force.read_first_rows_by_id(folder, "ehr_patients")
    expected = [
        (patient_id, patient_id.startswith(tuple("0123")), row["healthcare_expenses"])
        for patient_id, row in patients.items()
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    holdout_log_pairs = [
        (math.log(actual), math.log(predicted))
        for _, is_holdout, actual, predicted in predictions
        if is_holdout and (actual or 0) > 0
    ]
    if len(holdout_log_pairs) >= 30:
        msle = fmean(
            (actual - predicted) ** 2 for actual, predicted in holdout_log_pairs
        )
        assert msle <= pvariance(actual for actual, _ in holdout_log_pairs) / 2
        assert read_report(output)["mean_squared_log_error"] == pytest.approx(msle)


def test_holdout_expenses_do_not_leak_into_training(spark, tmp_path):
    patients = [
        {"id": "a", "healthcare_expenses": 100.0},
        {"id": "0", "healthcare_expenses": 1e9},
    ]
    predictions_df = models.expense_model(
        spark, made_up.write_tables(tmp_path, patients=patients)
    )
    assert [
        row.predicted_expenses for row in predictions_df.collect()
    ] == pytest.approx([100, 100])


def test_segments_are_compact_and_identical_points_share_a_segment(
    spark, folder, output
):
    assignments = collect_rows(models.patient_segments(spark, folder, output))
    count_columns = {
        "encounters": "id",
        "conditions": "code",
        "medications": "code",
        "procedures": "code",
    }
    expected_counts = [
        (
            patient_id,
            *(
                brute_force.distinct(row[column] for row in tables.get(name, ()))
                for name, column in count_columns.items()
            ),
        )
        for patient_id, tables in brute_force.slices(folder, count_columns).items()
    ]
    assert_same_rows([row[:5] for row in assignments], expected_counts)
    assert len({row[1:] for row in assignments}) == len(
        {row[1:5] for row in assignments}
    )
    points = np.log1p([row[1:5] for row in assignments])
    labels = np.array([row[5] for row in assignments])
    assert dict(
        spark.read.parquet(f"{output}/segments").select("segment", "patients").collect()
    ) == Counter(labels)
    if len(np.unique(points, axis=0)) >= 100:
        within_cluster_sse = sum(
            points[labels == segment].var(axis=0).sum() * (labels == segment).sum()
            for segment in range(6)
        )
        assert set(labels) == set(range(6)) and within_cluster_sse <= 0.21 * points.var(
            axis=0
        ).sum() * len(points)


def test_treatment_suggestions_meet_hit_rate_threshold(spark, folder, output):
    suggested = defaultdict(dict)
    prescribed = defaultdict(set)
    training_codes = set()
    for encounter_id, rank, code in collect_rows(
        models.treatment_suggestions(spark, folder, output)
    ):
        suggested[encounter_id][code] = rank
    for row in (
        row
        for row in read_parquet_records(folder, "ehr_medications")
        if row["code"] is not None
    ):
        prescribed[row["encounter"]].add(row["code"])
        training_codes.update(
            [row["code"]] if row["start_time"] and row["start_time"].year < 2024 else []
        )
    encounters = brute_force.read_first_rows_by_id(folder, "ehr_encounters").values()
    eligible_encounters = (
        row for row in encounters if row["reasoncode"] is not None and row["start_time"]
    )
    assert set(suggested) == {
        row["id"] for row in eligible_encounters if row["start_time"].year >= 2024
    }
    assert all(
        sorted(ranks.values()) == [1, 2, 3] and set(ranks) <= training_codes
        for ranks in suggested.values()
    )
    hits = [
        not prescribed[encounter_id].isdisjoint(codes)
        for encounter_id, codes in suggested.items()
        if encounter_id in prescribed
    ]
    assert read_report(output) == {
        "testable_visits": len(hits),
        "hit_share": pytest.approx(fmean(hits)),
    }
    assert len(hits) < 1000 or fmean(hits) >= 0.75


def test_suggestions_fall_back_to_common_medications_from_training_period(
    spark, tmp_path
):
    encounter = {
        "id": "v",
        "reasoncode": "unseen",
        "start_time": utc_datetime("2024-01-01"),
    }
    medications = [
        {"code": "old", "start_time": utc_datetime("2023-12-31")},
        {
            "code": "new",
            "start_time": utc_datetime("2024-01-01"),
            "reasoncode": "unseen",
        },
    ]
    data_dir = made_up.write_tables(
        tmp_path, encounters=[encounter], medications=medications
    )
    assert collect_rows(models.treatment_suggestions(spark, data_dir)) == [
        ("v", 1, "old")
    ]


@pytest.mark.parametrize(
    "job",
    [
        "approx_observation_percentiles",
        "approx_patients_per_code",
        "expense_model",
        "patient_segments",
        "readmission_risk_model",
        "similar_patients",
        "treatment_suggestions",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(JOBS[job](spark, empty)) == []


@pytest.mark.parametrize(
    ("job", "constant"), [("expense_model", 0.01), ("readmission_risk_model", 0.5)]
)
def test_model_without_training_data_predicts_constant_and_reports_untrained(
    spark, tmp_path, output, job, constant
):
    encounter = {
        "id": "e",
        "patient": "0",
        "encounterclass": "inpatient",
        "start_time": utc_datetime("2024-01-01"),
    }
    data_dir = made_up.write_tables(
        tmp_path / "in",
        patients=[{"id": "0"}],
        encounters=[{**encounter, "stop_time": utc_datetime("2024-01-02")}],
    )
    assert [row[-1] for row in collect_rows(JOBS[job](spark, data_dir, output))] == [
        pytest.approx(constant)
    ]
    assert read_report(output)["trained"] is False


def test_risk_is_valid_probability_without_positive_training_labels(spark, tmp_path):
    encounters = [
        {
            "id": day,
            "patient": day,
            "encounterclass": "inpatient",
            "start_time": utc_datetime(day),
            "stop_time": utc_datetime(day),
        }
        for day in ("2020-01-01", "2024-01-01")
    ]
    (prediction,) = models.readmission_risk_model(
        spark, made_up.write_tables(tmp_path, encounters=encounters)
    ).collect()
    assert 0 <= prediction.risk < 0.5


def test_identical_patients_form_one_segment(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, patients=[{"id": "a"}, {"id": "b"}])
    assert [
        row.segment for row in models.patient_segments(spark, data_dir).collect()
    ] == [0, 0]
