"""Boundary condition tests with hand-computed expected results. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from chartloom.plans import billing, clinical, population, records
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import utc_datetime


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on only the given input rows."""
    return lambda job, **tables: job(spark, made_up.write_tables(tmp_path, **tables))


def make_period_row(start, stop, **extra_fields):
    return {
        "patient": "a",
        "start_time": utc_datetime(start),
        "stop_time": stop and utc_datetime(stop),
        **extra_fields,
    }


def make_inpatient_encounter(encounter_id, start, stop):
    return make_period_row(
        start, stop, id=encounter_id, encounterclass="inpatient", organization="h"
    )


def make_coverage_period(start, end, payer):
    return {
        "patient": "a",
        "start_date": utc_datetime(start),
        "end_date": end and utc_datetime(end),
        "payer": payer,
    }


def test_grouping_by_cost_columns_splits_patient_procedures(run):
    groups_df = run(
        records.procedures_by_cost_group,
        patients=[{"id": "a", "healthcare_expenses": 9.5, "healthcare_coverage": 0.0}],
        procedures=[{"patient": "a", "code": code} for code in "123"],
        observations=[{"patient": "a"}] * 5,
    )
    assert_same_rows(groups_df, [("a", 9.5, 0.0, 1, 1), ("a", None, None, 4, 2)])


def test_readmission_starts_after_discharge_and_within_30_days(run):
    encounters = [
        make_inpatient_encounter("first", "2024-01-01", "2024-01-02"),
        make_inpatient_encounter("transfer", "2024-01-02", "2024-01-02"),
        make_inpatient_encounter("back", "2024-02-01", "2024-03-01"),
        make_inpatient_encounter("open", "2024-03-31 00:00:01", None),
    ]
    readmissions_df = run(clinical.readmissions_30_days, encounters=encounters)
    expected = [
        ("first", "back", True),
        ("transfer", "back", True),
        ("back", "open", False),
    ]
    assert_same_rows(
        readmissions_df.select("encounter_id", "next_encounter_id", "readmitted"),
        expected,
    )


def test_census_counts_stays_and_distinct_patients_at_midnight(run):
    encounters = [
        make_inpatient_encounter("ends at midnight", "2025-12-29", "2025-12-31"),
        make_inpatient_encounter("still open", "2025-12-29 00:00:01", None),
        make_inpatient_encounter("day case", "2025-06-01 08:00", "2025-06-01 20:00"),
    ]
    expected = [
        ("h", date(2025, 12, day), count, 1)
        for day, count in [(29, 1), (30, 2), (31, 1)]
    ]
    assert_same_rows(
        run(clinical.daily_inpatient_census, encounters=encounters), expected
    )


def test_gap_of_exactly_30_days_continues_medication_era(run):
    intervals = [
        ("2024-01-01", "2024-01-02"),
        ("2024-02-01", "2024-03-01"),
        ("2024-03-31 00:00:01", None),
    ]
    eras_df = run(
        clinical.medication_eras,
        medications=[make_period_row(*interval, code="x") for interval in intervals],
    )
    assert_same_rows(
        eras_df.select("era_end", "prescriptions"),
        [(utc_datetime("2024-03-01"), 2), (None, 1)],
    )


def test_adjacent_medication_periods_are_not_concurrent(run):
    medications = [
        make_period_row("2024-01-01", "2024-02-01", code="x"),
        make_period_row("2024-02-01", None, code="y"),
        make_period_row("2030-01-01", "2030-01-02", code="z"),
    ]
    assert_same_rows(
        run(clinical.concurrent_medication_pairs, medications=medications),
        [("y", "z", 1, utc_datetime("2030-01-01"))],
    )


def test_monitoring_gaps_list_living_patients_not_tested_within_year(run):
    test_times = {
        "before": "2024-12-31 23:59:59",
        "within": "2025-01-01",
        "after": "2026-01-01",
    }
    gaps_df = run(
        clinical.insulin_monitoring_gaps,
        patients=[
            *({"id": patient_id} for patient_id in test_times),
            {"id": "died", "deathdate": date(2025, 5, 5)},
        ],
        medications=[
            make_period_row(
                "2020-01-01", None, patient=patient_id, description="INSULIN"
            )
            for patient_id in [*test_times, "died"]
        ],
        observations=[
            {"patient": patient_id, "code": "5201-6", "obs_time": utc_datetime(time)}
            for patient_id, time in test_times.items()
        ],
        encounters=[
            make_period_row(f"{year}-01-01", None, patient="before", provider=year)
            for year in ("2023", "2026")
        ],
    )
    expected = [
        ("before", utc_datetime(test_times["before"]), "2023"),
        ("after", None, None),
    ]
    assert_same_rows(gaps_df.drop("last_insulin_start"), expected)


def test_outer_coverage_period_resumes_after_nested_period_ends(run):
    periods = [
        make_coverage_period("2021-01-01", "2024-01-01", "outer"),
        make_coverage_period("2022-01-01", "2023-01-01", "inner"),
    ]
    charge = {"patientid": "a", "txn_type": "CHARGE", "amount": 0.1}
    charges = [
        {**charge, "fromdate": utc_datetime(f"{year}-01-01")}
        for year in range(2021, 2025)
    ] * 3
    totals_df = run(
        billing.charges_by_payer, payer_transitions=periods, claims_transactions=charges
    )
    payer_by_year = {2021: "outer", 2022: "inner", 2023: "outer", 2024: "uncovered"}
    assert_same_rows(
        totals_df,
        [(payer, year, 3, 1, Decimal("0.30")) for year, payer in payer_by_year.items()],
    )


def test_nested_and_adjacent_periods_have_no_coverage_gap(run):
    intervals = [
        ("2021-01-01", "2022-01-01"),
        ("2021-02-01", "2021-03-01"),
        ("2022-01-01", "2023-01-01"),
    ]
    periods = [
        make_coverage_period(*interval, "p")
        for interval in [*intervals, ("2023-01-01 12:00", None)]
    ]
    gaps_df = run(billing.coverage_gaps, payer_transitions=periods)
    assert_same_rows(
        gaps_df,
        [("a", utc_datetime("2023-01-01"), utc_datetime("2023-01-01 12:00"), 0.5)],
    )


def test_censored_patients_are_removed_from_risk_set(run):
    diagnosis_and_death_days = {
        "a": (1, 3),
        "b": (26, None),
        "c": (1, 11),
        "d": (1, 11),
    }
    survival_df = run(
        population.survival_after_diagnosis,
        patients=[
            {"id": patient_id, "deathdate": death_day and date(2025, 12, death_day)}
            for patient_id, (_, death_day) in diagnosis_and_death_days.items()
        ],
        conditions=[
            {
                "patient": patient_id,
                "code": "x",
                "start_date": date(2025, 12, diagnosis_day),
            }
            for patient_id, (diagnosis_day, _) in diagnosis_and_death_days.items()
        ],
    )
    assert_same_rows(survival_df, [("x", 2, 4, 1, 0.75), ("x", 10, 2, 2, 0.0)])
