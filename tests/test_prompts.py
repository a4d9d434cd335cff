"""Test natural-language prompts. All questions, patients and drugs are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from chartloom.plans.clinical import answer_doctor_prompt, answer_doctor_prompts
from tests.support import brute_force, made_up
from tests.support.compare import assert_same_rows, read_parquet_records
from tests.support.made_up import utc_datetime


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    calmex = {"description": "Calmex 5 mg", "reasondescription": "Chronic migraine"}
    return made_up.write_tables(
        tmp_path_factory.mktemp("clinic"),
        patients=[
            {"id": "mrn-1", "first_name": "Adä", "last_name": "O'Byrne"},
            {
                "id": "mrn-12",
                "first_name": "Bo",
                "last_name": "Lind",
                "birthdate": date(1970, 1, 1),
            },
            {"id": "mrn-3", "first_name": "Bo", "last_name": "Lind"},
        ],
        medications=[
            {
                "patient": "mrn-1",
                **calmex,
                "start_time": utc_datetime("2024-05-01"),
                "stop_time": utc_datetime("2025-01-01"),
            },
            {
                "patient": "mrn-1",
                **calmex,
                "start_time": utc_datetime("2021-01-01"),
                "stop_time": utc_datetime("2021-02-01"),
            },
            {
                "patient": "mrn-1",
                "description": "Tussol",
                "reasondescription": "Chronic cough",
            },
            {"patient": "mrn-12", **calmex},
            {"patient": "unlisted", **calmex},
        ],
        procedures=[
            {
                "patient": "mrn-12",
                "description": "Head scan",
                "reasondescription": "Chronic migraine",
            }
        ],
        allergies=[{"patient": "mrn-12", "description": "Birch pollen"}],
        conditions=[{"patient": "mrn-1", "description": "Chronic cough"}],
    )


CALMEX = "Calmex 5 mg"
TUSSOL = "Tussol"
SCAN = "Head scan"

EXPECTED_CITATIONS = {
    "What treatments has patient mrn-12 had?": {("mrn-12", CALMEX), ("mrn-12", SCAN)},
    "Summarize the treatments of Bo Lind": {("mrn-12", CALMEX), ("mrn-12", SCAN)},
    "Show Bo Lind's allergies": {("mrn-12", "Birch pollen")},
    "Which drugs were given for chronic MIGRAINE?": {
        ("mrn-1", CALMEX),
        ("mrn-12", CALMEX),
    },
    "What was given for chronic": {
        ("mrn-1", CALMEX),
        ("mrn-1", TUSSOL),
        ("mrn-12", CALMEX),
        ("mrn-12", SCAN),
    },
    "Who was diagnosed with a cough?": {("mrn-1", "Chronic cough")},
    " HOW was  patient MRN-1 treated for a cough . ": {("mrn-1", TUSSOL)},
    "Who currently takes Tussol?": {("mrn-1", TUSSOL)},
    "Who was prescribed Calmex in 2024?": {("mrn-1", CALMEX)},
    "Was Bo Lind ever treated with scan?": {("mrn-12", SCAN)},
    "What medications is Adä O'Byrne currently taking?": {("mrn-1", TUSSOL)},
    "Who was never prescribed Tussol?": {("mrn-12", None), ("mrn-3", None)},
    "Which patients were not prescribed calmex in 2021": {
        ("mrn-12", None),
        ("mrn-3", None),
    },
    "Who is not currently taking Calmex?": {("mrn-1", None), ("mrn-3", None)},
    "When was Bo Lind born?": {("mrn-12", "Birth date"), ("mrn-3", "Birth date")},
}

UNANSWERABLE_PROMPTS = {
    "What was given for gout?": "unknown_topic",
    "Who was never prescribed Tusol?": "unknown_topic",
    "Who was prescribed %?": "unknown_topic",
    "Was Bo Lind prescribed Calmex before 2020?": "unknown_topic",
    "What did Bo Lynd take for chronic migraine?": "unknown_patient",
    "What did patient mrn-99 take for chronic migraine?": "unknown_patient",
    "Was Bo Lind never prescribed Calmex?": "unknown_patient",
    "Was Bo Lind prescribed Tussol?": "nothing_on_record",
    "List the insurance periods of patient mrn-1 in 2020": "nothing_on_record",
    "What does Nobody Known take?": "not_understood",
    "Who wasn't prescribed Calmex?": "not_understood",
    "": "not_understood",
    None: "not_understood",
}


@pytest.fixture(scope="module")
def answers_to(spark, clinic):
    questions = [*EXPECTED_CITATIONS, *UNANSWERABLE_PROMPTS]
    rows = answer_doctor_prompts(
        spark,
        made_up.write_prompts(Path(clinic), questions, utc_datetime("2025-01-01")),
    ).collect()
    return {
        question: [row for row in rows if row.prompt_id == n]
        for n, question in enumerate(questions)
    }


@pytest.mark.parametrize(("prompt", "cited"), EXPECTED_CITATIONS.items())
def test_prompt_filters_by_patient_resource_and_topic(answers_to, prompt, cited):
    assert_same_rows(
        [(r.status, r.patient_id, r.item) for r in answers_to[prompt]],
        [("answered", *c) for c in cited],
    )


@pytest.mark.parametrize(("prompt", "status"), UNANSWERABLE_PROMPTS.items())
def test_unanswerable_prompt_returns_status_and_explanation(answers_to, prompt, status):
    (row,) = answers_to[prompt]
    assert (row.status, row.patient_id) == (status, None) and row.answer


def test_empty_tables_return_status_row_without_citation(spark, empty):
    assert [
        (row.status, row.patient_id)
        for row in answer_doctor_prompt(spark, empty).collect()
    ] == [("unknown_topic", None)]
    assert (
        answer_doctor_prompts(
            spark, made_up.write_prompts(Path(empty), [], utc_datetime("2025-01-01"))
        ).collect()
        == []
    )


def test_formats_answers_for_birth_dates_and_negated_prompts(answers_to):
    assert sorted(row.answer for row in answers_to["When was Bo Lind born?"]) == [
        "Bo Lind (mrn-12): born on 1970-01-01 [patients, line 2].",
        "Bo Lind (mrn-3): no birth date is on record [patients, line 3].",
    ]
    negative_answers = {
        row.answer for row in answers_to["Who is not currently taking Calmex?"]
    }
    assert (
        "Bo Lind (mrn-3): no current medications on record mention calmex."
        in negative_answers
    )


def test_every_sample_prompt_is_answered_or_declined(spark, sample):
    prompts = read_parquet_records(sample, "doctor_prompts")
    answers = answer_doctor_prompts(spark, sample).collect()
    assert {row.prompt_id for row in answers} == {
        prompt["prompt_id"] for prompt in prompts
    }
    assert len(
        {row.prompt_id for row in answers if row.status == "answered"}
    ) > 0.6 * len(prompts)

    def get_patient_ids(question):
        prompt_ids = {
            p["prompt_id"]
            for p in prompts
            if (p["question"] or "").lower().strip(" ?.") == question
        }
        return {row.patient_id for row in answers if row.prompt_id in prompt_ids}

    cohort = brute_force.slices(sample, ["medications"])
    prescriptions = [
        row for tables in cohort.values() for row in tables.get("medications", ())
    ]
    insulin_rows = [
        row for row in prescriptions if "insulin" in (row["description"] or "").lower()
    ]
    assert get_patient_ids("who was prescribed insulin") == {
        row["patient"] for row in insulin_rows
    }
    assert get_patient_ids("who was never prescribed insulin") == cohort.keys() - {
        row["patient"] for row in insulin_rows
    }
    patient_ids_2024 = {
        row["patient"]
        for row in insulin_rows
        if row["start_time"] and row["start_time"].year == 2024
    }
    assert (
        get_patient_ids("who was prescribed insulin in 2024")
        == patient_ids_2024
        != set()
    )


def test_answer_is_formatted_as_sentence_with_citation(spark, clinic):
    (row,) = answer_doctor_prompt(
        spark, clinic, "What was Adä O'Byrne prescribed for migraine?"
    ).collect()
    assert row.answer == (
        "Adä O'Byrne (mrn-1): Calmex 5 mg for Chronic migraine is on record 2 times, last on 2024-05-01"
        " [medications, line 1]."
    )


def test_citations_reference_source_rows_for_same_patient(spark, sample):
    answers = answer_doctor_prompt(spark, sample).collect()
    assert {row.reason.lower().strip() for row in answers} == {
        "chronic sugar imbalance"
    }
    for resource in {row.resource for row in answers}:
        source = {
            (r["line_no"], r["patient"], r["description"])
            for r in read_parquet_records(sample, f"ehr_{resource}")
        }
        assert {
            (row.cited_line_no, row.patient_id, row.item)
            for row in answers
            if row.resource == resource
        } <= source
