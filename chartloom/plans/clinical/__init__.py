"""Patient-level clinical queries: timelines, encounters, measurements and medications."""

from chartloom.plans.clinical.charts import (
    active_problems_and_medications,
    patient_timeline,
    record_keyword_search,
)
from chartloom.plans.clinical.encounters import (
    daily_inpatient_census,
    encounter_rollup,
    readmissions_30_days,
)
from chartloom.plans.clinical.measurements import (
    observation_statistics,
    observation_trends,
    vitals_per_encounter,
)
from chartloom.plans.clinical.medication import (
    allergy_medication_conflicts,
    concurrent_medication_pairs,
    insulin_monitoring_gaps,
    insulin_sugar_response,
    medication_eras,
)
from chartloom.plans.clinical.prompts import answer_doctor_prompt, answer_doctor_prompts

__all__ = [
    "active_problems_and_medications",
    "allergy_medication_conflicts",
    "answer_doctor_prompt",
    "answer_doctor_prompts",
    "concurrent_medication_pairs",
    "daily_inpatient_census",
    "encounter_rollup",
    "insulin_monitoring_gaps",
    "insulin_sugar_response",
    "medication_eras",
    "observation_statistics",
    "observation_trends",
    "patient_timeline",
    "readmissions_30_days",
    "record_keyword_search",
    "vitals_per_encounter",
]
