"""Population-level statistics on conditions, treatments, prevention, reference ranges and referrals."""

from chartloom.plans.population.care import (
    allergy_reaction_summary,
    immunization_coverage,
    provider_referral_rank,
    treatments_by_condition,
)
from chartloom.plans.population.conditions import (
    comorbidity_pairs,
    condition_prevalence,
    frequent_condition_sets,
    similar_patients,
    survival_after_diagnosis,
)
from chartloom.plans.population.sketches import (
    approx_observation_percentiles,
    approx_patients_per_code,
)

__all__ = [
    "allergy_reaction_summary",
    "approx_observation_percentiles",
    "approx_patients_per_code",
    "comorbidity_pairs",
    "condition_prevalence",
    "frequent_condition_sets",
    "immunization_coverage",
    "provider_referral_rank",
    "similar_patients",
    "survival_after_diagnosis",
    "treatments_by_condition",
]
