"""Data quality checks that detect issues in the resource tables before they cause incorrect counts or data loss."""

from chartloom.plans.quality.duplicates import (
    duplicate_patient_clusters,
    remove_repeated_rows,
)
from chartloom.plans.quality.integrity import (
    cohort_exclusion_report,
    date_plausibility_check,
    encounter_link_check,
)
from chartloom.plans.quality.profiles import (
    approx_heavy_patients,
    code_dictionary,
    column_fill_profile,
)

__all__ = [
    "approx_heavy_patients",
    "code_dictionary",
    "cohort_exclusion_report",
    "column_fill_profile",
    "date_plausibility_check",
    "duplicate_patient_clusters",
    "encounter_link_check",
    "remove_repeated_rows",
]
