"""Split, merge, publish and summarize the resource tables by patient."""

from chartloom.plans.records.appending import append_to_merged_records
from chartloom.plans.records.auditing import audit_merged_records
from chartloom.plans.records.merging import (
    medication_search,
    merge_patient_records,
    patient_chart_lookup,
)
from chartloom.plans.records.publishing import (
    adhoc_patient_sql,
    publish_and_query_utilization,
    query_patient_table,
)
from chartloom.plans.records.summaries import (
    clinical_record_counts,
    healthcare_summary,
    patient_demographics,
    patient_resource_manifest,
    procedures_by_cost_group,
)

__all__ = [
    "adhoc_patient_sql",
    "append_to_merged_records",
    "audit_merged_records",
    "clinical_record_counts",
    "healthcare_summary",
    "medication_search",
    "merge_patient_records",
    "patient_chart_lookup",
    "patient_demographics",
    "patient_resource_manifest",
    "procedures_by_cost_group",
    "publish_and_query_utilization",
    "query_patient_table",
]
