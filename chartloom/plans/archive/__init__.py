"""Jobs for the patient archive, where each patient has a folder containing a merged CSV file with its own header."""

from chartloom.plans.archive.custom_audit import audit_custom_queries
from chartloom.plans.archive.reading import (
    adhoc_archive_sql,
    archive_utilization,
    read_merged_files,
    search_patient_files,
)
from chartloom.plans.archive.scripting import (
    column_type_drift,
    export_sql_script,
    patient_column_types,
    sql_name_collisions,
)
from chartloom.plans.archive.unmerging import unmerge_patient_files
from chartloom.plans.archive.upkeep import (
    backup_drift_check,
    leftover_files,
    resume_folder_merge,
)

__all__ = [
    "adhoc_archive_sql",
    "archive_utilization",
    "audit_custom_queries",
    "backup_drift_check",
    "column_type_drift",
    "export_sql_script",
    "leftover_files",
    "patient_column_types",
    "read_merged_files",
    "resume_folder_merge",
    "search_patient_files",
    "sql_name_collisions",
    "unmerge_patient_files",
]
