"""Jobs that process delivered CSV exports (``<batch>/<resource>.csv``). Headers and data quality vary by clinic."""

from chartloom.plans.deliveries.building import build_records_from_deliveries
from chartloom.plans.deliveries.headers import (
    detect_patient_keys,
    prefix_resource_files,
)
from chartloom.plans.deliveries.loading import (
    ingest_observation_files,
    load_resource_catalog,
)
from chartloom.plans.deliveries.merging import merge_any_resources
from chartloom.plans.deliveries.patients import (
    patient_address_history,
    upsert_patient_updates,
)

__all__ = [
    "build_records_from_deliveries",
    "detect_patient_keys",
    "ingest_observation_files",
    "load_resource_catalog",
    "merge_any_resources",
    "patient_address_history",
    "prefix_resource_files",
    "upsert_patient_updates",
]
