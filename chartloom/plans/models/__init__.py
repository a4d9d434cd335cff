"""Jobs that train models on Spark, save and reload them for inference, and evaluate them on held-out data."""

from chartloom.plans.models.readmission import readmission_risk_model
from chartloom.plans.models.treatment import treatment_suggestions
from chartloom.plans.models.utilization import expense_model, patient_segments

__all__ = [
    "expense_model",
    "patient_segments",
    "readmission_risk_model",
    "treatment_suggestions",
]
