"""Billing ledger and insurance coverage jobs: outstanding balances, charges by payer and revenue."""

from chartloom.plans.billing.expenses import cost_concentration
from chartloom.plans.billing.insurance import charges_by_payer, coverage_gaps
from chartloom.plans.billing.ledger import (
    claim_balances,
    facility_revenue_rollup,
    patient_running_balance,
    transfer_reconciliation,
)
from chartloom.plans.billing.payers import payer_summary

__all__ = [
    "charges_by_payer",
    "claim_balances",
    "cost_concentration",
    "coverage_gaps",
    "facility_revenue_rollup",
    "patient_running_balance",
    "payer_summary",
    "transfer_reconciliation",
]
