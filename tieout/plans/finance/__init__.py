"""Benefit cost reports: month over month, by division, by employee and at renewal."""

from tieout.plans.finance.costs import (
    annual_benefit_statement,
    org_cost_rollup,
    rate_renewal_impact,
)
from tieout.plans.finance.invoices import (
    invoice_bridge,
    life_amount_due,
    premium_lag_triangle,
)

__all__ = [
    "annual_benefit_statement",
    "invoice_bridge",
    "life_amount_due",
    "org_cost_rollup",
    "premium_lag_triangle",
    "rate_renewal_impact",
]
