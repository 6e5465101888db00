"""Approximate aggregates and samples across all employers, computed in bounded memory."""

from tieout.plans.estimates.sampling import monetary_unit_sample
from tieout.plans.estimates.sketches import (
    approx_covered_members,
    approx_frequent_variances,
    approx_variance_quantiles,
)

__all__ = [
    "approx_covered_members",
    "approx_frequent_variances",
    "approx_variance_quantiles",
    "monetary_unit_sample",
]
