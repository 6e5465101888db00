"""Post-audit variance analysis: where bill, payroll and enrollment differ, for how long, and why."""

from tieout.plans.variances.causes import variance_root_causes
from tieout.plans.variances.coverage import (
    billed_not_enrolled,
    deducted_not_billed,
    deduction_enrollment_audit,
    double_coverage,
)
from tieout.plans.variances.leavers import (
    cobra_roster,
    leavers_still_billed,
    terminated_premium_recovery,
)
from tieout.plans.variances.members import (
    employee_share_arrears,
    issue_streaks,
    member_variance,
    top_variances,
)
from tieout.plans.variances.pricing import (
    billed_rate_check,
    life_adjustment_audit,
    retro_credit_matching,
    rounding_override_candidates,
)
from tieout.plans.variances.review import review_note_carry_forward, verdict_rollup
from tieout.plans.variances.slips import mistyped_ssn_pairing

__all__ = [
    "billed_not_enrolled",
    "billed_rate_check",
    "cobra_roster",
    "deducted_not_billed",
    "deduction_enrollment_audit",
    "double_coverage",
    "employee_share_arrears",
    "issue_streaks",
    "leavers_still_billed",
    "life_adjustment_audit",
    "member_variance",
    "mistyped_ssn_pairing",
    "retro_credit_matching",
    "review_note_carry_forward",
    "rounding_override_candidates",
    "terminated_premium_recovery",
    "top_variances",
    "variance_root_causes",
    "verdict_rollup",
]
