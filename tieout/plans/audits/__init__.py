"""Audits that reconcile invoice lines and enrollments both ways, assigning each a status."""

from tieout.plans.audits.tiered import (
    medical_bill_audit,
    medical_enrollment_audit,
    medical_premium_split,
    unmatched_subscribers,
    vision_bill_audit,
    vision_enrollment_audit,
    vision_premium_split,
)
from tieout.plans.audits.trials import profile_change_impact

__all__ = [
    "medical_bill_audit",
    "medical_enrollment_audit",
    "medical_premium_split",
    "profile_change_impact",
    "unmatched_subscribers",
    "vision_bill_audit",
    "vision_enrollment_audit",
    "vision_premium_split",
]
