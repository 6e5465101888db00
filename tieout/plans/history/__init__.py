"""Employee and enrollment history derived from monthly HR snapshots."""

from tieout.plans.history.employees import employee_history_merge
from tieout.plans.history.enrollment import enrollment_billing_lag, enrollment_spans

__all__ = ["employee_history_merge", "enrollment_billing_lag", "enrollment_spans"]
