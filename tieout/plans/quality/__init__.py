"""Data quality checks for input and configuration errors that an audit would hide or misreport."""

from tieout.plans.quality.extracts import (
    extract_column_profile,
    missing_input_report,
    payroll_row_validation,
    resent_payroll_diff,
    unmapped_code_report,
)
from tieout.plans.quality.postings import (
    cobra_signal_conflicts,
    journal_inflation_report,
    off_card_premiums,
    rate_card_check,
)

__all__ = [
    "cobra_signal_conflicts",
    "extract_column_profile",
    "journal_inflation_report",
    "missing_input_report",
    "off_card_premiums",
    "payroll_row_validation",
    "rate_card_check",
    "resent_payroll_diff",
    "unmapped_code_report",
]
