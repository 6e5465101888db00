"""Workbook ingestion: parsing, validation and loading into landing tables."""

from tieout.plans.intake.drifting import (
    census_schema_drift_merge,
    extract_schema_drift_merge,
)
from tieout.plans.intake.landing import inbox_landing, payroll_workbook_upsert
from tieout.plans.intake.scanning import workbook_scan
from tieout.plans.intake.validation import workbook_validation

__all__ = [
    "census_schema_drift_merge",
    "extract_schema_drift_merge",
    "inbox_landing",
    "payroll_workbook_upsert",
    "workbook_scan",
    "workbook_validation",
]
