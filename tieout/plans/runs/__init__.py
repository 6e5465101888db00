"""End-to-end monthly carrier jobs that read workbooks and write journals and audit workbooks."""

from tieout.plans.runs.carriers import (
    life_reconciliation_run,
    medical_reconciliation_run,
    vision_reconciliation_run,
)
from tieout.plans.runs.drop_folder import drop_folder_run

__all__ = [
    "life_reconciliation_run",
    "medical_reconciliation_run",
    "vision_reconciliation_run",
]
