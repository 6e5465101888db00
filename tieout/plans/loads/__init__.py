"""Transform landed files into cleaned records, with one load job per extract and invoice type."""

from tieout.plans.loads.extracts import census_load, employee_master_load, payroll_load
from tieout.plans.loads.life import life_report_load
from tieout.plans.loads.medical import medical_invoice_load
from tieout.plans.loads.vision import vision_invoice_load

__all__ = [
    "census_load",
    "employee_master_load",
    "life_report_load",
    "medical_invoice_load",
    "payroll_load",
    "vision_invoice_load",
]
