"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files that have landed since its last run, stops, and returns its table.
Rerun it with the same `output_dir` to resume: that directory holds both the tables and the
streaming checkpoint. `files_per_batch` limits the number of files per micro-batch.

Files can arrive weeks late and must still be processed, so no stream has a watermark. Results
don't depend on arrival order, batch boundaries or restarts.
"""

from tieout.streaming.arrivals import (
    stream_close_readiness,
    stream_late_arrivals,
    stream_workbook_intake,
)
from tieout.streaming.employees import stream_employee_upsert
from tieout.streaming.invoices import (
    stream_bill_payroll_match,
    stream_invoice_totals,
    stream_journal_posting,
)

__all__ = [
    "stream_bill_payroll_match",
    "stream_close_readiness",
    "stream_employee_upsert",
    "stream_invoice_totals",
    "stream_journal_posting",
    "stream_late_arrivals",
    "stream_workbook_intake",
]
