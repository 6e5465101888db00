"""Journal generation, control totals, journal file exports and ledger posting."""

from tieout.plans.ledger.accruals import missing_invoice_accrual
from tieout.plans.ledger.closing import (
    late_file_journal_corrections,
    ledger_trial_balance,
    month_end_close,
)
from tieout.plans.ledger.life import life_journal

__all__ = [
    "late_file_journal_corrections",
    "ledger_trial_balance",
    "life_journal",
    "missing_invoice_accrual",
    "month_end_close",
]
