"""End-to-end medical, vision and life runs, each processing all employers at once.

The runs read XLSX files from `input_dir/<employer_id>/<yyyy-MM>/<file_kind>/`, or from the
`inbox_workbooks` table if `input_dir` is omitted. Settings, rates and the crosswalk come from
`data`. Each scope's files are written to its own folder under `output_dir`, where a rerun
overwrites them and retires stale files. A scope with an invalid or missing workbook is reported in
`runs/<benefit>`. Neither such a scope nor a file outside any scope's folder affects other scopes.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tieout.functions.totals import (
    weighted_count,
    weighted_sum,
    sum_money,
    count_rows_and_issues,
)
from tieout.operators.columns import union_by_name
from tieout.operators.ordering import order_by_member
from tieout.plans.audits.life import COVERAGE_AUDIT, LONG_BILL, reconcile_life
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.audits.tiered import unmatched_subscribers
from tieout.plans.intake.landing import read_crosswalk
from tieout.plans.intake.scanning import scan_inbox
from tieout.plans.ledger.exports import compute_results, write_packs
from tieout.plans.ledger.journals import DEFAULT_RUN_DATE
from tieout.plans.loads.life import find_invalid_premiums
from tieout.plans.loads.vision import find_invalid_amounts
from tieout.plans.runs.delivery import Delivery, required_kinds, records_folder
from tieout.profiles import DEFAULT_PROFILES, Profile, Profiles
from tieout.schemas import SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sinks.register import FileRegister
from tieout.sinks.reports import export_reports, table_pack, write_journal_csv
from tieout.sources.tables import Data, Tables, open_tables
from tieout.sources.workbooks import INBOX_PATTERN
from tieout.workspace import new_temp_path, materialize

# Per-scope metrics, and the file manifest and findings tables keyed by name.
CarrierResult = tuple[list[DataFrame], dict[str, DataFrame]]


def medical_reconciliation_run(
    spark: SparkSession,
    data: Data,
    input_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    month_label: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Reconcile medical workbooks into a journal CSV and audit workbooks; report on each scope.

    Each scope requires its invoice and all three HR extracts. Its summary row contains the audit
    row and issue counts, the journal's debit total and whether the shares sum to the bill.
    """
    delivery = _load_delivery(
        open_tables(spark, data), profiles.medical, input_dir, output_dir
    )
    return delivery.finish(*process_tiered(delivery, run_date, month_label))


def vision_reconciliation_run(
    spark: SparkSession,
    data: Data,
    input_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    month_label: str | None = None,
    crosswalk_pattern: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Reconcile vision workbooks into a journal CSV and audit workbooks; report on each scope.

    Lines with unparseable amounts and names missing from the crosswalk are recorded for follow-up.
    If `crosswalk_pattern` is set, the crosswalk is read from workbooks in `<employer_id>` folders.
    """
    settings = open_tables(spark, data)
    if crosswalk_pattern:
        settings = settings.replacing(
            subscriber_crosswalk=read_crosswalk(spark, crosswalk_pattern)
        )
    delivery = _load_delivery(settings, profiles.vision, input_dir, output_dir)
    return delivery.finish(*process_vision(delivery, run_date, month_label))


def life_reconciliation_run(
    spark: SparkSession,
    data: Data,
    input_dir: str | None = None,
    output_dir: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Reconcile life workbooks into long-format bill and audit workbooks; report on each scope.

    Each scope requires its carrier report, employee list and payroll. Non-numeric premium cells are
    recorded for follow-up.
    """
    delivery = _load_delivery(
        open_tables(spark, data), profiles.life, input_dir, output_dir
    )
    return delivery.finish(*process_life(delivery))


def process_tiered(
    delivery: Delivery, run_date: dt.date, month_label: str | None
) -> CarrierResult:
    """Audit and post a medical or vision delivery, and write each invoice's three output files."""
    tables = delivery.tables.narrowed(["rate_cards"], delivery.if_done)
    results = compute_results(
        Reconciliation(tables, delivery.profile), run_date, month_label
    )
    invoices = delivery.invoices
    output_dir = delivery.output_dir
    manifests = run_concurrently(
        tables.spark,
        lambda: write_journal_csv(results.journal, invoices, output_dir, month_label),
        lambda: write_packs(
            results, invoices, [delivery.profile], output_dir, month_label
        ),
    )
    metrics = [
        results.bill_audit.groupBy(*SCOPE_KEYS).agg(*count_rows_and_issues("audit")),
        results.enrollment_audit.groupBy(*SCOPE_KEYS).agg(
            *count_rows_and_issues("enrollment")
        ),
        results.journal.groupBy(*SCOPE_KEYS).agg(
            count("*").alias("journal_rows"), debit_total()
        ),
        results.totals.select(*SCOPE_KEYS, "message"),
    ]
    return metrics, {"files": union_by_name(*manifests)}


def process_vision(
    delivery: Delivery, run_date: dt.date, month_label: str | None
) -> CarrierResult:
    """Run `process_tiered` and add unmatched names and invalid amounts to its findings."""
    tables = delivery.tables
    (metrics, findings), unmatched = run_concurrently(
        tables.spark,
        lambda: process_tiered(delivery, run_date, month_label),
        lambda: materialize(unmatched_subscribers(tables.spark, tables)),
    )
    metrics.append(
        unmatched.groupBy(*SCOPE_KEYS).agg(count("*").alias("unmatched_names"))
    )
    quarantine = find_invalid_amounts(tables["vision_sheets"])
    return metrics, findings | {"unmatched_names": unmatched, "quarantine": quarantine}


def process_life(delivery: Delivery) -> CarrierResult:
    """Audit a life delivery, and write each scope's two workbooks."""
    long_bill, audit = reconcile_life(delivery.tables, delivery.profile)
    packs = [
        table_pack(LONG_BILL, delivery.done, order_by_member(long_bill)),
        table_pack(COVERAGE_AUDIT, delivery.done, order_by_member(audit)),
    ]
    register = FileRegister(
        delivery.output_dir, "life_packs", delivery.invoices.select(*SCOPE_KEYS)
    )
    bill_aggs = weighted_count().alias("bill_rows"), weighted_sum("invoice_sum").alias(
        "bill_total"
    )
    audit_aggs = *count_rows_and_issues("audit"), weighted_sum("payroll_total").alias(
        "deducted_total"
    )
    metrics = [
        long_bill.groupBy(*SCOPE_KEYS).agg(*bill_aggs),
        audit.groupBy(*SCOPE_KEYS).agg(*audit_aggs),
    ]
    quarantine = find_invalid_premiums(delivery.tables["life_sheets"])
    return metrics, {"files": export_reports(packs, register), "quarantine": quarantine}


def debit_total() -> Column:
    """Return an aggregate expression that sums a journal's debits."""
    return sum_money("amount", "entry_type = 'D'").alias("debit_total")


def _load_delivery(
    settings: Tables, profile: Profile, input_dir: str | None, output_dir: str | None
) -> Delivery:
    output_dir = output_dir or new_temp_path(settings.spark, f"{profile.benefit}-run")
    pattern = input_dir and f"{input_dir}/{INBOX_PATTERN}"
    file_kinds = required_kinds(profile)
    scanned = scan_inbox(
        settings, pattern, file_kinds, records_folder(output_dir, profile)
    )
    return Delivery(settings, profile, materialize(scanned, "file_kind"), output_dir)
