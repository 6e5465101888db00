"""Monthly run for all three carriers, reading one folder of mixed workbooks per scope."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from tieout.functions.text import string_array_literal
from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.plans.intake.landing import land_crosswalk
from tieout.plans.intake.scanning import report_unrecognized_files
from tieout.plans.ledger.journals import DEFAULT_RUN_DATE
from tieout.plans.ledger.life import post_life_premiums, unposted_scopes
from tieout.plans.runs.carriers import (
    debit_total,
    process_life,
    process_tiered,
    process_vision,
)
from tieout.plans.runs.delivery import Delivery
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import INVOICE_KEYS, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sinks.reports import write_journal_csv
from tieout.sources.tables import Data, open_tables
from tieout.sources.workbooks import WorkbookFiles, scan_workbooks, worksheet_rows
from tieout.workspace import new_temp_path, materialize

# Default file name pattern for each workbook kind (case-sensitive).
NAME_PATTERNS = {
    "employee": "_employees*.xlsx",
    "census": "_census*.xlsx",
    "payroll": "_payroll*.xlsx",
    "medical": "medical bill*.xlsx",
    "vision": "vision_bill*.xlsx",
    "life": "life_bill*.xlsx",
    "crosswalk": "_Subscriber_Name.xlsx",
}
_SUMMARY_METRICS = ("audit_rows", "audit_issues", "debit_total")


def drop_folder_run(
    spark: SparkSession,
    data: Data,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    month_label: str | None = None,
    name_patterns: dict | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Reconcile and post all three carriers from one folder per scope, matching workbooks by name.

    A scope's files, including its crosswalk, are read from `input_dir/<employer_id>/<yyyy-MM>/` and
    parsed once for all benefits. `name_patterns` overrides the default pattern per file kind. Files
    that match no pattern are listed in `runs/stray_files`. The outputs are those of the three
    individual runs, plus the life journal. An invalid invoice affects no other scope or benefit.
    """
    settings, output_dir = open_tables(spark, data), output_dir or new_temp_path(
        spark, "month"
    )
    files = WorkbookFiles(
        spark, f"{input_dir}/*/*/*", NAME_PATTERNS | (name_patterns or {})
    )
    report_unrecognized_files(files, f"{output_dir}/runs")
    selected_files = settings.chosen(files.placed)
    scanned = materialize(scan_workbooks(files.read(selected_files)), "file_kind")

    def run_medical() -> DataFrame:
        delivery = Delivery(settings, profiles.medical, scanned, output_dir)
        return delivery.finish(*process_tiered(delivery, run_date, month_label))

    def run_vision() -> DataFrame:
        delivery = Delivery(
            settings, profiles.vision, scanned, output_dir, ["crosswalk"]
        )
        sheet_rows = delivery.if_done(
            worksheet_rows(scanned).filter("file_kind = 'crosswalk'")
        )
        crosswalk = materialize(land_crosswalk(sheet_rows))
        delivery.tables = delivery.tables.replacing(subscriber_crosswalk=crosswalk)
        return delivery.finish(*process_vision(delivery, run_date, month_label))

    def run_life() -> DataFrame:
        delivery = Delivery(settings, profiles.life, scanned, output_dir)
        metrics, findings = process_life(delivery)
        journal = materialize(
            post_life_premiums(delivery.tables, run_date, month_label)
        )
        journal_manifest = write_journal_csv(
            journal, delivery.invoices, output_dir, month_label
        )
        findings["files"] = union_by_name(
            findings["files"], journal_manifest.drop("benefit")
        )
        findings["unposted_scopes"] = unposted_scopes(delivery.tables)
        return delivery.finish(
            [*metrics, journal.groupBy(*SCOPE_KEYS).agg(debit_total())], findings
        )

    benefits = [profile.benefit for profile in profiles.all]
    reports = zip(run_concurrently(spark, run_medical, run_vision, run_life), benefits)
    summary = union_by_name(
        *(add_constant_columns(report, benefit=name) for report, name in reports)
    )
    return (
        selected_files.withColumn("benefit", explode(string_array_literal(benefits)))
        .groupBy(*INVOICE_KEYS)
        .agg(expr("count_if(file_kind = benefit) AS invoice_files"))
        .join(summary, list(INVOICE_KEYS), "left")
        .selectExpr(
            *INVOICE_KEYS,
            "invoice_files",
            "ifnull(status, 'no_invoice') AS status",
            *_SUMMARY_METRICS,
        )
    )
