"""Streaming jobs for medical invoice totals, variances and journal entries."""

import datetime as dt
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest

from tieout.functions.money import variance
from tieout.functions.totals import sum_money
from tieout.operators.columns import drop_incomplete_rows, select_report, union_by_name
from tieout.operators.posting import JOURNAL_COLUMNS
from tieout.plans.audits.reconciliation import reconcile_medical
from tieout.plans.ledger.journals import DEFAULT_RUN_DATE
from tieout.plans.loads.extracts import clean_payroll
from tieout.plans.loads.medical import active_medical_lines, clean_medical_lines
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import HR_EXTRACTS, MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Tables, changed_keys_filter
from tieout.streaming.feed import StreamingJob

_MEMBER_KEYS = [*SCOPE_KEYS, "ssn"]


def stream_invoice_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running control totals per medical invoice, deduplicating redelivered lines.

    Unlike the file merge, this also deduplicates identical lines within a file. The `totals` table
    reports current and retro lines separately.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    lines = clean_medical_lines(job.read("medical_invoice"))
    lines = lines.select(*SCOPE_KEYS, "fingerprint", "is_retro", "cost")
    return job.refresh(
        lines, "totals", SCOPE_KEYS, lambda batch: batch.distinct(), _invoice_totals
    )


def stream_bill_payroll_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Report a medical variance as soon as both the invoice line and the deduction have arrived.

    `known_at` can move earlier if a duplicate of either side arrives with an older `received_at`.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    lines = active_medical_lines(job.read("medical_invoice"))
    payroll = clean_payroll(job.read("payroll_deductions"), profiles.medical)
    amounts = union_by_name(
        lines.selectExpr(
            *_MEMBER_KEYS, "true AS on_bill", "cost AS amount", "received_at"
        ),
        payroll.selectExpr(
            *_MEMBER_KEYS, "false AS on_bill", "payroll_total AS amount", "received_at"
        ),
    )
    find_variances = partial(_variances, tolerance=profiles.medical.tolerance)
    return job.refresh(
        drop_incomplete_rows(amounts),
        "variances",
        _MEMBER_KEYS,
        _first_seen,
        find_variances,
    )


def stream_journal_posting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Maintain the medical journal, reposting an invoice whenever new lines arrive for it.

    Each batch reads the HR extracts only for the affected months and employers.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)

    def build_journal(invoices: DataFrame) -> DataFrame:
        tables = Tables(spark, data_dir, medical_invoice=invoices)
        tables = tables.narrowed(
            (*HR_EXTRACTS, "rate_cards"), changed_keys_filter(invoices)
        )
        journal = reconcile_medical(tables, profiles.medical).journal(run_date)
        return select_report(journal, ("line_no", *JOURNAL_COLUMNS))

    return job.refresh(
        job.read("medical_invoice"),
        "ledger",
        SCOPE_KEYS,
        lambda batch: batch,
        build_journal,
    )


def _invoice_totals(lines: DataFrame) -> DataFrame:
    invoices = lines.distinct().groupBy(*SCOPE_KEYS)
    return invoices.agg(
        expr("count_if(NOT is_retro) AS current_lines"),
        expr("count_if(is_retro) AS retro_lines"),
        sum_money("cost", "NOT is_retro").alias("current_total"),
        sum_money("cost", "is_retro").alias("retro_total"),
    )


def _first_seen(amounts: DataFrame) -> DataFrame:
    first_received_at = F.min("received_at").alias("received_at")
    return amounts.groupBy(*_MEMBER_KEYS, "on_bill", "amount").agg(first_received_at)


def _variances(amounts: DataFrame, tolerance: Decimal) -> DataFrame:
    deduped = _first_seen(amounts)
    billed = deduped.filter("on_bill").selectExpr(
        *_MEMBER_KEYS, "amount AS cost", "received_at billed_at"
    )
    deducted = deduped.filter("NOT on_bill").withColumnRenamed(
        "amount", "payroll_total"
    )
    return (
        billed.join(deducted, _MEMBER_KEYS)
        .withColumn("difference", variance("cost", "payroll_total").cast(MONEY_TYPE))
        .withColumn("known_at", greatest("billed_at", "received_at"))
        .filter(F.abs("difference") > tolerance)
        .select(*_MEMBER_KEYS, "cost", "payroll_total", "difference", "known_at")
    )
