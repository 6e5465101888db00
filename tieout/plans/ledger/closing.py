"""Month-end close: ledger posting, corrections for late-arriving files and the trial balance."""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    xxhash64,
)

from tieout.functions.dates import is_late_arrival
from tieout.functions.text import string_array_literal
from tieout.functions.totals import weighted_sum, sum_money
from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.operators.posting import debit_credit, build_posting_legs
from tieout.operators.skew import join_aggregate
from tieout.plans.audits.reconciliation import Reconciliation, reconcile_medical
from tieout.plans.ledger.journals import DEFAULT_RUN_DATE
from tieout.profiles import DEFAULT_PROFILES, TIERED_PROFILES, Profiles
from tieout.schemas import (
    HR_EXTRACTS,
    INVOICE_KEYS,
    LANDING_TABLES,
    MEDICAL_INPUTS,
    MONEY_TYPE,
    SCOPE_KEYS,
)
from tieout.sinks.versioned import VersionedTable, publish, read_table
from tieout.sources.tables import (
    Data,
    Tables,
    bill_months,
    delivered_files,
    open_tables,
    changed_keys_filter,
)
from tieout.workspace import new_temp_path, materialize


def month_end_close(
    spark: SparkSession,
    data: Data,
    ledger_dir: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    stop_after: int = 1,
    resume: bool = True,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Post all journals to the ledger month by month and return ledger totals per invoice.

    Posting stops after `stop_after` months and, if `resume` is set, continues with the uncommitted
    months. Otherwise, the first months can be inspected before a later call posts the rest. A run
    that fails at any other point recovers in the same way.

    The ledger tracks each invoice's source files. A month's commit covers only those invoices and
    files, so omitted or late-arriving data is posted by the next run.
    """
    ledger_dir = ledger_dir or new_temp_path(spark, "ledger")
    journals = unposted_journals(
        open_tables(spark, data), ledger_dir, run_date, profiles
    )
    batch_id = uuid.uuid4().hex[:12]
    post_months(journals, ledger_dir, batch_id, stop_after)
    if resume:
        post_months(journals, ledger_dir, batch_id)
    invoices = read_table(spark, ledger_dir).groupBy(*INVOICE_KEYS)
    totals = invoices.agg(count("*").alias("journal_rows"), *_debits_and_credits())
    return totals.withColumn("balanced", expr("debits = credits"))


def unposted_journals(
    tables: Tables,
    ledger_dir: str,
    run_date: dt.date,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Return journals that are unposted or whose source files changed, with their `inputs` digest.

    A previously posted invoice also gets a tombstone row (null `line_no`), which deletes its old
    rows even if it no longer has a journal. For up-to-date invoices, only file listings are read.
    """
    ledger = VersionedTable(tables.spark, ledger_dir)
    pending = _input_digests(tables)
    if not ledger.exists():
        journals = Reconciliation(tables, *profiles.tiered).journal(run_date)
        return materialize(journals.join(pending, list(INVOICE_KEYS)), "bill_month")

    posted = ledger.read().filter("line_no = 1")
    pending = materialize(pending.join(posted, pending.columns, "anti"))
    changed = tables.narrowed(
        (*MEDICAL_INPUTS, "vision_sheets", "rate_cards"), changed_keys_filter(pending)
    )
    journals = Reconciliation(changed, *profiles.tiered).journal(run_date)
    tombstones = pending.join(posted, list(INVOICE_KEYS), "semi")
    return materialize(
        union_by_name(journals.join(pending, list(INVOICE_KEYS)), tombstones),
        "bill_month",
    )


def post_months(
    journals: DataFrame, ledger_dir: str, batch_id: str, stop_after: int | None = None
) -> None:
    """Post a batch's uncommitted months to the ledger, oldest first.

    Each month's rows and completion label are committed atomically, so a partial write is never
    visible and is safe to retry. Posting an invoice replaces its previous rows.
    """
    ledger = VersionedTable(journals.sparkSession, ledger_dir, INVOICE_KEYS)
    months = [
        month
        for month in bill_months(journals)
        if f"{batch_id}_{month}" not in ledger.labels()
    ]
    for month in months[:stop_after]:
        rows = journals.filter(col("bill_month") == month)
        lines = rows.filter("line_no IS NOT NULL")
        tombstones = rows.filter("line_no IS NULL")
        ledger.replace(lines, label=f"{batch_id}_{month}", cleared=tombstones)
    if not ledger.exists():
        ledger.overwrite(journals.limit(0))


def late_file_journal_corrections(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Compute correcting entries for closed medical journals affected by late-arriving files.

    Entries are written to the `corrections` table; the closed journal is never modified. Only
    scopes with late-arriving rows are recomputed, once without those rows and once with them.
    """
    tables = open_tables(spark, data)
    late_scopes = (
        tables[name].filter(is_late_arrival()).select(*SCOPE_KEYS)
        for name in MEDICAL_INPUTS
    )
    final_inputs = tables.narrowed(
        (*MEDICAL_INPUTS, "rate_cards"),
        changed_keys_filter(union_by_name(*late_scopes)),
    )
    on_time_inputs = final_inputs.narrowed(
        MEDICAL_INPUTS, lambda df: df.filter(~is_late_arrival())
    )
    costs = union_by_name(
        add_constant_columns(
            reconcile_medical(on_time_inputs, profiles.medical).costs(), is_final=False
        ),
        add_constant_columns(
            reconcile_medical(final_inputs, profiles.medical).costs(), is_final=True
        ),
    )
    signed_amount = "IF(entry_type = 'D', amount, -amount)"
    delta = expr("final_net - closed_net")
    corrections = (
        build_posting_legs(costs)
        .groupBy(*SCOPE_KEYS, "account")
        .agg(
            weighted_sum(signed_amount, "NOT is_final").alias("closed_net"),
            weighted_sum(signed_amount, "is_final").alias("final_net"),
        )
        .filter(delta != 0)
        .withColumns(
            {"entry_type": debit_credit(delta), "amount": F.abs(delta).cast(MONEY_TYPE)}
        )
    )
    output_dir = output_dir or new_temp_path(spark, "late-files")
    return publish(corrections, f"{output_dir}/corrections")


def ledger_trial_balance(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Roll the journals forward into monthly opening and closing balances per ledger account.

    Each account has a row for every month from its first posting to the employer's last, including
    months with no activity. Debits increase the balance and credits decrease it.
    """
    journals = Reconciliation(open_tables(spark, data), *profiles.tiered).journal(
        DEFAULT_RUN_DATE
    )
    monthly_totals = materialize(
        journals.groupBy(*SCOPE_KEYS, "account").agg(*_debits_and_credits())
    )
    last_months = monthly_totals.groupBy("employer_id").agg(
        F.max("bill_month").alias("horizon")
    )
    window = Window.partitionBy("employer_id", "account").orderBy("bill_month")
    fill_until = add_months(lead("bill_month").over(window), -1)
    activity_columns = {
        c: expr(f"IF(month = bill_month, {c}, 0)") for c in ("debits", "credits")
    }
    return (
        join_aggregate(monthly_totals, last_months, ["employer_id"])
        .withColumn(
            "closing_balance",
            F.sum(expr("debits - credits")).over(window).cast(MONEY_TYPE),
        )
        .withColumn("holds_until", coalesce(fill_until, "horizon"))
        .selectExpr(
            "*", "explode(sequence(bill_month, holds_until, INTERVAL 1 MONTH)) AS month"
        )
        .withColumns(activity_columns)
        .selectExpr(
            "employer_id",
            "account",
            "month AS bill_month",
            f"CAST(closing_balance - debits + credits AS {MONEY_TYPE}) AS opening_balance",
            "debits",
            "credits",
            "closing_balance",
        )
    )


def _input_digests(tables: Tables) -> DataFrame:
    """Compute a per-invoice `inputs` digest to detect changes to its journal's source files."""
    benefits = [profile.benefit for profile in TIERED_PROFILES]
    benefits_by_table = dict.fromkeys(HR_EXTRACTS, benefits) | {
        LANDING_TABLES[b]: [b] for b in benefits
    }
    files = (
        delivered_files(tables[name]).select(
            *SCOPE_KEYS,
            explode(string_array_literal(benefits_by_table[name])).alias("benefit"),
            xxhash64(lit(name), "source_file", "delivery").alias("digest"),
            lit(name not in HR_EXTRACTS).alias("is_invoice"),
        )
        for name in benefits_by_table
    )
    digest = bit_xor("digest").alias("inputs")
    is_billed = bool_or("is_invoice").alias("billed")
    return (
        union_by_name(*files)
        .groupBy(*INVOICE_KEYS)
        .agg(digest, is_billed)
        .filter("billed")
        .drop("billed")
    )


def _debits_and_credits() -> list[Column]:
    return [
        sum_money("amount", "entry_type = 'D'").alias("debits"),
        sum_money("amount", "entry_type = 'C'").alias("credits"),
    ]
