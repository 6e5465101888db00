"""Supporting reports for audit reviewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lit, struct

from tieout.functions.money import variance
from tieout.functions.text import strip_text
from tieout.functions.totals import weighted_count
from tieout.functions.verdicts import (
    COMMENT_PROMPT,
    ISSUE_CODES,
    VERDICT_MESSAGES,
    classify_difference,
    audit_amounts,
    has_left,
    is_issue,
)
from tieout.operators.columns import drop_null_rows, union_by_name, add_constant_columns
from tieout.operators.copies import sum_copies
from tieout.plans.audits.life import matched_amounts
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.loads.extracts import clean_employees, clean_payroll
from tieout.plans.loads.medical import active_medical_lines
from tieout.profiles import DEFAULT_PROFILES, Profiles, TieredProfile
from tieout.schemas import INVOICE_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, Tables, open_tables


def verdict_rollup(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Summarize all three audits by employer, month and benefit, including all subtotals.

    A null employer, month or benefit marks a total over that dimension. Each verdict has a count.
    """
    tables = open_tables(spark, data)
    life = add_constant_columns(
        matched_amounts(tables, profiles.life), benefit=profiles.life.benefit
    )
    life_verdict = classify_difference(
        variance("invoice_sum", "payroll_total"), profiles.life.tolerance
    )
    verdicts = union_by_name(
        Reconciliation(tables, *profiles.tiered).verdicts(),
        sum_copies(life, *INVOICE_KEYS, life_verdict.alias("verdict")),
    )
    scorecard = verdicts.cube(*INVOICE_KEYS).agg(
        weighted_count().alias("audit_rows"),
        *(
            weighted_count(f"verdict = '{code}'").alias(code)
            for code in VERDICT_MESSAGES
        ),
    )
    return scorecard.withColumn(
        "issue_rate", expr(f"({' + '.join(ISSUE_CODES)}) / audit_rows")
    )


def review_note_carry_forward(
    spark: SparkSession,
    data: Data,
    months_back: int = 3,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Fill medical issue comments from recent notes so reviewers don't explain an issue twice.

    Each issue gets the employee's latest note from the same month or the previous `months_back`
    months, falling back to the comment prompt.
    """
    tables = open_tables(spark, data)
    employee_keys = [*SCOPE_KEYS, "employee_number"]
    notes = tables["review_notes"].filter(col("benefit") == profiles.medical.benefit)
    notes = notes.withColumnRenamed("bill_month", "note_month")
    # Explode each note into the months it applies to, then join the text back for the latest only.
    latest_notes = (
        notes.filter(strip_text("note_text") != "")
        .selectExpr("*", f"explode(sequence(0, {months_back})) AS age")
        .withColumn("bill_month", add_months("note_month", "age"))
        .groupBy(*employee_keys)
        .agg(
            F.max(struct("note_month", "noted_at", "note_id"))["note_id"].alias(
                "note_id"
            )
        )
        .join(notes.select("note_id", "note_month", "note_text"), "note_id")
    )
    comments = coalesce("note_text", lit(COMMENT_PROMPT)).alias("comments")
    annotated_issues = _medical_issues(tables, profiles.medical).join(
        latest_notes, employee_keys, "left"
    )
    return annotated_issues.select(
        *employee_keys, "audit", "note_id", "note_month", comments
    )


def _medical_issues(tables: Tables, profile: TieredProfile) -> DataFrame:
    """Return distinct bill audit issues per employee, ignoring rates, census and duplicate rows."""
    member_keys = [*SCOPE_KEYS, "ssn"]
    lines = active_medical_lines(tables["medical_invoice"])
    payroll = clean_payroll(tables["payroll_deductions"], profile)
    employees = drop_null_rows(
        clean_employees(tables["employee_master"]), "employee_number"
    )
    return (
        lines.select(*member_keys, "cost")
        .distinct()
        .join(
            payroll.select(*member_keys, "payroll_total").distinct(),
            member_keys,
            "left",
        )
        .join(
            employees.filter(~has_left())
            .select(*member_keys, "employee_number")
            .distinct(),
            member_keys,
        )
        .withColumn("audit", audit_amounts("cost", profile.tolerance))
        .filter(is_issue())
        .select(*SCOPE_KEYS, "employee_number", "audit")
        .distinct()
        .join(tables["employers"].select("employer_id"), "employer_id")
    )
