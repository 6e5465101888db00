"""Coverage discrepancies between carrier invoices, enrollment and payroll deductions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    max_by,
    sort_array,
    struct,
)

from tieout.functions.text import is_ssn
from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.allocation import get_first_rate_per_tier
from tieout.operators.columns import drop_null_rows, select_report, union_by_name
from tieout.operators.copies import expand_copies, merge_extracts
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import (
    clean_census,
    clean_crosswalk,
    clean_employees,
    clean_payroll,
)
from tieout.plans.loads.medical import active_medical_lines, clean_medical_lines
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import DEFAULT_PROFILES, ONE_CENT, Profiles, TieredProfile
from tieout.schemas import INVOICE_KEYS, NAME, PERSON_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables


def deducted_not_billed(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Find employees with a payroll deduction but no matching invoice line, who may be uninsured.

    `invoice_present` is false when the entire invoice for the month is missing.
    """
    tables = open_tables(spark, data)
    output_cols = (
        "benefit",
        "employee_number",
        "ssn",
        "employee_amount",
        "payroll_total",
    )

    def find_unbilled(
        profile: TieredProfile, lines: DataFrame, keyed_lines: DataFrame
    ) -> DataFrame:
        member_keys = [*SCOPE_KEYS, profile.member_key]
        billed = keyed_lines.filter("NOT is_retro").select(*member_keys).distinct()
        payroll = clean_payroll(tables["payroll_deductions"], profile)
        unmatched = merge_extracts(
            join_aggregate(payroll, billed, member_keys, "anti"), *output_cols
        )
        invoices = lines.selectExpr(*SCOPE_KEYS, "true AS invoiced").distinct()
        return join_aggregate(unmatched, invoices, SCOPE_KEYS, "left")

    medical = clean_medical_lines(tables["medical_invoice"])
    vision = clean_vision_lines(tables["vision_sheets"])
    names = vision.select(*SCOPE_KEYS, "subscriber_name", "is_retro").distinct()
    mapped_names = names.join(
        clean_crosswalk(tables["subscriber_crosswalk"]).distinct(), list(NAME)
    )
    unbilled = union_by_name(
        find_unbilled(profiles.medical, medical, medical),
        find_unbilled(profiles.vision, names, mapped_names),
    )
    return expand_copies(
        select_report(unbilled, (*output_cols, "invoiced IS TRUE AS invoice_present"))
    )


def billed_not_enrolled(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Find medical lines for members not enrolled that month, with their nearest enrolled months.

    An earlier enrollment suggests a late termination; a later one suggests a lagging census.
    Retro and COBRA lines are excluded because they need no matching enrollment.
    """
    tables = open_tables(spark, data)
    output_cols = ("ssn", "subscriber_full_name", "cost")
    census = clean_census(tables["benefit_census"], profiles.medical)
    hr_records = union_by_name(
        census.selectExpr(*PERSON_KEYS, "bill_month AS enrolled"),
        clean_employees(tables["employee_master"]).selectExpr(
            *PERSON_KEYS, "bill_month AS employed"
        ),
    )
    history = hr_records.groupBy(*PERSON_KEYS).agg(
        collect_set("enrolled").alias("enrolled"),
        collect_set("employed").alias("employed"),
    )
    lines = merge_extracts(
        active_medical_lines(tables["medical_invoice"]), *output_cols
    )
    lines_with_history = join_aggregate(lines, history, PERSON_KEYS, "left")
    history_exprs = (
        "array_max(filter(enrolled, month -> month < bill_month)) AS last_enrolled",
        "array_min(filter(enrolled, month -> month > bill_month)) AS next_enrolled",
        "array_contains(employed, bill_month) IS TRUE AS in_master",
    )
    not_enrolled = lines_with_history.filter(
        "array_contains(enrolled, bill_month) IS NOT TRUE"
    )
    return expand_copies(select_report(not_enrolled, (*output_cols, *history_exprs)))


def double_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Find members billed for medical coverage through more than one employer in the same month.

    Only positive, non-retro charges with well-formed SSNs are included.
    """
    lines = clean_medical_lines(open_tables(spark, data)["medical_invoice"])
    charges = lines.filter(expr("NOT is_retro AND cost > 0") & is_ssn(col("ssn")))
    return (
        merge_extracts(charges, "ssn", "is_cobra", "cost")
        .groupBy("bill_month", "ssn")
        .agg(
            sort_array(collect_set("employer_id")).alias("employer_ids"),
            weighted_sum("cost").alias("billed"),
            F.max("is_cobra").alias("any_cobra"),
        )
        .filter("size(employer_ids) > 1")
    )


def deduction_enrollment_audit(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Check medical and vision deductions against the enrolled tier's rate; no invoice is needed.

    This completes the three-way match with a comparison that the bill and enrollment audits only
    imply. It returns employees whose deductions are missing, unexpected or more than a cent off.
    `no_census` and `no_payroll` indicate a missing extract, not an employee-level issue.
    """
    tables = open_tables(spark, data)
    member_keys = [*INVOICE_KEYS, "employee_number"]
    payroll = clean_payroll(tables["payroll_deductions"], *profiles.tiered)
    deducted = (
        merge_extracts(payroll, "benefit", "employee_number", "payroll_total")
        .groupBy(*member_keys)
        .agg(
            weighted_count().alias("payroll_rows"),
            weighted_sum("payroll_total").alias("deducted"),
        )
    )
    enrolled = latest_elections(
        clean_census(tables["benefit_census"], *profiles.tiered), member_keys
    )
    joined = drop_null_rows(
        enrolled.join(deducted, member_keys, "full"), "employee_number"
    )
    extract_rows = union_by_name(
        tables["benefit_census"].selectExpr(*SCOPE_KEYS, "'census' AS kind"),
        tables["payroll_deductions"].selectExpr(*SCOPE_KEYS, "'payroll' AS kind"),
    )
    received_extracts = extract_rows.groupBy(*SCOPE_KEYS).agg(
        collect_set("kind").alias("arrived")
    )
    joined = join_aggregate(joined, received_extracts, SCOPE_KEYS)
    finding = f"""CASE WHEN NOT array_contains(arrived, 'census') THEN 'no_census'
                       WHEN NOT array_contains(arrived, 'payroll') THEN 'no_payroll'
                       WHEN elections IS NULL THEN 'not_enrolled'
                       WHEN payroll_rows IS NULL THEN 'not_deducted'
                       WHEN expected IS NULL THEN 'no_rate'
                       WHEN abs(deducted - expected) > {ONE_CENT} THEN 'wrong_amount' END"""
    return (
        join_aggregate(
            joined,
            get_first_rate_per_tier(tables["rate_cards"]),
            [*INVOICE_KEYS, "tier"],
            "left",
        )
        .selectExpr(
            *member_keys,
            "tier",
            "rate.premium AS expected",
            "deducted",
            f"{finding} finding",
        )
        .filter("finding IS NOT NULL")
    )


def latest_elections(census: DataFrame, member_keys: list[str]) -> DataFrame:
    """Return each member's number of `elections` and most recently received `tier`."""
    arrival_order = struct("received_at", "source_file", "row_no")
    return census.groupBy(*member_keys).agg(
        count("*").alias("elections"),
        max_by("benefit_option", arrival_order).alias("tier"),
    )
