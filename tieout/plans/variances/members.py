"""Reconcile the medical bill against payroll using member totals rather than individual lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by, row_number, when

from tieout.functions.money import variance
from tieout.functions.totals import weighted_count, weighted_sum, sum_money
from tieout.functions.verdicts import classify_difference
from tieout.operators.columns import drop_null_rows, select_report, union_by_name
from tieout.operators.copies import merge_extracts
from tieout.operators.spans import mark_open, month_spans
from tieout.plans.audits.reconciliation import reconcile_medical
from tieout.plans.loads.extracts import clean_payroll
from tieout.plans.loads.medical import active_medical_lines
from tieout.profiles import DEFAULT_PROFILES, Profiles, TieredProfile
from tieout.schemas import FILE_KEYS, MONEY_TYPE, PERSON_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, Tables, open_tables


def member_variance(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Compare each member's billed and deducted medical totals, even if either side is missing.

    Unlike in the line audit, a deduction that is split over several rows is not flagged.
    """
    return compare_members(
        union_bill_and_payroll(open_tables(spark, data), profiles.medical),
        profiles.medical,
    )


def issue_streaks(
    spark: SparkSession,
    data: Data,
    min_months: int = 2,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Find medical discrepancies that persist across months and flag those still open.

    A streak is at least `min_months` consecutive calendar months in which a member's status is not
    `good`. It is open if it includes the employer's latest month.
    """
    bill_and_payroll = union_bill_and_payroll(
        open_tables(spark, data), profiles.medical
    )
    streaks = month_spans(
        compare_members(bill_and_payroll, profiles.medical).filter("status != 'good'"),
        PERSON_KEYS,
        sum_money("variance").alias("total_variance"),
        max_by("status", "bill_month").alias("last_status"),
    )
    return mark_open(streaks.filter(col("months") >= min_months), bill_and_payroll)


def top_variances(
    spark: SparkSession,
    data: Data,
    top: int = 10,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """List each employer's members with the largest medical discrepancies over all months.

    `exposure` is the sum of a member's absolute monthly variances, so opposite errors don't cancel.
    `share` is the member's fraction of the employer's total exposure.
    """
    exposures = (
        member_variance(spark, data, profiles)
        .filter("status != 'good'")
        .groupBy(*PERSON_KEYS)
        .agg(
            count("*").alias("issue_months"),
            sum_money("abs(variance)").alias("exposure"),
        )
        .filter("exposure > 0")
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts all of an employer's rows.
    rank = row_number().over(
        Window.partitionBy("employer_id").orderBy(desc("exposure"), "ssn")
    )
    top_members = exposures.withColumn("rank_no", rank).filter(col("rank_no") <= top)
    employer_totals = exposures.groupBy("employer_id").agg(
        F.sum("exposure").alias("total")
    )
    return top_members.join(employer_totals, "employer_id").selectExpr(
        "employer_id",
        "rank_no",
        "ssn",
        "issue_months",
        "exposure",
        "double(exposure) / double(total) AS share",
    )


def employee_share_arrears(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Compute the running balance each employee owes for their share of medical premiums.

    Each month adds the member's share of the bill, retro lines included, and subtracts what payroll
    withheld. A negative balance is owed to the employee.
    """
    tables = open_tables(spark, data)
    lines = (
        reconcile_medical(tables, profiles.medical).split_lines().filter("NOT is_cobra")
    )
    payroll = clean_payroll(tables["payroll_deductions"], profiles.medical)
    bill_and_payroll = union_by_name(
        select_report(lines, ("ssn", "ee_cost")),
        merge_extracts(payroll, "ssn", "employee_amount"),
    )
    running_window = Window.partitionBy(*PERSON_KEYS).orderBy("bill_month")
    return (
        drop_null_rows(bill_and_payroll, "ssn")
        .groupBy(*PERSON_KEYS, "bill_month")
        .agg(
            weighted_sum("ee_cost").alias("due"),
            weighted_sum("employee_amount").alias("withheld"),
        )
        .withColumn(
            "balance",
            F.sum(variance("due", "withheld")).over(running_window).cast(MONEY_TYPE),
        )
    )


def union_bill_and_payroll(tables: Tables, profile: TieredProfile) -> DataFrame:
    """Union active medical lines and deductions as `on_bill` and `amount`, without merging extracts."""
    lines = active_medical_lines(tables["medical_invoice"])
    payroll = clean_payroll(tables["payroll_deductions"], profile)
    common_cols = (*FILE_KEYS, "fingerprint", "ssn")
    bill_and_payroll = union_by_name(
        lines.selectExpr(*common_cols, "true AS on_bill", "cost AS amount"),
        payroll.selectExpr(*common_cols, "false AS on_bill", "payroll_total AS amount"),
    )
    return drop_null_rows(bill_and_payroll, "ssn")


def compare_members(
    bill_and_payroll: DataFrame, profile: TieredProfile, *extra_aggs: Column
) -> DataFrame:
    """Total `union_bill_and_payroll` rows by scope and SSN, adding `status` and any `extra_aggs`."""
    status = (
        when(expr("bill_lines = 0"), "not_billed")
        .when(expr("payroll_rows = 0"), "no_deduction")
        .otherwise(classify_difference(col("variance"), profile.tolerance))
    )
    return (
        merge_extracts(bill_and_payroll, "ssn", "on_bill", "amount")
        .groupBy(*SCOPE_KEYS, "ssn")
        .agg(
            weighted_count("on_bill").alias("bill_lines"),
            weighted_count("NOT on_bill").alias("payroll_rows"),
            weighted_sum("amount", "on_bill").alias("billed"),
            weighted_sum("amount", "NOT on_bill").alias("deducted"),
            *extra_aggs,
        )
        .withColumn("variance", variance("billed", "deducted").cast(MONEY_TYPE))
        .withColumn("status", status)
    )
