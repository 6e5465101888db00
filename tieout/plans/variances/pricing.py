"""Validation of carrier rates, carrier credits and payroll rounding."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    last,
    min_by,
    nullifzero,
    struct,
)

from tieout.functions.dates import month_index, months_apart
from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.columns import drop_null_rows, select_report, union_by_name
from tieout.operators.copies import expand_copies, merge_extracts
from tieout.operators.matching import MEMBER
from tieout.operators.skew import join_aggregate
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.loads.extracts import clean_payroll
from tieout.plans.loads.life import clean_life_members, unpivot_life_premiums
from tieout.plans.loads.medical import clean_medical_lines
from tieout.profiles import COVERAGES, DEFAULT_PROFILES, MEDICAL, ONE_CENT, Profiles
from tieout.schemas import MONEY_TYPE, PERSON_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables


def billed_rate_check(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Find and classify medical premiums that differ from their tier's contracted rate.

    The audit passes an incorrect premium if payroll has the same amount. `finding` classifies it as
    an old rate, another tier's rate, a partial month or an amount the rate cards do not explain.
    """
    tables = open_tables(spark, data)
    lines = clean_medical_lines(tables["medical_invoice"], profiles.medical).filter(
        "NOT is_retro"
    )
    rates = medical_rate_history(tables["rate_cards"])
    finding = """CASE WHEN expected IS NULL THEN 'no_rate'
                      WHEN array_contains(earlier_premiums, cost) THEN 'old_rate'
                      WHEN array_contains(card_premiums, cost) THEN 'other_tier'
                      WHEN cost > 0 AND cost < expected THEN 'partial'
                      ELSE 'off_card' END AS finding"""
    mispriced = (
        join_aggregate(
            drop_null_rows(lines, "tier", "cost"), rates, [*SCOPE_KEYS, "tier"], "left"
        )
        .filter("cost IS DISTINCT FROM expected")
        .selectExpr(
            "*", f"CAST(cost - expected AS {MONEY_TYPE}) AS difference", finding
        )
    )
    output_cols = ("ssn", "tier", "cost", "expected", "difference", "finding")
    return expand_copies(merge_extracts(mispriced, *output_cols))


def retro_credit_matching(spark: SparkSession, data: Data) -> DataFrame:
    """Match each medical retro credit to the charge it reverses; the audit does not check these.

    For each member, covered month and amount, the k-th credit is matched to the k-th charge. Lines
    are pre-aggregated by bill month, so each window partition has at most one row per month.
    """
    match_keys = [*PERSON_KEYS, "covered_month", "amount"]
    lines = clean_medical_lines(open_tables(spark, data)["medical_invoice"])
    is_matchable = "cost > 0 AND ssn IS NOT NULL AND covered_month IS NOT NULL"
    monthly_counts = (
        merge_extracts(
            lines.filter("cost > 0 OR is_retro"), "ssn", "covered_month", "cost"
        )
        .withColumn("amount", F.abs("cost"))
        .groupBy(*match_keys, "bill_month")
        .agg(
            weighted_count("cost < 0").alias("copies"),
            weighted_count(is_matchable).alias("charges"),
        )
    )
    group_window = Window.partitionBy(*match_keys)
    running_window = group_window.orderBy("bill_month")
    running_counts = {
        "credit_no": F.sum("copies").over(running_window) - col("copies") + 1,
        "charges": F.sum("charges").over(running_window),
    }
    monthly_credits = (
        monthly_counts.withColumns(running_counts)
        .withColumn(
            "charged", collect_list(struct("bill_month", "charges")).over(group_window)
        )
        .filter("copies > 0")
    )
    charge_month = (
        "array_min(filter(charged, month -> month.charges >= credit_no).bill_month)"
    )
    return (
        expand_copies(monthly_credits, numbered="credit_no")
        .selectExpr(
            *match_keys,
            "credit_no",
            "bill_month credit_month",
            f"{charge_month} charge_month",
        )
        .withColumn("months_waited", months_apart("credit_month", "charge_month"))
    )


def life_adjustment_audit(
    spark: SparkSession, data: Data, history_months: int = 3
) -> DataFrame:
    """Check life report adjustments, which the life audit excludes, against earlier premiums.

    A member's adjustment for a coverage should be a multiple of their latest monthly `premium`, and
    a refund should not exceed the amount previously billed. `finding` reports the result.
    If any of the previous `history_months` reports is missing, an adjustment not backed by earlier
    billing may still be valid, so it is only marked `no_history`.
    """
    reports = open_tables(spark, data)["life_sheets"]
    members = clean_life_members(reports)
    employer_window = Window.partitionBy("employer_id").orderBy(
        month_index("bill_month")
    )
    report_count = count("*").over(employer_window.rangeBetween(-history_months, 0))
    scopes = (
        reports.select(*SCOPE_KEYS)
        .distinct()
        .withColumn("has_history", report_count > history_months)
    )
    monthly_totals = (
        unpivot_life_premiums(merge_extracts(members, "section", "ssn", *COVERAGES))
        .groupBy(*SCOPE_KEYS, "ssn", "coverage")
        .agg(
            weighted_sum("amount", "section = 'adjustment'").alias("adjustment"),
            weighted_sum("amount", "section = 'current'").alias("premium"),
        )
    )
    running_window = Window.partitionBy(*PERSON_KEYS, "coverage").orderBy("bill_month")
    net_billed = expr("premium + adjustment")
    history_cols = {
        "premium": last(nullifzero("premium"), ignorenulls=True).over(running_window),
        "billed_before": (F.sum(net_billed).over(running_window) - net_billed).cast(
            MONEY_TYPE
        ),
    }
    finding = """CASE WHEN premium IS NULL THEN IF(has_history, 'never_billed', 'no_history')
                      WHEN -adjustment > greatest(billed_before, 0)
                      THEN IF(has_history, 'exceeds_billed', 'no_history')
                      WHEN adjustment % premium = 0 THEN 'whole_months'
                      ELSE 'other_amount' END AS finding"""
    adjustments = monthly_totals.withColumns(history_cols).filter("adjustment != 0")
    return join_aggregate(adjustments, scopes, SCOPE_KEYS).selectExpr(
        *adjustments.columns, finding
    )


def rounding_override_candidates(
    spark: SparkSession,
    data: Data,
    min_months: int = 2,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Find payroll totals that are one cent off the billed premium in at least `min_months` months.

    These suggest a rate that was rounded differently in payroll. Each needs one payroll correction
    or one entry in a profile's `amount_overrides`; amounts already overridden are excluded.
    """
    tables = open_tables(spark, data)
    lines = Reconciliation(tables, *profiles.tiered).member_lines("is_cobra", "cost")
    candidate_totals = f"explode(CAST(array(cost - {ONE_CENT}, cost + {ONE_CENT}) AS array<{MONEY_TYPE}>))"
    billed = (
        lines.filter("NOT is_retro AND NOT is_cobra").select(*MEMBER, "cost").distinct()
    )
    deductions = (
        select_report(
            clean_payroll(tables["payroll_deductions"], profile),
            ("benefit", f"{profile.member_key} AS member_key", "payroll_total"),
        )
        for profile in profiles.tiered
    )
    return (
        billed.selectExpr("*", f"{candidate_totals} AS payroll_total")
        .join(union_by_name(*deductions).distinct(), [*MEMBER, "payroll_total"])
        .groupBy("employer_id", "benefit", "payroll_total", "cost")
        .agg(
            count("*").alias("member_months"),
            count_distinct("bill_month").alias("months"),
            F.max("bill_month").alias("last_month"),
        )
        .filter(col("months") >= min_months)
    )


def medical_rate_history(rate_cards: DataFrame) -> DataFrame:
    """Return the `expected`, earlier and all current rate card premiums per scope and medical tier."""
    tier_window = Window.partitionBy("employer_id", "tier").orderBy("bill_month")
    premiums = collect_list("premiums")
    earlier_premiums = premiums.over(
        tier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rate_cards.filter(col("benefit") == MEDICAL.benefit)
        .groupBy(*SCOPE_KEYS, "tier")
        .agg(
            min_by("premium", "tier_no").alias("expected"),
            collect_set("premium").alias("premiums"),
        )
        .withColumn("earlier_premiums", array_distinct(flatten(earlier_premiums)))
        .withColumn(
            "card_premiums", flatten(premiums.over(Window.partitionBy(*SCOPE_KEYS)))
        )
        .drop("premiums")
    )
