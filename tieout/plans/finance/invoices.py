"""Invoice totals and their breakdowns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr

from tieout.functions.dates import months_apart
from tieout.functions.totals import weighted_count, weighted_sum, sum_money
from tieout.operators.copies import merge_extracts
from tieout.plans.loads.life import clean_life_members, unpivot_life_premiums
from tieout.plans.loads.medical import clean_medical_lines
from tieout.profiles import COVERAGES
from tieout.schemas import MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables


def invoice_bridge(spark: SparkSession, data: Data) -> DataFrame:
    """Explain the change from last month's medical invoice by members added, dropped and changed.

    Each line counts in its own month and, as the prior amount, in the next. Lines with a null SSN
    are grouped as one member.
    """
    lines = clean_medical_lines(open_tables(spark, data)["medical_invoice"])
    members = (
        merge_extracts(lines, "ssn", "is_retro", "cost")
        .selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy(
            "employer_id", add_months("bill_month", "age").alias("bill_month"), "ssn"
        )
        .agg(
            F.min("age").alias("youngest"),
            F.max("age").alias("oldest"),
            expr("any(age = 0 AND NOT is_retro) AS is_member"),
            expr("any(age = 1 AND NOT is_retro) AS was_member"),
            weighted_sum("cost", "age = 0 AND NOT is_retro").alias("amount"),
            weighted_sum("cost", "age = 1 AND NOT is_retro").alias("prior"),
            weighted_sum("cost", "age = 0 AND is_retro").alias("retro"),
        )
    )
    is_added = "is_member AND NOT was_member"
    is_dropped = "was_member AND NOT is_member"
    bridges = members.groupBy(*SCOPE_KEYS).agg(
        sum_money("prior").alias("prior_total"),
        sum_money("amount", is_added).alias("added"),
        sum_money("-prior", is_dropped).alias("dropped"),
        sum_money("amount - prior", "is_member AND was_member").alias("changed"),
        sum_money("retro").alias("retro_total"),
        sum_money("amount + retro").alias("invoice_total"),
        expr(f"count_if({is_added}) AS members_added"),
        expr(f"count_if({is_dropped}) AS members_dropped"),
        expr("min(youngest) < max(oldest) AS has_both_invoices"),
    )
    return bridges.filter("has_both_invoices").drop("has_both_invoices")


def premium_lag_triangle(spark: SparkSession, data: Data) -> DataFrame:
    """Restate medical premiums by covered month as retro lines arrive, for accruals.

    Returns one row per carrier, covered month and billing lag in months that has invoice lines.
    `cumulative` is the running total of the month's premium up to that lag.
    """
    tables = open_tables(spark, data)
    development_window = Window.partitionBy("medical_carrier", "covered_month").orderBy(
        "lag_months"
    )
    return (
        merge_extracts(
            clean_medical_lines(tables["medical_invoice"]), "covered_month", "cost"
        )
        .filter("covered_month IS NOT NULL")
        .groupBy(*SCOPE_KEYS, "covered_month")
        .agg(weighted_count().alias("bill_lines"), weighted_sum("cost").alias("amount"))
        .join(tables["employers"], "employer_id")
        .withColumn("lag_months", months_apart("bill_month", "covered_month"))
        .groupBy("medical_carrier", "covered_month", "lag_months")
        .agg(
            F.sum("bill_lines").alias("bill_lines"), sum_money("amount").alias("amount")
        )
        .withColumn(
            "cumulative", F.sum("amount").over(development_window).cast(MONEY_TYPE)
        )
    )


def life_amount_due(spark: SparkSession, data: Data) -> DataFrame:
    """Total each life invoice by coverage, including the adjustments that the audit excludes.

    `amount_due` is the total payable: the month's premiums plus back charges and refunds,
    including members with no HR record.
    """
    members = clean_life_members(open_tables(spark, data)["life_sheets"])
    premiums = unpivot_life_premiums(
        merge_extracts(members, "section", "ssn", *COVERAGES)
    )
    return premiums.groupBy(*SCOPE_KEYS, "coverage").agg(
        expr("count(DISTINCT IF(section = 'current', ssn, NULL)) AS members"),
        weighted_sum("amount", "section = 'current'").alias("current_total"),
        weighted_sum("amount", "section = 'adjustment' AND amount > 0").alias(
            "back_charges"
        ),
        weighted_sum("amount", "section = 'adjustment' AND amount < 0").alias(
            "refunds"
        ),
        weighted_sum("amount").alias("amount_due"),
    )
