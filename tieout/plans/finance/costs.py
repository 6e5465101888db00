"""Cost allocation by division and employee, and the cost impact of rate changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    expr,
    grouping_id,
    lag,
    try_divide,
    year,
)

from tieout.functions.totals import weighted_sum
from tieout.operators.allocation import get_first_rate_per_tier
from tieout.operators.columns import fill_defaults, drop_null_rows
from tieout.operators.copies import merge_extracts
from tieout.operators.posting import fill_org_codes
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.plans.loads.extracts import clean_census, clean_payroll
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import (
    EMPLOYEE_KEYS,
    INVOICE_KEYS,
    MONEY_TYPE,
    ORG_CODES,
    SCOPE_KEYS,
)
from tieout.sources.tables import Data, open_tables


def org_cost_rollup(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Roll up posted employer medical and vision costs by division and location for chargeback.

    `depth` is 2 for a location, 1 for a division and 0 for the scope total, the base for `share`.
    Duplicate matches are counted as in the journals, so the totals agree.
    """
    costs = fill_org_codes(
        Reconciliation(open_tables(spark, data), *profiles.tiered).costs()
    )
    grouping_sets = [
        [*SCOPE_KEYS, *ORG_CODES[:depth]] for depth in range(len(ORG_CODES) + 1)
    ]
    benefits = (profile.benefit for profile in profiles.tiered)
    totals = costs.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (len(ORG_CODES) - bit_count(grouping_id())).alias("depth"),
        *(
            weighted_sum("er_cost", f"benefit = '{name}'").alias(f"{name}_er")
            for name in benefits
        ),
        weighted_sum("er_cost").alias("total_er"),
    )
    # Window partitions are small: a scope now has one row per org unit, regardless of headcount.
    scope_total = F.max(expr("IF(depth = 0, double(total_er), NULL)")).over(
        Window.partitionBy(*SCOPE_KEYS)
    )
    return totals.withColumn(
        "share", try_divide(col("total_er").cast("double"), scope_total)
    )


def annual_benefit_statement(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Total the annual employee and employer contributions for each employee, by benefit.

    Amounts come from payroll, grouped by calendar year of the bill month and net of refunds.
    """
    deductions = clean_payroll(
        open_tables(spark, data)["payroll_deductions"], *profiles.all
    )
    share_cols = {"ee": "employee_amount", "er": "employer_amount"}
    payroll = merge_extracts(
        deductions, "benefit", "employee_number", *share_cols.values()
    )
    contributions = {
        f"{profile.benefit}_{share}": weighted_sum(
            amount, f"benefit = '{profile.benefit}'"
        )
        for profile in profiles.all
        for share, amount in share_cols.items()
    }
    # Count distinct months with a bitmask to avoid a second shuffle.
    month_bitmask = (
        "bit_or(IF(benefit = 'medical', shiftleft(1, month(bill_month)), 0))"
    )
    return (
        drop_null_rows(payroll, "employee_number")
        .groupBy(*EMPLOYEE_KEYS, year("bill_month").alias("statement_year"))
        .agg(
            *(amount.alias(name) for name, amount in contributions.items()),
            sum(contributions.values()).cast(MONEY_TYPE).alias("total"),
            expr(f"bigint(bit_count({month_bitmask})) AS medical_months"),
        )
    )


def rate_renewal_impact(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Compute the cost impact of each rate change for the members enrolled when it takes effect.

    Returns a row for each tier whose premium or shares differ from the previous month. `ee_impact`
    and `er_impact` are the monthly cost of the change at that month's headcount.
    """
    tables = open_tables(spark, data)
    tier_keys = [*INVOICE_KEYS, "tier"]
    rate_window = Window.partitionBy("employer_id", "benefit", "tier").orderBy(
        "bill_month"
    )
    changes = (
        get_first_rate_per_tier(tables["rate_cards"])
        .withColumnRenamed("rate", "new")
        .withColumn("old", lag("new").over(rate_window))
        .withColumn("since", lag("bill_month").over(rate_window))
        .filter("add_months(since, 1) = bill_month AND old != new")
    )
    headcounts = (
        clean_census(tables["benefit_census"], *profiles.tiered)
        .withColumnRenamed("benefit_option", "tier")
        .groupBy(*tier_keys)
        .agg(count_distinct("employee_number").alias("enrolled"))
    )
    return fill_defaults(
        changes.join(headcounts, tier_keys, "left"), enrolled=0
    ).selectExpr(
        *tier_keys,
        "old.premium AS old_premium",
        "new.premium AS new_premium",
        "enrolled",
        f"CAST(enrolled * (new.ee_cost - old.ee_cost) AS {MONEY_TYPE}) AS ee_impact",
        f"CAST(enrolled * (new.er_cost - old.er_cost) AS {MONEY_TYPE}) AS er_impact",
    )
