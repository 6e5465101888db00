"""Checks for journal errors that the audits do not detect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, first, greatest, least

from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.allocation import (
    join_employer_settings,
    lookup_rate,
    is_cobra_account,
    is_employer_account,
    get_first_rate_per_tier,
)
from tieout.operators.columns import (
    drop_null_rows,
    select_report,
    union_by_name,
    add_constant_columns,
)
from tieout.operators.copies import merge_extracts
from tieout.operators.skew import (
    find_skewed_keys,
    filter_to_skewed_keys,
    make_repartitioner,
)
from tieout.plans.loads.extracts import clean_census, clean_employees, clean_payroll
from tieout.plans.loads.medical import clean_medical_lines
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import DEFAULT_PROFILES, MEDICAL, Profiles
from tieout.schemas import INVOICE_KEYS, MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Data, open_tables


def rate_card_check(spark: SparkSession, data: Data) -> DataFrame:
    """Find rates whose shares don't sum to the premium, or that are shadowed by an earlier rate.

    Mismatched shares unbalance a journal by `share_gap` per line. Rates are looked up by amount, so
    one with the same premium as an earlier rate is never selected, which shifts its members' share
    by `ee_shift`.
    """
    premium_window = Window.partitionBy(*INVOICE_KEYS, "premium").orderBy("tier_no")
    preceding = premium_window.rowsBetween(Window.unboundedPreceding, -1)
    rates = open_tables(spark, data)["rate_cards"].select(
        *INVOICE_KEYS,
        "tier_no",
        "tier",
        "premium",
        expr("premium - ee_cost - er_cost").cast(MONEY_TYPE).alias("share_gap"),
        first("tier_no").over(preceding).alias("shadowed_by"),
        (first("ee_cost").over(preceding) - col("ee_cost"))
        .cast(MONEY_TYPE)
        .alias("ee_shift"),
    )
    return rates.filter("share_gap != 0 OR shadowed_by IS NOT NULL")


def off_card_premiums(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Find billed amounts that match no rate and are therefore allocated entirely to the employer.

    Covers all medical and vision lines except those whose account exactly matches the employer's
    COBRA account, which the member pays. `employee_share` is what employees would have paid at the
    proportions of the billed tier's rate, or null if there is no such rate.
    """
    tables = open_tables(spark, data)
    tier_keys = [*INVOICE_KEYS, "tier"]
    invoices = (tables["medical_invoice"], tables["vision_sheets"])
    line_keys = [*SCOPE_KEYS, "fingerprint"]

    def get_nonzero_lines(medical: DataFrame, vision: DataFrame) -> DataFrame:
        return union_by_name(
            clean_medical_lines(medical, profiles.medical),
            clean_vision_lines(vision, profiles.vision),
        ).filter("cost != 0")

    skewed_keys = find_skewed_keys(
        line_keys,
        get_nonzero_lines(*(filter_to_skewed_keys(df, SCOPE_KEYS) for df in invoices)),
    )
    repartition = make_repartitioner(*invoices, crowded=skewed_keys is not None)
    lines = repartition(get_nonzero_lines(*invoices), line_keys)
    amounts = (
        merge_extracts(lines, "benefit", "account_name_detail", "tier", "cost")
        .join(tables["employers"].select("employer_id", "employer_name"), "employer_id")
        .filter(~is_cobra_account())
        .groupBy(*tier_keys, "cost")
        .agg(weighted_count().alias("bill_lines"), weighted_sum("cost").alias("billed"))
    )
    unmatched = lookup_rate(amounts, tables["rate_cards"]).filter("ee_cost IS NULL")
    return unmatched.join(
        get_first_rate_per_tier(tables["rate_cards"]), tier_keys, "left"
    ).selectExpr(
        *amounts.columns,
        f"try_cast(try_divide(billed * rate.ee_cost, rate.premium) AS {MONEY_TYPE}) AS employee_share",
    )


def journal_inflation_report(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Report members whose duplicate HR rows fan out medical lines, and the journal overstatement.

    A current line is audited and posted once per combination of its payroll, census and master
    rows, and a retro line once per master row. The row counts show which extract needs correcting.
    """
    tables = open_tables(spark, data)
    sources = {
        "bill_lines": clean_medical_lines(tables["medical_invoice"]),
        "payroll_rows": clean_payroll(tables["payroll_deductions"], profiles.medical),
        "census_rows": clean_census(tables["benefit_census"], profiles.medical),
        "master_rows": clean_employees(tables["employee_master"]),
    }
    combined = union_by_name(
        *(add_constant_columns(df, side=name) for name, df in sources.items())
    )
    members = (
        merge_extracts(
            drop_null_rows(combined, "ssn"), "side", "ssn", "is_retro", "cost"
        )
        .groupBy(*SCOPE_KEYS, "ssn")
        .agg(
            *(weighted_count(f"side = '{name}'").alias(name) for name in sources),
            weighted_count("is_retro").alias("retro_lines"),
            weighted_sum("cost", "is_retro").alias("retro_cost"),
            weighted_sum("cost", "NOT is_retro").alias("current_cost"),
        )
        .filter("bill_lines > 0")
        .selectExpr(
            "*",
            "greatest(master_rows, 1) AS per_retro",
            "per_retro * greatest(payroll_rows, 1) * greatest(census_rows, 1) AS per_current",
        )
    )
    overstated_expr = "current_cost * (per_current - 1) + retro_cost * (per_retro - 1)"
    return members.selectExpr(
        *SCOPE_KEYS,
        "ssn",
        *sources,
        "(bill_lines - retro_lines) * per_current + retro_lines * per_retro AS audit_rows",
        f"CAST({overstated_expr} AS {MONEY_TYPE}) AS overstated",
    ).filter("audit_rows > bill_lines")


def cobra_signal_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find medical billing accounts whose COBRA status differs across routing, allocation and audit.

    Each step interprets the account name differently. For example, a misspelt account is posted to
    the COBRA code but allocated and audited like an active employee's.
    """
    tables = open_tables(spark, data)
    account_keys = ("account_name_detail", "is_cobra")
    accounts = (
        merge_extracts(
            clean_medical_lines(tables["medical_invoice"]), *account_keys, "cost"
        )
        .groupBy(*SCOPE_KEYS, *account_keys)
        .agg(weighted_count().alias("bill_lines"), weighted_sum("cost").alias("billed"))
    )
    cobra_flags = {
        "routed_cobra": ~is_employer_account(),
        "split_cobra": is_cobra_account(),
        "audited_cobra": col("is_cobra"),
    }
    flagged = join_employer_settings(
        accounts, tables["employers"], MEDICAL
    ).withColumns(cobra_flags)
    conflicts = flagged.filter(least(*cobra_flags) != greatest(*cobra_flags))
    return select_report(
        conflicts, ("account_name_detail", *cobra_flags, "bill_lines", "billed")
    )
