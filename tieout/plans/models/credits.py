"""Predict the probability that the medical carrier retroactively credits a charge."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bit_or, col, every, expr

from tieout.functions.dates import months_apart
from tieout.functions.text import to_sql_literals
from tieout.functions.verdicts import has_left
from tieout.operators.columns import union_by_name
from tieout.operators.evidence import fit_logistic_regression
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_census, clean_employees, clean_payroll
from tieout.plans.loads.medical import active_medical_lines, clean_medical_lines
from tieout.profiles import DEFAULT_PROFILES, TIERS, Profiles, TieredProfile
from tieout.schemas import PERSON_KEYS, SCOPE_KEYS
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

# A charge is labelled as credited if the credit arrives within this many bill months.
CREDIT_MONTHS = 3

_MEMBER_KEYS = (*SCOPE_KEYS, "ssn")
# Only treat a member as missing from an extract if that extract was delivered.
_UNENROLLED = "has_census AND enrolled_tiers IS NULL"
_UNDEDUCTED = "has_payroll AND deducted IS NULL"
_WRONG_TIER = (
    "billed_tiers > 1 AND enrolled_tiers > 1 AND billed_tiers & enrolled_tiers = 0"
)


def retro_credit_risk(
    spark: SparkSession,
    data: Data,
    from_month: dt.date = dt.date(2024, 5, 1),
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Score the reversal risk of medical charges from `from_month` onward, for credit accruals.

    Features are discrepancies between a charge and the same month's HR extracts. The model is
    trained on months whose credit window closed before `from_month`. `credited` indicates whether
    a credit has been received to date and is not an input to `risk`.
    """
    charges = _build_member_charges(open_tables(spark, data), profiles.medical)
    train_df = charges.filter(add_months("bill_month", CREDIT_MONTHS) < from_month)
    risk = fit_logistic_regression(
        train_df, "credited", _feature_conditions(profiles.medical)
    ).alias("risk")
    return charges.filter(col("bill_month") >= from_month).select(
        *_MEMBER_KEYS, "credited", risk
    )


def _feature_conditions(profile: TieredProfile) -> tuple[str, ...]:
    amount_mismatch = f"abs(cost - deducted) > {profile.tolerance}"
    return (
        "has_left",
        _UNENROLLED,
        _UNDEDUCTED,
        f"{_UNENROLLED} AND {_UNDEDUCTED}",
        _WRONG_TIER,
        amount_mismatch,
        f"{_WRONG_TIER} AND {amount_mismatch}",
    )


def _build_member_charges(tables: Tables, profile: TieredProfile) -> DataFrame:
    """Aggregate the invoice and HR extracts into one row per employer, month and billed SSN."""
    lines = active_medical_lines(tables["medical_invoice"], profile)
    refunds = clean_medical_lines(tables["medical_invoice"]).filter(
        "is_retro AND cost < 0"
    )
    timely_refunds = refunds.filter(
        months_apart("bill_month", "covered_month").between(1, CREDIT_MONTHS)
    )
    census = clean_census(tables["benefit_census"], profile)
    payroll = clean_payroll(tables["payroll_deductions"], profile)
    combined = union_by_name(
        lines.selectExpr(*_MEMBER_KEYS, "cost", f"{_tier_bit('tier')} AS billed_tier"),
        timely_refunds.selectExpr(
            *PERSON_KEYS, "covered_month AS bill_month", "true AS credited"
        ),
        census.selectExpr(
            *_MEMBER_KEYS, f"{_tier_bit('benefit_option')} AS enrolled_tier"
        ),
        payroll.select(*_MEMBER_KEYS, "payroll_total"),
        clean_employees(tables["employee_master"]).select(
            *_MEMBER_KEYS, has_left().alias("has_left")
        ),
    )
    members = materialize(
        combined.groupBy(*_MEMBER_KEYS).agg(
            bit_or("billed_tier").alias("billed_tiers"),
            bit_or("enrolled_tier").alias("enrolled_tiers"),
            F.max("cost").alias("cost"),
            F.max("payroll_total").alias("deducted"),
            every("has_left").alias("has_left"),
            expr("count(credited) > 0 AS credited"),
        )
    )
    extract_availability = members.groupBy(*SCOPE_KEYS).agg(
        expr("count(enrolled_tiers) > 0 AS has_census"),
        expr("count(deducted) > 0 AS has_payroll"),
    )
    billed_members = members.filter("ssn IS NOT NULL AND billed_tiers IS NOT NULL")
    return join_aggregate(billed_members, extract_availability, SCOPE_KEYS)


def _tier_bit(column: str) -> str:
    """Return SQL that encodes each tier as a distinct bit flag, using 1 for unknown tiers."""
    return f"shiftleft(1, int(coalesce(array_position(array({to_sql_literals(TIERS)}), {column}), 0)))"
