"""Root cause analysis of medical variances, covering errors on the bill, in payroll, or both."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_replace

from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_census, clean_employees, clean_payroll
from tieout.plans.variances.coverage import latest_elections
from tieout.plans.variances.leavers import STATUS_IN_EFFECT, employment_status_spans
from tieout.plans.variances.members import union_bill_and_payroll, compare_members
from tieout.plans.variances.pricing import medical_rate_history
from tieout.plans.variances.slips import match_mistyped_ssns
from tieout.profiles import DEFAULT_PROFILES, Profiles, TieredProfile
from tieout.schemas import MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

# Each cause's share of bill minus payroll, based on each side's deviation from the enrolled rate.
_CAUSE_EXPRS = {
    "late_enrollment": "bill.absent",
    "missed_deduction": "-payroll.absent",
    "late_termination": "IF(is_leaver, bill.unenrolled - payroll.unenrolled, 0)",
    "not_enrolled": "IF(is_leaver, 0, bill.unenrolled - payroll.unenrolled)",
    "tier_change": "bill.other_tier - payroll.other_tier",
    "stale_rate": "bill.old_rate - payroll.old_rate",
    "proration": "bill.partial - payroll.partial",
    "doubled_bill": "bill.repeated",
    "doubled_deduction": "-payroll.repeated",
}
CAUSES = ("mistaken_identity", *_CAUSE_EXPRS, "rounding", "unexplained")

# The thresholds are fractions of the premium: the minimum for a full premium rather than an
# instalment, and the upper bound for a month prorated by at least one day.
_FULL_PREMIUM_THRESHOLD = Decimal("0.75")
_PARTIAL_MONTH_THRESHOLD = Decimal("0.97")
_ROUNDING_TOLERANCE = Decimal("0.10")


def variance_root_causes(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Break down each member's medical variance by cause and identify the largest.

    Bill and payroll should both equal the rate of the member's enrolled tier in the HR census, so
    each side's deviation from that rate is attributed separately. Charges without an enrollment are
    a `late_termination` if the employee master shows the member as terminated, else `not_enrolled`.

    The variances of a bill-only member and a payroll-only member are attributed entirely to
    `mistaken_identity` if their SSNs have the same digits, differ by one typo, or map to the same
    employee number. The amounts follow the variance's sign convention and sum to it; any residual
    is `unexplained`.
    """
    issues = _issues_with_rates(open_tables(spark, data), profiles.medical)
    issues = _with_deviations(issues, "bill", "billed", profiles.medical.tolerance)
    issues = _with_deviations(issues, "payroll", "deducted", profiles.medical.tolerance)
    amount_exprs = {"mistaken_identity": "IF(is_mistaken, variance, 0)"}
    amount_exprs |= {
        cause: f"IF(is_mistaken, 0, {expr})" for cause, expr in _CAUSE_EXPRS.items()
    }
    residual = " - ".join(["variance", *amount_exprs])
    amount_exprs["rounding"] = (
        f"IF(abs({residual}) <= {_ROUNDING_TOLERANCE}, {residual}, 0)"
    )
    amount_exprs["unexplained"] = " - ".join(["variance", *amount_exprs])
    breakdown = issues.selectExpr(
        *SCOPE_KEYS,
        "ssn",
        "status",
        "variance",
        *(
            f"CAST({expr} AS {MONEY_TYPE}) AS {cause}"
            for cause, expr in amount_exprs.items()
        ),
    )
    max_abs_amount = f"greatest({', '.join(f'abs({cause})' for cause in CAUSES)})"
    when_clauses = " ".join(f"WHEN abs({cause}) THEN '{cause}'" for cause in CAUSES)
    return breakdown.selectExpr(
        "*", f"CASE nullif({max_abs_amount}, 0) {when_clauses} END AS main_cause"
    )


def _issues_with_rates(tables: Tables, profile: TieredProfile) -> DataFrame:
    """Return members with an issue, adding their rate card (`card`) and expected premium (`due`)."""
    member_keys = [*SCOPE_KEYS, "ssn"]
    members = compare_members(
        union_bill_and_payroll(tables, profile),
        profile,
        F.expr("min(IF(on_bill, amount, NULL)) AS bill_smallest"),
        F.expr("max(IF(on_bill, amount, NULL)) AS bill_largest"),
        F.expr("min(IF(on_bill, NULL, amount)) AS payroll_smallest"),
        F.expr("max(IF(on_bill, NULL, amount)) AS payroll_largest"),
    )
    issues = materialize(
        members.filter("status != 'good'").withColumn("digits", _ssn_digits())
    )
    employees = clean_employees(tables["employee_master"]).withColumn(
        "ssn", _ssn_digits()
    )
    payroll = clean_payroll(tables["payroll_deductions"], profile)
    mismatches = add_constant_columns(
        _find_identity_mismatches(issues, employees, payroll), is_mistaken=True
    )
    census = clean_census(tables["benefit_census"], profile).withColumn(
        "digits", _ssn_digits()
    )
    spans = (
        employment_status_spans(employees)
        .filter("is_leaver")
        .withColumnRenamed("ssn", "digits")
    )
    terminated = issues.join(spans, ["employer_id", "digits"]).filter(STATUS_IN_EFFECT)
    rate_cards = (
        medical_rate_history(tables["rate_cards"])
        .groupBy(*SCOPE_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(tier, expected, earlier_premiums))) AS card"
            )
        )
    )
    enriched = (
        issues.join(mismatches, member_keys, "left")
        .join(terminated.select(*member_keys, "is_leaver"), member_keys, "left")
        .join(
            latest_elections(census, [*SCOPE_KEYS, "digits"]),
            [*SCOPE_KEYS, "digits"],
            "left",
        )
    )
    return join_aggregate(enriched, rate_cards, SCOPE_KEYS, "left").selectExpr(
        "*",
        "filter(card, rate -> rate.tier = tier) AS own_rate",
        "IF(elections IS NULL, 0, get(own_rate, 0).expected) AS due",
    )


def _find_identity_mismatches(
    issues: DataFrame, employees: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Find bill-only and payroll-only members who are the same person as one on the other side.

    Members are grouped by a shared `alias` (SSN digits or employee number) rather than joined
    pairwise. Matches on mistyped SSNs are also included.
    """
    member_keys = [*SCOPE_KEYS, "ssn"]
    alias_keys = [*SCOPE_KEYS, "alias"]
    unmatched = issues.filter("bill_lines = 0 OR payroll_rows = 0")
    master_ids = employees.selectExpr(
        "employer_id", "ssn AS digits", "employee_number"
    ).distinct()
    payroll_ids = payroll.select(*member_keys, "employee_number")
    candidates = union_by_name(
        unmatched.join(master_ids, ["employer_id", "digits"], "left"),
        unmatched.join(payroll_ids.distinct(), member_keys),
    )
    alias_expr = "explode(array('ssn ' || digits, 'number ' || nullif(employee_number, ''))) AS alias"
    aliases = candidates.selectExpr(
        *member_keys, "bill_lines > 0 AS on_bill", alias_expr
    ).dropna()
    alias_flags = aliases.groupBy(*alias_keys).agg(
        F.expr("min(on_bill) < max(on_bill) AS on_both")
    )
    alias_matches = join_aggregate(
        aliases, alias_flags.filter("on_both"), alias_keys, "semi"
    ).select(*member_keys)
    typo_matches = match_mistyped_ssns(issues).selectExpr(
        *SCOPE_KEYS, "explode(array(bill_ssn, payroll_ssn)) AS ssn"
    )
    return alias_matches.union(typo_matches).distinct()


def _ssn_digits() -> Column:
    return nullif(regexp_replace("ssn", "[^0-9]", ""), lit(""))


def _with_deviations(
    issues: DataFrame, side: str, total_col: str, tolerance: Decimal
) -> DataFrame:
    """Add a struct column named after `side` that breaks down its total's deviation from `due`."""
    # Rows that are each about a full premium are duplicates; smaller ones are instalments.
    min_col = f"{side}_smallest"
    max_col = f"{side}_largest"
    nearest_amount = (
        f"IF(abs({max_col} - due) < abs({min_col} - due), {max_col}, {min_col})"
    )
    deduped_amount = f"IF(due > 0 AND {min_col} >= {_FULL_PREMIUM_THRESHOLD} * due, {nearest_amount}, {total_col})"

    # Current premium of the tier whose current or past rate matches, preferring the enrolled tier.
    prices = "array_append(rate.earlier_premiums, rate.expected)"
    matches_price = f"exists({prices}, price -> abs(price - once) <= {tolerance})"
    tier_premium = f"get(filter(own_rate || card, rate -> {matches_price}), 0).expected"

    deviations = f"""struct(
        {total_col} - once AS repeated,
        IF(elections IS NULL, once, 0) AS unenrolled,
        IF(due > 0 AND once <= 0, once - due, 0) AS absent,
        coalesce(tier_premium - due, 0) AS other_tier,
        IF(abs(once - tier_premium) > {tolerance}, once - tier_premium, 0) AS old_rate,
        IF(tier_premium IS NULL AND once > 0 AND once < {_PARTIAL_MONTH_THRESHOLD} * due, once - due, 0)
            AS partial)"""
    return (
        issues.selectExpr("*", f"{deduped_amount} AS once")
        .selectExpr(
            "*", f"IF(due > 0 AND once > 0, {tier_premium}, NULL) AS tier_premium"
        )
        .selectExpr(*issues.columns, f"{deviations} AS {side}")
    )
