"""Loaders for the three monthly HR extracts and the name crosswalk.

The `clean_*` functions are narrow transformations and do not shuffle. Each extract row carries a
fingerprint of its source values, so jobs that are sensitive to duplicates should pass the result
to `merge_extracts` with only the columns they need. Other jobs can use the result directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tieout.functions.codes import map_codes, map_coverage
from tieout.functions.money import override_amounts, round_money
from tieout.functions.text import clean_identifier, strip_text
from tieout.operators.columns import filter_benefit, nullify_missing_tokens
from tieout.operators.copies import expand_copies, fingerprint_rows, merge_extracts
from tieout.profiles import (
    DEFAULT_PROFILES,
    CoverageProfile,
    Profile,
    Profiles,
    TieredProfile,
    benefit_codes,
)
from tieout.schemas import DATA_COLUMNS, ORG_CODES
from tieout.sources.tables import Data, open_tables

EMPLOYEE_COLUMNS = tuple(DATA_COLUMNS["employee_master"])
CENSUS_COLUMNS = tuple(DATA_COLUMNS["benefit_census"])
PAYROLL_COLUMNS = tuple(DATA_COLUMNS["payroll_deductions"])


def employee_master_load(spark: SparkSession, data: Data) -> DataFrame:
    """Merge and clean the employee master extracts for each employer and month.

    Resent rows are deduplicated. Rows with a missing or duplicate identifier are retained.
    """
    employees = clean_employees(open_tables(spark, data)["employee_master"])
    return expand_copies(merge_extracts(employees, *EMPLOYEE_COLUMNS))


def census_load(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Merge and clean the benefit census extracts, keeping medical and vision elections.

    A row resent with a different tier is not a duplicate, so both elections are retained.
    """
    census = clean_census(open_tables(spark, data)["benefit_census"], *profiles.tiered)
    columns = (
        "benefit",
        "employee_number",
        "ssn",
        "deduction_benefit_long",
        "benefit_option",
    )
    return expand_copies(merge_extracts(census, *columns))


def payroll_load(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Merge and clean the payroll deductions, mapping each to its benefit and coverage.

    Only exact code matches for the three benefits are kept; `unmapped_code_report` lists the rest.
    Totals are unchanged except for the one-cent overrides configured in the profiles.
    """
    payroll = clean_payroll(
        open_tables(spark, data)["payroll_deductions"], *profiles.all
    )
    return expand_copies(
        merge_extracts(payroll, "benefit", "coverage", *PAYROLL_COLUMNS)
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    """Normalize employee identifiers and org codes, and round pay rates to cents."""
    org_codes = {name: strip_text(name) for name in ORG_CODES}
    pay_rate = {"hourly_pay_rate": round_money("hourly_pay_rate")}
    return _clean_extract(raw, EMPLOYEE_COLUMNS, org_codes | pay_rate)


def clean_census(raw: DataFrame, *profiles: TieredProfile) -> DataFrame:
    """Return cleaned elections for the given benefits (medical and vision by default)."""
    profiles = profiles or DEFAULT_PROFILES.tiered
    elections = filter_benefit(raw, *benefit_codes(*profiles))
    return _clean_extract(
        elections, CENSUS_COLUMNS, {"benefit": _benefit_column(profiles)}
    )


def clean_payroll(raw: DataFrame, *profiles: Profile) -> DataFrame:
    """Clean deductions for the given benefits (all three by default) and apply amount overrides."""
    profiles, code = profiles or DEFAULT_PROFILES.all, col("deduction_benefit_code")
    updates = {
        "benefit": _benefit_column(profiles),
        "coverage": lit(None).cast("string"),
    }
    for profile in profiles:
        if isinstance(profile, CoverageProfile):
            updates["coverage"] = map_coverage(code, profile)
    updates |= corrected_amounts(*(p for p in profiles if isinstance(p, TieredProfile)))
    return _clean_extract(
        filter_benefit(raw, *benefit_codes(*profiles)), PAYROLL_COLUMNS, updates
    )


def corrected_amounts(*profiles: TieredProfile) -> dict[str, Column]:
    """Build expressions that apply each profile's amount overrides to its deduction codes."""
    updates = {}
    code = col("deduction_benefit_code")
    for profile in profiles:
        for name, amounts in profile.amount_overrides.items():
            matches_profile = code.isin(*profile.deduction_codes)
            overridden = when(matches_profile, override_amounts(name, amounts))
            updates[name] = overridden.otherwise(updates.get(name, col(name)))
    return updates


def clean_crosswalk(raw: DataFrame) -> DataFrame:
    """Clean the crosswalk for the audits, trimming subscriber names but not employee numbers."""
    entries = nullify_missing_tokens(raw, ("subscriber_name", "employee_number"))
    return entries.withColumn("subscriber_name", strip_text("subscriber_name"))


def _clean_extract(
    raw: DataFrame, columns: Sequence[str], updates: dict[str, Column]
) -> DataFrame:
    ids = {
        "employee_number": strip_text("employee_number"),
        "ssn": clean_identifier("ssn", " "),
    }
    return fingerprint_rows(nullify_missing_tokens(raw, columns), columns).withColumns(
        ids | updates
    )


def _benefit_column(profiles: Sequence[Profile]) -> Column:
    """Build the benefit column, as a literal if possible so Spark drops it from group/join keys."""
    if len(profiles) == 1:
        return lit(profiles[0].benefit)
    return map_codes("deduction_benefit_code", benefit_codes(*profiles))
