"""Loader for the medical invoice: one flat sheet of current and retro lines, keyed by SSN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tieout.functions.codes import map_tier
from tieout.functions.dates import parse_month
from tieout.functions.text import clean_identifier, contains_text
from tieout.operators.columns import (
    drop_columns,
    nullify_missing_tokens,
    drop_null_rows,
)
from tieout.operators.copies import expand_copies, fingerprint_rows, merge_extracts
from tieout.profiles import DEFAULT_PROFILES, MEDICAL, Profiles, TieredProfile
from tieout.schemas import DATA_COLUMNS
from tieout.sources.tables import Data, open_tables

RETRO_ACTIVITY = "Retroactivity"

_INVOICE_COLUMNS = tuple(DATA_COLUMNS["medical_invoice"])
_LINE_COLUMNS = (
    "ssn",
    "member_hcc_id",
    "subscriber_full_name",
    "account_name_detail",
    "coverage_month",
    "covered_month",
    "tier",
    "contract_size",
    "activity",
    "is_retro",
    "is_cobra",
    "cost",
)


def medical_invoice_load(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Merge the medical invoice files into lines with normalized tiers and retro and COBRA flags.

    A line is flagged as COBRA if its account name contains "COBRA". An unparseable tier or covered
    month is set to null and the line is retained.
    """
    lines = clean_medical_lines(
        open_tables(spark, data)["medical_invoice"], profiles.medical
    )
    return expand_copies(merge_extracts(lines, *_LINE_COLUMNS))


def clean_medical_lines(raw: DataFrame, profile: TieredProfile = MEDICAL) -> DataFrame:
    """Clean member lines for merging and drop balance rows, which have no bill number."""
    billed = drop_null_rows(
        nullify_missing_tokens(raw, _INVOICE_COLUMNS), "bill_number"
    )
    lines = (
        fingerprint_rows(billed, _INVOICE_COLUMNS)
        .withColumnsRenamed({"member_ssn": "ssn", "total_premium": "cost"})
        .withColumns(
            {
                "benefit": lit(profile.benefit),
                "ssn": clean_identifier("ssn", "-"),
                "covered_month": parse_month(col("coverage_month")),
                "tier": map_tier("contract_type", profile),
                "is_retro": expr(f"activity <=> '{RETRO_ACTIVITY}'"),
                "is_cobra": contains_text("account_name_detail", "COBRA"),
            }
        )
    )
    carrier_columns = [
        ("bill_number", "account_hcc_id_detail"),
        ("subscription_hcc_id", "member_dob"),
    ]
    return drop_columns(lines, ("plan_hcc_id", "contract_type"), carrier_columns)


def active_medical_lines(raw: DataFrame, profile: TieredProfile = MEDICAL) -> DataFrame:
    """Return the cleaned lines to reconcile against payroll, excluding retro and COBRA lines."""
    return clean_medical_lines(raw, profile).filter("NOT is_retro AND NOT is_cobra")
