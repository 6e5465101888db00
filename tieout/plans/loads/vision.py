"""Loader for the vision invoice: membership and eligibility change sheets, keyed by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from tieout.functions.codes import map_tier
from tieout.functions.money import is_number, strip_money_formatting, parse_money
from tieout.functions.text import strip_text
from tieout.operators.columns import (
    drop_zero_amounts,
    nullify_missing_tokens,
    drop_null_rows,
)
from tieout.operators.copies import expand_copies, fingerprint_rows, merge_extracts
from tieout.operators.grid import SheetLayout, sheet_table
from tieout.plans.loads.medical import RETRO_ACTIVITY
from tieout.profiles import DEFAULT_PROFILES, VISION, Profiles, TieredProfile
from tieout.schemas import FILE_KEYS, SHEET_KEYS
from tieout.sinks.versioned import publish
from tieout.sources.tables import Data, open_tables
from tieout.workspace import new_temp_path

# The carrier's sheets and headers. Three headers have a leading space.
MEMBERSHIP_LAYOUT = SheetLayout(
    sheet="Membership Details",
    header_row=2,
    columns={
        "member_id": "Member ID No.",
        "subscriber_name": "Subscriber Name",
        "carrier_employee_number": " Employee Number",
        "group_number": "Group No./ Suffix",
        "member_class": "Class",
        "volume": "Volume",
        "product_type": "Product Type",
        "contract_type": "Contract Type",
        "number_covered": " Number Covered",
        "amount": " Premium Amount",
        "cobra_end_date": "COBRA End Date",
    },
    required=("subscriber_name", "product_type", "amount"),
)
CHANGES_LAYOUT = SheetLayout(
    sheet="Eligibility Changes",
    header_row=4,
    columns={
        "member_id": "Member ID Number",
        "subscriber_name": "Subscriber Name",
        "product_type": "Product Type",
        "effective_date": "Effective Date",
        "amount": "Prem. Adj",
        "reason_code": "Reason Code",
    },
    required=("subscriber_name", "product_type", "amount"),
)
_SHEET_COLUMNS = tuple({**MEMBERSHIP_LAYOUT.columns, **CHANGES_LAYOUT.columns})
_LINE_COLUMNS = ("member_id", "subscriber_name", "tier", "is_retro", "is_cobra", "cost")


def vision_invoice_load(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Extract membership and change lines from the vision worksheets and parse their amounts.

    Lines with a non-numeric amount are excluded and written to the `quarantine` table.
    """
    grid = open_tables(spark, data)["vision_sheets"]
    output_dir = output_dir or new_temp_path(spark, "vision-lines")
    publish(find_invalid_amounts(grid), f"{output_dir}/quarantine")
    return expand_copies(
        merge_extracts(clean_vision_lines(grid, profiles.vision), *_LINE_COLUMNS)
    )


def clean_vision_lines(grid: DataFrame, profile: TieredProfile = VISION) -> DataFrame:
    """Clean lines from both sheets for merging, flagging changes with a reason code as retro."""
    # Use a generator to parse the cost once; a plain expression is re-evaluated in every filter.
    cost = explode(array(parse_money("amount"))).alias("cost")
    parsed = (
        _billed_rows(grid)
        .select("*", cost)
        .filter("amount IS NULL OR cost IS NOT NULL")
    )
    lines = drop_zero_amounts(
        parsed, "cost", unless=f"sheet = '{MEMBERSHIP_LAYOUT.sheet}'"
    )
    enriched = fingerprint_rows(lines, ("sheet", *_SHEET_COLUMNS)).withColumns(
        {
            "benefit": lit(profile.benefit),
            "subscriber_name": strip_text("subscriber_name"),
            "tier": map_tier("contract_type", profile),
            "activity": expr(
                f"IF(reason_code IS NULL, 'Activity', '{RETRO_ACTIVITY}')"
            ),
            "is_retro": expr("reason_code IS NOT NULL"),
            "is_cobra": expr("cobra_end_date IS NOT NULL"),
        }
    )
    return enriched.select(
        *FILE_KEYS, "fingerprint", "benefit", "activity", *_LINE_COLUMNS
    )


def find_invalid_amounts(grid: DataFrame) -> DataFrame:
    """Return the file, sheet and row of each line with a non-numeric amount."""
    invalid_rows = _billed_rows(grid).filter(
        ~is_number(strip_money_formatting("amount"))
    )
    return invalid_rows.select(*SHEET_KEYS, "row_no", "amount")


def _billed_rows(grid: DataFrame) -> DataFrame:
    """Extract rows from both sheets, dropping footnotes and totals, which have no product type."""
    rows = nullify_missing_tokens(
        sheet_table(grid, MEMBERSHIP_LAYOUT, CHANGES_LAYOUT), _SHEET_COLUMNS
    )
    return drop_null_rows(rows, "product_type")
