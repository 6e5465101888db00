"""Loader for the life carrier's report: paginated member sections with one column per coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tieout.functions.money import is_number, parse_number
from tieout.operators.columns import filter_member_rows, nullify_missing_tokens
from tieout.operators.copies import expand_copies, fingerprint_rows, merge_extracts
from tieout.operators.grid import (
    SectionLayout,
    split_sections,
    starts_with_marker,
    unpivot_coverages,
)
from tieout.operators.skew import Repartitioner, left_in_place
from tieout.profiles import COVERAGES
from tieout.schemas import FILE_KEYS, SCOPE_KEYS, SHEET_KEYS
from tieout.session import run_concurrently
from tieout.sinks.versioned import publish
from tieout.sources.tables import Data, open_tables
from tieout.workspace import new_temp_path

# The carrier's section markers and headers. The certificate number is the member's SSN.
REPORT_LAYOUT = SectionLayout(
    current_marker="Current Premium",
    adjustment_marker="Adjustments",
    columns={
        "certificate": "CERT NO.",
        "name": "NAME",
        **{name: name for name in COVERAGES},
    },
    required=("certificate", "name"),
)


def life_report_load(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Parse the life reports into one row per section, member and coverage.

    Files without the opening marker are listed in the `unmarked_files` table. Non-numeric coverage
    cells are written to the `quarantine` table.
    """
    grid = open_tables(spark, data)["life_sheets"]
    output_dir = output_dir or new_temp_path(spark, "life-report")
    run_concurrently(
        spark,
        lambda: publish(unmarked_files(grid), f"{output_dir}/unmarked_files"),
        lambda: publish(find_invalid_premiums(grid), f"{output_dir}/quarantine"),
    )
    members = merge_extracts(
        clean_life_members(grid), "section", "ssn", "name", *COVERAGES
    )
    return expand_copies(unpivot_life_premiums(members))


def clean_life_members(grid: DataFrame) -> DataFrame:
    """Extract both sections' member rows for merging, with one string column per coverage."""
    rows = nullify_missing_tokens(
        split_sections(grid, REPORT_LAYOUT), REPORT_LAYOUT.columns
    )
    members = fingerprint_rows(
        filter_member_rows(rows, "certificate"), ("section", *REPORT_LAYOUT.columns)
    )
    # Restore the leading zeros lost when a certificate is stored as a number.
    ssn_expr = "lpad(certificate, greatest(9, length(certificate)), '0') AS ssn"
    return members.selectExpr("* EXCEPT (certificate)", ssn_expr)


def current_members(
    grid: DataFrame, *columns: str, gather: Repartitioner = left_in_place
) -> DataFrame:
    """Return merged member rows with their copy counts, excluding the adjustments section."""
    members = clean_life_members(grid).filter("section = 'current'")
    return merge_extracts(gather(members, ("ssn", *SCOPE_KEYS)), *columns)


def unpivot_life_premiums(members: DataFrame) -> DataFrame:
    """Unpivot the coverage columns into `coverage` and `amount`, keeping zero premiums."""
    coverages = [name for name in members.columns if name in COVERAGES]
    id_columns = [name for name in members.columns if name not in COVERAGES]
    cells = unpivot_coverages(members, id_columns, coverages).filter(
        is_number(col("cell"))
    )
    return cells.select(
        *id_columns, "coverage", parse_number(col("cell")).alias("amount")
    )


def find_invalid_premiums(grid: DataFrame) -> DataFrame:
    """Return the file, sheet, row and coverage of each non-empty, non-numeric premium cell."""
    cells = unpivot_coverages(
        clean_life_members(grid), (*SHEET_KEYS, "row_no"), COVERAGES
    )
    return cells.filter(~is_number(col("cell")))


def unmarked_files(grid: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed because no sheet has the opening marker."""
    files = grid.groupBy(*FILE_KEYS).agg(
        F.max(starts_with_marker(REPORT_LAYOUT.current_marker)).alias("marked"),
        count("*").alias("sheet_rows"),
    )
    return files.filter("NOT marked").drop("marked")
