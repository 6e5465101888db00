"""Validate that workbooks have the sheets, markers and headers required by downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_intersect, col, expr, size, when

from tieout.functions.text import string_array_literal
from tieout.operators.grid import (
    SectionLayout,
    SheetLayout,
    normalize_headers,
    starts_with_marker,
)
from tieout.plans.intake.scanning import scan_inbox
from tieout.plans.loads.life import REPORT_LAYOUT
from tieout.plans.loads.vision import CHANGES_LAYOUT, MEMBERSHIP_LAYOUT
from tieout.schemas import FILE_KEYS, FLAT_FILE_SCHEMAS
from tieout.sinks.versioned import publish
from tieout.sources.tables import Data, open_tables
from tieout.workspace import new_temp_path, materialize

_VISION_SHEETS = (MEMBERSHIP_LAYOUT, CHANGES_LAYOUT)


def workbook_validation(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Validate that each incoming workbook is readable and has the expected layout.

    Invalid files are listed in the `quarantine` table with a reason that never includes cell data.
    """
    output_dir = output_dir or new_temp_path(spark, "validation")
    scanned = scan_inbox(open_tables(spark, data), pattern, report_dir=output_dir)
    file_statuses = materialize(validate_workbooks(scanned))
    publish(file_statuses.filter("status != 'ok'"), f"{output_dir}/quarantine")
    return file_statuses.drop("problem")


def validate_workbooks(scanned: DataFrame) -> DataFrame:
    """Return one row per scanned file, with `status` set to the first failed check or `ok`."""
    is_life_sheet = expr("file_kind = 'life' AND sheet_no = 1")
    marker_row = when(
        is_life_sheet & starts_with_marker(REPORT_LAYOUT.current_marker), col("row_no")
    )
    # Filter first so that only file-level records, marker rows and header rows are shuffled.
    layout_rows = (
        scanned.withColumns(
            {"marker_row": marker_row, "found": _count_matching_headers(is_life_sheet)}
        )
        .filter("row_no IS NULL OR marker_row IS NOT NULL OR found > 0")
        .withColumn(
            "first_marker", F.min("marker_row").over(Window.partitionBy(*FILE_KEYS))
        )
    )
    files = layout_rows.groupBy(*FILE_KEYS, "file_kind", "first_marker").agg(
        F.max("problem").alias("problem"),
        F.max("sheets").alias("sheets"),
        expr(
            "sum(IF(file_kind != 'life' OR row_no = first_marker + 1, found, 0)) AS found"
        ),
    )
    missing_sheets = array_except(
        string_array_literal(layout.sheet for layout in _VISION_SHEETS), "sheets"
    )
    missing_count = (_required_header_count() - col("found")).cast("int")
    status = (
        when(expr("problem IS NOT NULL"), "unreadable")
        .when(
            expr("file_kind = 'vision'") & (size(missing_sheets) > 0), "missing_sheet"
        )
        .when(expr("file_kind = 'life' AND first_marker IS NULL"), "missing_marker")
        .when(missing_count > 0, "missing_header")
        .otherwise("ok")
    )
    missing_headers = (
        when(status == "missing_header", missing_count)
        .otherwise(0)
        .alias("missing_headers")
    )
    return files.select(
        *FILE_KEYS, "file_kind", status.alias("status"), missing_headers, "problem"
    )


def _count_matching_headers(is_life_sheet: Column) -> Column:
    """Count the required headers in each candidate header row; return 0 for other rows."""

    def count_matches(cells: Column | str, headers) -> Column:
        return size(array_intersect(string_array_literal(headers), cells))

    match_count = when(
        is_life_sheet, count_matches("cells", _required_headers(REPORT_LAYOUT))
    )
    for layout in _VISION_SHEETS:
        is_header = f"file_kind = 'vision' AND sheet = '{layout.sheet}' AND row_no = {layout.header_row}"
        match_count = match_count.when(
            expr(is_header), count_matches("cells", _required_headers(layout))
        )
    normalized_headers = normalize_headers("cells")
    for kind, columns in FLAT_FILE_SCHEMAS.items():
        is_header = f"file_kind = '{kind}' AND sheet_no = 1 AND row_no = 1"
        match_count = match_count.when(
            expr(is_header), count_matches(normalized_headers, columns)
        )
    return match_count.otherwise(0)


def _required_header_count() -> Column:
    counts = {kind: len(columns) for kind, columns in FLAT_FILE_SCHEMAS.items()}
    counts["vision"] = sum(len(layout.required) for layout in _VISION_SHEETS)
    counts["life"] = len(REPORT_LAYOUT.required)
    cases = " ".join(f"WHEN '{kind}' THEN {count}" for kind, count in counts.items())
    return expr(f"CASE file_kind {cases} ELSE 0 END")


def _required_headers(layout: SheetLayout | SectionLayout) -> list[str]:
    return [layout.columns[name] for name in layout.required]
