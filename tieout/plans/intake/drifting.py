"""Merge each month's workbooks, handling schema drift between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    collect_set,
    concat_ws,
    expr,
    flatten,
    sort_array,
    when,
    zip_with,
)

from tieout.functions.money import parse_number
from tieout.operators.columns import select_report
from tieout.operators.copies import expand_copies
from tieout.operators.drift import merge_drifting_extracts
from tieout.operators.skew import join_aggregate
from tieout.plans.intake.landing import header_rows
from tieout.plans.intake.scanning import scan_inbox
from tieout.schemas import FLAT_FILE_SCHEMAS, SCOPE_KEYS, SHEET_KEYS
from tieout.sources.tables import Data, Tables, open_tables
from tieout.sources.workbooks import worksheet_rows
from tieout.workspace import materialize

# The base census columns, plus the column added in newer exports.
_CENSUS_COLUMNS = (*FLAT_FILE_SCHEMAS["census"], "enrolled_through")
_KINDS = ("employee", "census", "payroll", "medical")
_NUMERIC_COLUMNS = [
    f"{kind} {name}"
    for kind in _KINDS
    for name, data_type in FLAT_FILE_SCHEMAS[kind].items()
    if data_type not in ("string", "date")
]


def census_schema_drift_merge(
    spark: SparkSession, data: Data, pattern: str | None = None
) -> DataFrame:
    """Merge each month's census workbooks, allowing their schemas to differ.

    Rows match if all shared columns are equal, including columns omitted from the output.
    """
    merged = merge_drifting_extracts(
        *_read_first_sheets(open_tables(spark, data), pattern, ["census"])
    )
    select_exprs = (
        f"try_element_at(record, '{name}') AS {name}" for name in _CENSUS_COLUMNS
    )
    return expand_copies(select_report(merged, select_exprs))


def extract_schema_drift_merge(
    spark: SparkSession, data: Data, pattern: str | None = None
) -> DataFrame:
    """Merge each month's HR and medical workbooks by file kind, preserving all source columns.

    `headers` holds the sorted column names for the scope and kind, and `cells` the row's values.
    Numeric columns are first normalized to four decimals so that rows match despite float error.
    """
    rows, files = _read_first_sheets(open_tables(spark, data), pattern, _KINDS)
    with_header = rows.join(files.select(*SHEET_KEYS, "header"), list(SHEET_KEYS))
    normalized = with_header.withColumn(
        "cells", zip_with("header", "cells", _normalize_cell)
    )
    merged = merge_drifting_extracts(normalized.drop("header"), files)

    extract_keys = [*SCOPE_KEYS, "file_kind"]
    column_names = array_except(flatten(collect_set("header")), expr("array('', NULL)"))
    headers = files.groupBy(*extract_keys).agg(
        sort_array(column_names).alias("headers")
    )
    cells_expr = "transform(headers, name -> try_element_at(record, name)) AS cells"
    joined = join_aggregate(merged, headers, extract_keys)
    return expand_copies(select_report(joined, ("file_kind", "headers", cells_expr)))


def _read_first_sheets(
    tables: Tables, pattern: str | None, kinds: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first-sheet data rows of readable files, and the files with their `header`."""
    grid = materialize(
        worksheet_rows(scan_inbox(tables, pattern, kinds)).filter("sheet_no = 1")
    )
    files = grid.select(*SHEET_KEYS, "file_kind", "received_at").distinct()
    return grid.filter("row_no > 1"), files.join(
        header_rows(grid), list(SHEET_KEYS), "left"
    )


def _normalize_cell(name: Column, cell: Column) -> Column:
    is_numeric = concat_ws(" ", "file_kind", name).isin(*_NUMERIC_COLUMNS)
    number = parse_number(cell, scale=4, precision=20).cast("string")
    return coalesce(when(is_numeric, number), cell)
