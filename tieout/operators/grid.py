"""Extract tables from raw worksheet rows.

A grid has one row per worksheet row: the file, `sheet`, `row_no` and the array `cells`. Column
positions vary between deliveries, so they are resolved from each sheet's own header row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, expr, lower, transform, translate

from tieout.functions.text import to_sql_literals, sql_text, string_array_literal
from tieout.operators.skew import join_aggregate
from tieout.schemas import SHEET_KEYS


@dataclass(frozen=True)
class SheetLayout:
    """Layout of a table below a banner on a named sheet. `columns` maps column names to headers."""

    sheet: str
    header_row: int
    columns: Mapping[str, str]
    required: tuple[str, ...]


@dataclass(frozen=True)
class SectionLayout:
    """Layout of a two-section report. Each starts with a marker in column A and a header row."""

    current_marker: str
    adjustment_marker: str
    columns: Mapping[str, str]
    required: tuple[str, ...]


def starts_with_marker(marker: str) -> Column:
    """Return a null-safe check that a grid row's first cell equals the marker."""
    return expr(f"get(cells, 0) <=> {sql_text(marker)}")


def normalize_headers(cells: Column | str) -> Column:
    """Convert header cells to lowercase column names, replacing each space and `/` with `_`."""
    return transform(cells, lambda header: translate(lower(header), " /", "__"))


def promote_header(
    grid: DataFrame,
    headers: DataFrame,
    column_names: Sequence[str],
    expected_headers: Column,
) -> DataFrame:
    """Replace `cells` with the columns `column_names`, located by the `expected_headers` array.

    `headers` has one row per sheet with the array `header`; its other columns are passed through.
    Duplicate headers resolve to the leftmost one. A missing header or header row yields nulls.
    """
    position_cols = {f"at_{index}": index for index in range(len(column_names))}
    header_positions = headers.withColumn("wanted", expected_headers).selectExpr(
        "* EXCEPT (header, wanted)",
        *(
            f"int(array_position(header, wanted[{i}])) - 1 AS {pos}"
            for pos, i in position_cols.items()
        ),
    )
    return join_aggregate(grid, header_positions, SHEET_KEYS, "left").selectExpr(
        f"* EXCEPT (cells, {', '.join(position_cols)})",
        *(
            f"get(cells, {pos}) AS `{name}`"
            for pos, name in zip(position_cols, column_names)
        ),
    )


def sheet_table(grid: DataFrame, *layouts: SheetLayout) -> DataFrame:
    """Extract the rows below each given sheet's header, unioned by column name in one pass."""
    column_names = list(
        dict.fromkeys(name for layout in layouts for name in layout.columns)
    )

    def build_sheet_case(get_value: Callable[[SheetLayout], object]) -> str:
        cases = (
            f"WHEN {sql_text(layout.sheet)} THEN {get_value(layout)}"
            for layout in layouts
        )
        return f"CASE sheet {' '.join(cases)} END"

    def build_header_array(layout: SheetLayout) -> str:
        literals = {name: sql_text(header) for name, header in layout.columns.items()}
        return (
            f"array({', '.join(literals.get(name, 'NULL') for name in column_names)})"
        )

    header_row = build_sheet_case(lambda layout: layout.header_row)
    sheets = grid.filter(
        f"sheet IN ({to_sql_literals(layout.sheet for layout in layouts)})"
    )
    headers = sheets.filter(f"row_no = {header_row}").selectExpr(
        *SHEET_KEYS, "cells AS header"
    )
    data_rows = sheets.filter(f"row_no > {header_row}")
    return promote_header(
        data_rows, headers, column_names, expr(build_sheet_case(build_header_array))
    )


def split_sections(grid: DataFrame, layout: SectionLayout) -> DataFrame:
    """Parse a sectioned report into named columns, with `section` set to current or adjustment.

    The row after the first marker is the header of both sections. Sheets without that marker
    yield no rows, and the adjustment section is optional.
    """
    expected_headers = string_array_literal(layout.columns.values())
    is_adjustment_marker = starts_with_marker(layout.adjustment_marker)
    markers = (
        grid.filter(starts_with_marker(layout.current_marker))
        .groupBy(*SHEET_KEYS)
        .agg(expr("min(row_no) + 1 AS header_row"))
    )
    # Filter to adjustment markers and headers to keep member rows out of this join.
    boundary_rows = grid.filter(
        is_adjustment_marker | arrays_overlap("cells", expected_headers)
    )
    sections = (
        join_aggregate(boundary_rows, markers, SHEET_KEYS)
        .filter(
            expr("row_no = header_row")
            | (is_adjustment_marker & expr("row_no > header_row"))
        )
        .groupBy(*SHEET_KEYS, "header_row")
        .agg(
            expr("max(IF(row_no = header_row, cells, NULL)) AS header"),
            expr("min(nullif(row_no, header_row)) AS adjustment_row"),
        )
    )
    section_expr = """CASE WHEN row_no <= header_row THEN NULL
                      WHEN adjustment_row IS NULL OR row_no < adjustment_row THEN 'current'
                      WHEN row_no > adjustment_row + 1 THEN 'adjustment' END AS section"""
    return (
        promote_header(grid, sections, list(layout.columns), expected_headers)
        .selectExpr("* EXCEPT (header_row, adjustment_row)", section_expr)
        .filter("section IS NOT NULL")
    )


def unpivot_coverages(
    df: DataFrame, id_cols: Sequence[str], coverages: Sequence[str]
) -> DataFrame:
    """Unpivot coverage columns into `coverage` and `cell`, dropping nulls but keeping zeros."""
    return df.unpivot(list(id_cols), list(coverages), "coverage", "cell").filter(
        "cell IS NOT NULL"
    )
