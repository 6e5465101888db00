"""Pure-Python reference for validating, landing and merging workbooks one at a time."""

import datetime as dt
import re
from decimal import Decimal

from tieout.operators.columns import MISSING_TOKENS
from tieout.schemas import DATA_COLUMNS, LANDING_TABLES

Book = dict[str, dict[int, list]]

_VISION_HEADERS = {
    "Membership Details": (2, {"Subscriber Name", "Product Type", " Premium Amount"}),
    "Eligibility Changes": (4, {"Subscriber Name", "Product Type", "Prem. Adj"}),
}


def validate_workbook(file_kind: str, workbook: Book | None) -> tuple[str, int]:
    """Return the workbook's validation status and the number of missing headers."""
    if workbook is None:
        return "unreadable", 0
    first_sheet = next(iter(workbook.values()))
    if file_kind == "vision":
        if not _VISION_HEADERS.keys() <= workbook.keys():
            return "missing_sheet", 0
        n_missing = sum(
            len(required - set(workbook[sheet].get(row_no, ())))
            for sheet, (row_no, required) in _VISION_HEADERS.items()
        )
    elif file_kind == "life":
        markers = [
            row_no
            for row_no, cells in first_sheet.items()
            if cells[0] == "Current Premium"
        ]
        if not markers:
            return "missing_marker", 0
        n_missing = len(
            {"CERT NO.", "NAME"} - set(first_sheet.get(min(markers) + 1, ()))
        )
    else:
        n_missing = len(
            set(DATA_COLUMNS.get(LANDING_TABLES.get(file_kind), ()))
            - set(_names(first_sheet))
        )
    return ("missing_header", n_missing) if n_missing else ("ok", 0)


def parse_records(workbook: Book) -> tuple[set[str], dict[int, dict]]:
    """Return the first sheet's column names and its records, keyed by row number."""
    first_sheet = next(iter(workbook.values()))
    names = _names(first_sheet)
    positions = {name: names.index(name) for name in names if name}
    return set(positions), {
        row_no: {
            name: cells[idx] if idx < len(cells) else None
            for name, idx in positions.items()
        }
        for row_no, cells in first_sheet.items()
        if row_no > 1
    }


def to_landing_rows(metadata: dict, workbook: Book) -> list[dict]:
    """Convert a valid workbook to rows for its landing table."""
    schema = DATA_COLUMNS.get(LANDING_TABLES[metadata["file_kind"]])
    if schema is None:
        return [
            metadata | {"sheet": sheet, "row_no": row_no, "cells": cells}
            for sheet, rows in workbook.items()
            for row_no, cells in rows.items()
        ]
    return [
        metadata
        | {"row_no": row_no}
        | {name: _cast_cell(row[name], dtype) for name, dtype in schema.items()}
        for row_no, row in parse_records(workbook)[1].items()
    ]


def merge_workbooks(workbooks: list[Book]) -> list[dict]:
    """Full outer join the workbooks in order on their common columns, using null-safe equality."""
    columns, merged_rows = set(), []
    for workbook in workbooks:
        incoming_columns, records = parse_records(workbook)
        incoming_rows = [
            {
                name: cell
                for name, cell in row.items()
                if cell not in (None, *MISSING_TOKENS)
            }
            for row in records.values()
        ]
        join_keys = columns & incoming_columns
        matches = [
            (i, j)
            for i, left in enumerate(merged_rows)
            for j, right in enumerate(incoming_rows)
            if join_keys and all(left.get(key) == right.get(key) for key in join_keys)
        ]
        matched_left, matched_right = {i for i, _ in matches}, {j for _, j in matches}
        merged_rows = [
            *(merged_rows[i] | incoming_rows[j] for i, j in matches),
            *(row for i, row in enumerate(merged_rows) if i not in matched_left),
            *(row for j, row in enumerate(incoming_rows) if j not in matched_right),
        ]
        columns |= incoming_columns
    return merged_rows


def _names(sheet: dict[int, list]) -> list[str | None]:
    return [
        header and re.sub("[ /]", "_", header.lower()) for header in sheet.get(1, ())
    ]


def _cast_cell(cell: str | None, dtype: str):
    if cell is None or dtype == "string":
        return cell
    if dtype == "date":
        return (
            dt.date.fromisoformat(cell)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", cell)
            else None
        )
    if not re.fullmatch(r"[+-]?\d{1,15}(\.\d+)?", cell):
        return None
    if dtype == "double":
        return float(cell)
    return (
        round(Decimal(cell)) if dtype == "int" else round(Decimal(cell), int(dtype[-2]))
    )
