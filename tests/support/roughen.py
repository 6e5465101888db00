"""Inject data quality errors into a copy of the sample tables. Corrupted values are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from tests.support.books import read_rows, write_table
from tieout.schemas import DATA_COLUMNS, TABLE_SCHEMAS

_DIRTY_STRINGS = (None, None, "", "NA", "#N/A", " ", " x\t", "000000000", "Ünï, Cödé")
_DIRTY_CELLS = (
    *_DIRTY_STRINGS,
    "0",
    "-0.004",
    "2.125",
    "2.135",
    "$1,200.005",
    "1e3",
    "Adjustments",
)
_DIRTY_NUMBERS = {
    "decimal(18,2)": (
        None,
        Decimal(0),
        Decimal("733.12"),
        Decimal("-593.84"),
        Decimal(60_000),
    ),
    "decimal(18,4)": (None, Decimal("20.1250"), Decimal("20.1350"), Decimal(0)),
    "double": (None, 0.0, -1.0, float("inf")),
}
_CORRUPTIBLE_COLUMNS = {
    **DATA_COLUMNS,
    "subscriber_crosswalk": ("subscriber_name", "employee_number"),
    "review_notes": ("employee_number", "note_text"),
}


def create_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables, corrupting 3% of rows, duplicating or resending 3%, and dropping one employer."""
    rng = random.Random(7)
    for name, schema in TABLE_SCHEMAS.items():
        rows = read_rows(source_dir, name)
        for row in rng.sample(rows, len(rows) * 3 // 100):
            _corrupt_row(name, row, rng)
        if "row_no" in schema:
            for offset, row in enumerate(
                rng.choices(rows[::20], k=len(rows) * 3 // 100)
            ):
                rows.append(
                    _duplicate_row(
                        row, 100_000 + offset, name in DATA_COLUMNS and offset % 2
                    )
                )
        if name == "employers":
            rows.pop()
        if name == "rate_cards":
            rows += [
                row | {"tier_no": 9, "premium": -row["premium"]} for row in rows[::41]
            ]
        rng.shuffle(rows)
        write_table(name, rows, target_dir / f"{name}.parquet")
    return str(target_dir)


def _corrupt_row(table: str, row: dict, rng: random.Random) -> None:
    if "cells" in row:
        row["cells"][rng.randrange(len(row["cells"]))] = rng.choice(_DIRTY_CELLS)
    elif table in _CORRUPTIBLE_COLUMNS:
        column = rng.choice(list(_CORRUPTIBLE_COLUMNS[table]))
        dtype = TABLE_SCHEMAS[table][column]
        dirty_values = (
            _DIRTY_STRINGS if dtype == "string" else _DIRTY_NUMBERS.get(dtype, [None])
        )
        row[column] = rng.choice(dirty_values)


def _duplicate_row(row: dict, row_no: int, is_resend: bool) -> dict:
    resend_metadata = {
        "source_file": f"{row['source_file']} again",
        "received_at": row["received_at"] + dt.timedelta(days=20),
    }
    return row | {"row_no": row_no} | (resend_metadata if is_resend else {})
