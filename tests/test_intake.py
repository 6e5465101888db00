"""Tests for workbook scanning, validation and ingestion against a sequential Python reference."""

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from operator import itemgetter

import pytest

from tests.support import inbox
from tests.support.books import read_rows
from tests.support.compare import to_multiset, collect_rows
from tests.support.xlsx import build_workbook, read_workbook
from tieout.plans import intake
from tieout.schemas import (
    DATA_COLUMNS,
    FILE_KEYS,
    LANDING_TABLES,
    SCOPE_KEYS,
    TABLE_SCHEMAS,
)
from tieout.sinks.versioned import read_table

file_of = itemgetter(*FILE_KEYS)
scope_of = itemgetter(*SCOPE_KEYS)
CENSUS_RESULT_COLUMNS = (*DATA_COLUMNS["benefit_census"], "enrolled_through")
PAYROLL_HEADER = ["Payroll Total", "SSN", "Deduction/Benefit_Code", "Employee_Number"]
PAYROLL_HEADER += ["Employee_Amount", "Employer_Amount", "payroll_total"]


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def decode_inbox_workbooks(data_dir: str) -> list[tuple[dict, inbox.Book | None]]:
    return [
        (file, read_workbook(file["xlsx"]))
        for file in read_rows(data_dir, "inbox_workbooks")
    ]


def get_expected_landing_rows(data_dir: str, kind: str) -> list[dict]:
    workbooks = [
        (file, workbook)
        for file, workbook in decode_inbox_workbooks(data_dir)
        if file["file_kind"] == kind
    ]
    valid_workbooks = [
        (file, workbook)
        for file, workbook in workbooks
        if inbox.validate_workbook(kind, workbook)[0] == "ok"
    ]
    delivered_keys = {file_of(file) for file, _ in valid_workbooks}
    existing_rows = read_rows(data_dir, LANDING_TABLES[kind])
    new_rows = [
        row
        for file, workbook in valid_workbooks
        for row in inbox.to_landing_rows(file, workbook)
    ]
    return [
        row for row in existing_rows if file_of(row) not in delivered_keys
    ] + new_rows


def get_expected_census_rows(workbooks: list) -> Counter:
    arrival_key = itemgetter(*SCOPE_KEYS, "received_at", "source_file")
    sorted_workbooks = sorted(workbooks, key=lambda pair: arrival_key(pair[0]))
    return to_multiset(
        (*scope, *map(row.get, CENSUS_RESULT_COLUMNS))
        for scope, pairs in itertools.groupby(
            sorted_workbooks, lambda pair: scope_of(pair[0])
        )
        for row in inbox.merge_workbooks([workbook for _, workbook in pairs])
    )


def test_workbook_scan_matches_reference(spark, data_dir):
    assert collect_rows(intake.workbook_scan(spark, data_dir)) == to_multiset(
        (*file_of(file), sheet, row_no, cells)
        for file, workbook in decode_inbox_workbooks(data_dir)
        for sheet, rows in (workbook or {}).items()
        for row_no, cells in rows.items()
    )


def test_validation_matches_reference(spark, data_dir, tmp_path):
    expected = [
        (
            *file_of(file),
            file["file_kind"],
            *inbox.validate_workbook(file["file_kind"], workbook),
        )
        for file, workbook in decode_inbox_workbooks(data_dir)
    ]
    validation_df = intake.workbook_validation(spark, data_dir, str(tmp_path))
    assert collect_rows(validation_df) == to_multiset(expected)
    quarantine_df = read_table(spark, f"{tmp_path}/quarantine")
    assert collect_rows(quarantine_df, *validation_df.columns) == to_multiset(
        row for row in expected if row[4] != "ok"
    )


def test_validation_checks_header_location_per_file_kind(spark, books, tmp_path):
    vision_header = ["Subscriber Name", "Product Type"]
    marker = ["Current Premium"]
    cases = [
        ("life", {"Cover": [["x"]], "Bill": [marker]}, "missing_marker", 0),
        (
            "life",
            {"Bill": [marker, [], marker, ["CERT NO.", "NAME"]]},
            "missing_header",
            2,
        ),
        ("life", {"Bill": [[], marker, ["NAME", "NAME", "CERT NO."]]}, "ok", 0),
        ("vision", {"Membership Details": [[], vision_header]}, "missing_sheet", 0),
        (
            "vision",
            {"Membership Details": [[], vision_header], "Eligibility Changes": []},
            None,
            4,
        ),
        ("payroll", {"Empty": [], "Data": [PAYROLL_HEADER]}, "missing_header", 6),
        ("payroll", {"Data": [PAYROLL_HEADER]}, "ok", 0),
        ("dental", {"Empty": []}, "ok", 0),
    ]
    for file_index, (kind, sheets, _, _) in enumerate(cases):
        books.workbook(kind, build_workbook(sheets), source_file=str(file_index))
    validation_df = intake.workbook_validation(spark, books.write(tmp_path))
    assert collect_rows(
        validation_df, "source_file", "status", "missing_headers"
    ) == to_multiset(
        (str(file_index), status or "missing_header", missing_count)
        for file_index, (_, _, status, missing_count) in enumerate(cases)
    )


def test_payroll_upsert_matches_reference(spark, rough_dir):
    expected = get_expected_landing_rows(rough_dir, "payroll")
    payroll_df = intake.payroll_workbook_upsert(spark, rough_dir)
    assert collect_rows(payroll_df) == to_multiset(
        map(itemgetter(*TABLE_SCHEMAS["payroll_deductions"]), expected)
    )


def test_redelivered_file_is_replaced_atomically(spark, books, tmp_path):
    for file in ("corrected", "emptied", "broken", "untouched"):
        books.deduction(1, "1", source_file=file)
    deliveries = {
        "corrected": [
            PAYROLL_HEADER,
            ["2.125", "NA", "MED02", " 7", None, "n/a", "99"],
        ],
        "emptied": [PAYROLL_HEADER],
        "broken": [PAYROLL_HEADER[:2], ["5"]],
    }
    for file, rows in deliveries.items():
        books.workbook("payroll", build_workbook({"Data": rows}), source_file=file)
    data_dir = books.write(tmp_path)
    for _ in range(2):
        payroll_df = intake.payroll_workbook_upsert(spark, data_dir, f"{tmp_path}/out")
        assert collect_rows(
            payroll_df, "source_file", "employee_number", "payroll_total"
        ) == to_multiset(
            [
                ("corrected", " 7", "2.12"),
                ("broken", " 0001 ", "1.00"),
                ("untouched", " 0001 ", "1.00"),
            ]
        )
    skipped_df = read_table(spark, f"{tmp_path}/out/skipped_files")
    assert collect_rows(skipped_df, "source_file", "status") == to_multiset(
        [("broken", "missing_header")]
    )


def test_inbox_landing_loads_all_file_kinds(spark, rough_dir):
    expected = []
    for kind, table_name in LANDING_TABLES.items():
        counts_by_file = Counter(
            map(file_of, get_expected_landing_rows(rough_dir, kind))
        )
        for scope, file_keys in itertools.groupby(
            sorted(counts_by_file), itemgetter(0, 1)
        ):
            row_counts = [counts_by_file[file_key] for file_key in file_keys]
            expected.append((*scope, table_name, len(row_counts), sum(row_counts)))
    assert collect_rows(intake.inbox_landing(spark, rough_dir)) == to_multiset(expected)


def test_census_merge_matches_reference(spark, data_dir):
    readable_workbooks = [
        (file, workbook)
        for file, workbook in decode_inbox_workbooks(data_dir)
        if workbook
    ]
    census_workbooks = [
        (file, workbook)
        for file, workbook in readable_workbooks
        if file["file_kind"] == "census"
    ]
    assert collect_rows(
        intake.census_schema_drift_merge(spark, data_dir)
    ) == get_expected_census_rows(census_workbooks)


@pytest.mark.parametrize("starts_complete", [False, True])
def test_census_merge_handles_random_schema_drift(
    spark, books, tmp_path, starts_complete
):
    rng, workbooks = random.Random(5), []
    headers = ["SSN", "ssn", "Benefit Option", "Enrolled_Through", "Site", None]
    for employer_id in range(150):
        layouts = [
            rng.sample(headers, rng.randint(2 * starts_complete, 5)) for _ in range(4)
        ]
        for file_index in range(8 if starts_complete else rng.randint(1, 5)):
            has_all_columns = starts_complete and file_index == 0
            data_rows = [
                rng.choices(["a", "a", "NA", None], k=6)
                for _ in range(rng.randrange(4))
            ]
            rows = [headers if has_all_columns else rng.choice(layouts), *data_rows]
            books.workbook(
                "census",
                build_workbook({"Census": rows}),
                employer_id=employer_id,
                source_file=str(file_index),
                received_at=dt.datetime(
                    2024, 8, 1 if has_all_columns else rng.randint(1, 3)
                ),
            )
            workbooks.append(
                {"Census": {n: row for n, row in enumerate(rows, 1) if any(row)}}
            )
    merged_df = intake.census_schema_drift_merge(spark, books.write(tmp_path))
    assert collect_rows(merged_df) == get_expected_census_rows(
        list(zip(books.tables["inbox_workbooks"], workbooks))
    )


def test_extract_merge_preserves_all_columns_for_every_file_kind(spark, data_dir):
    def normalize_numeric_cells(workbook, column_types):
        sheet = next(iter(workbook.values()))
        column_names = [
            re.sub("[ /]", "_", (header or "").lower()) for header in sheet.get(1, ())
        ]
        for cells in (cells for row_no, cells in sheet.items() if row_no > 1):
            for i, (name, cell) in enumerate(zip(column_names, cells)):
                is_numeric = column_types.get(name, "string") not in ("string", "date")
                if is_numeric and re.fullmatch(
                    r"[+-]?[0-9]{1,15}(\.[0-9]+)?", cell or ""
                ):
                    cells[i] = f"{Decimal(cell):.4f}"
        return workbook

    extracts, expected = defaultdict(list), []
    sorted_files = sorted(
        read_rows(data_dir, "inbox_workbooks"),
        key=itemgetter("received_at", *FILE_KEYS),
    )
    for file in sorted_files:
        column_types = DATA_COLUMNS.get(LANDING_TABLES.get(file["file_kind"]))
        if column_types and (workbook := read_workbook(file["xlsx"])):
            extracts[*scope_of(file), file["file_kind"]].append(
                normalize_numeric_cells(workbook, column_types)
            )
    for key, workbooks in extracts.items():
        headers = sorted(
            set().union(*(inbox.parse_records(workbook)[0] for workbook in workbooks))
        )
        expected += [
            (*key, headers, list(map(row.get, headers)))
            for row in inbox.merge_workbooks(workbooks)
        ]
    assert collect_rows(
        intake.extract_schema_drift_merge(spark, data_dir)
    ) == to_multiset(expected)


def test_schema_drift_merge_ignores_floating_point_noise(spark, books, tmp_path):
    first_rows = [
        ["SSN", "Payroll Total"],
        ["01", "2.1200000000000001"],
        ["02", "9" * 15 + ".00005"],
    ]
    second_rows = [
        ["payroll_total", "Site", "SSN"],
        ["2.12", "1.50", "01"],
        ["NA", None, "03"],
    ]
    for file_name, rows in (("a", first_rows), ("b", second_rows)):
        books.workbook("payroll", build_workbook({"Data": rows}), source_file=file_name)
    merged_df = intake.extract_schema_drift_merge(spark, books.write(tmp_path))
    expected_rows = [
        ["2.1200", "1.50", "01"],
        ["9" * 15 + ".0000", None, "02"],
        [None, None, "03"],
    ]
    assert collect_rows(merged_df, "headers", "cells") == to_multiset(
        (["payroll_total", "site", "ssn"], row) for row in expected_rows
    )
