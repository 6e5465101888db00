"""End-to-end tests from input workbooks to output files. All people and amounts are synthetic."""

import csv
import datetime as dt
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import pytest

from tests.support import inbox
from tests.support.books import EMPLOYER, Books, month, read_rows, ssn
from tests.support.compare import to_multiset, collect_rows
from tests.support.xlsx import build_workbook, build_xlsx_package, read_workbook
from tieout.plans import runs
from tieout.plans.intake.landing import read_crosswalk
from tieout.profiles import DEFAULT_PROFILES
from tieout.schemas import DATA_COLUMNS, LANDING_TABLES, SCOPE_KEYS, TABLE_SCHEMAS
from tieout.sinks.versioned import read_table

EXTRACTS = ("employee", "census", "payroll")
AUDIT_AGGREGATES = ("count(*), count(*) FILTER (audit LIKE 'Issue%')", (0, 0))
JOURNAL_AGGREGATES = ("count(*), sum(if(entry_type = 'D', amount, 0))", (0, "0.00"))


def simulate_ingestion(data_dir: str, benefit: str) -> tuple[dict, Books]:
    """Return the status of each invoiced scope and the tables loaded from the "done" scopes."""
    required_kinds = {benefit, "employee", "payroll"} | (
        set() if benefit == "life" else {"census"}
    )
    books = Books()
    files_by_scope = defaultdict(list)
    statuses = {}
    for table_name in ("employers", "rate_cards", "subscriber_crosswalk"):
        books.tables[table_name] = read_rows(data_dir, table_name)
    for file in read_rows(data_dir, "inbox_workbooks"):
        if file["file_kind"] in required_kinds:
            files_by_scope[itemgetter(*SCOPE_KEYS)(file)].append(
                (file, read_workbook(file["xlsx"]))
            )
    for scope, files in files_by_scope.items():
        present_kinds = {file["file_kind"] for file, _ in files}
        if benefit not in present_kinds:
            continue
        all_valid = all(
            inbox.validate_workbook(file["file_kind"], workbook)[0] == "ok"
            for file, workbook in files
        )
        statuses[scope] = (
            "rejected"
            if not all_valid
            else "incomplete" if required_kinds - present_kinds else "done"
        )
        if statuses[scope] == "done":
            for file, workbook in files:
                books.tables[
                    LANDING_TABLES[file["file_kind"]]
                ] += inbox.to_landing_rows(file, workbook)
    return statuses, books


def save(path: Path, sheets: dict[str, list]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(build_workbook(sheets))


def write_input_workbooks(
    input_dir: Path, employer_id: int, cost: str, kinds=EXTRACTS, code: str = "MED02"
) -> None:
    member = {
        "employee_number": "0001",
        "ssn": ssn(1),
        "member_ssn": ssn(1),
        "deduction_benefit_code": code,
        "benefit_option": "Employee Only",
        "contract_type": "EE Only",
        "bill_number": "B1",
        "account_name_detail": EMPLOYER,
        "payroll_total": "100",
        "total_premium": cost,
    }
    for kind in (*kinds, "medical"):
        columns = DATA_COLUMNS[LANDING_TABLES[kind]]
        rows = [
            [name.replace("_", " ").title() for name in columns],
            map(member.get, columns),
        ]
        save(input_dir / f"{employer_id}/2024-08/{kind}/_{kind}.xlsx", {"Data": rows})


def test_rerun_from_folders_overwrites_scope_outputs(spark, books, tmp_path):
    data_dir = books.write(tmp_path)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_input_workbooks(input_dir, 2, "100", kinds=["employee"])
    write_input_workbooks(input_dir, 3, "100")
    (input_dir / "3/2024-08/census/cut off.XLSX").write_bytes(b"PK")
    medical_dir = output_dir / "employer_id=1/bill_month=2024-08-01/medical"
    prefix = 'Médica, "A_B"'

    for cost, expected_issues in (("180.50", 1), ("100.00", 0)):
        write_input_workbooks(input_dir, 1, cost)
        report_df = runs.medical_reconciliation_run(
            spark,
            data_dir,
            str(input_dir),
            str(output_dir),
            dt.date(2024, 9, 3),
            "07-2024",
        )
        assert collect_rows(
            report_df, "employer_id", "status", "audit_issues", "message"
        ) == to_multiset(
            [
                (1, "done", expected_issues, f"In Balance, Bill = ${cost}"),
                (2, "incomplete", None, None),
                (3, "rejected", None, None),
            ]
        )
        assert (
            f",9/3/2024,C,{cost},JE,"
            in (medical_dir / f"{prefix}_GL_07-2024.csv").read_text()
        )
        audit = read_workbook(
            (medical_dir / f"{prefix}_Bill_Audit_07-2024.xlsx").read_bytes()
        )
        assert list(audit) == ["Bill_Audit", "Core_Audit", "GL_07-2024"]
        assert audit["Bill_Audit"][3][-2:] == [
            f"Cost(Bill) Total = ${cost}",
            f"GL Total = ${cost}",
        ]
        journal = read_workbook(
            (medical_dir / f"{prefix}_Bill_Invoice_GL_07-2024.xlsx").read_bytes()
        )
        assert journal == {"GL_07-2024": audit["GL_07-2024"]}
        assert len(list(medical_dir.iterdir())) == 3

    status_df = read_table(spark, f"{output_dir}/runs/medical/status")
    assert collect_rows(status_df, "employer_id", "absent_kinds") == to_multiset(
        [(1, []), (2, ["census", "payroll"]), (3, [])]
    )
    rejected_df = read_table(spark, f"{output_dir}/runs/medical/rejected_files")
    assert collect_rows(rejected_df, "source_file", "problem") == to_multiset(
        [("cut off.XLSX", "damaged")]
    )


def test_rerun_archives_stale_outputs_and_preserves_unrelated_files(
    spark, books, tmp_path
):
    data_dir = books.with_employer(2).with_employer(3).write(tmp_path)
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    output_dir = tmp_path / "out"
    for input_dir, employer_id in (
        (first_dir, 1),
        (first_dir, 2),
        (first_dir, 3),
        (second_dir, 1),
        (second_dir, 2),
    ):
        write_input_workbooks(input_dir, employer_id, "100")
    (second_dir / "2/2024-08/census/cut off.xlsx").write_bytes(b"PK")
    runs.medical_reconciliation_run(spark, data_dir, str(first_dir), str(output_dir))
    scope_dir = output_dir / "employer_id=2/bill_month=2024-08-01"
    save(scope_dir / "medical/my notes_GL_01-2000.xlsx", {"Notes": []})
    save(scope_dir / "vision/Clearview_Bill_Audit_02-2000.xlsx", {"Bill_Audit": []})

    run_dirs = (data_dir, str(second_dir), str(output_dir))
    runs.medical_reconciliation_run(spark, *run_dirs, month_label="09-2024")
    periods = [
        sorted(path.stem[-7:] for path in output_dir.glob(f"*={n}/*/*/*"))
        for n in (1, 2, 3)
    ]
    assert periods == [["09-2024"] * 3, ["01-2000", "02-2000"], ["08-2024"] * 3]
    assert len(list(output_dir.glob("_superseded/*/*/*/medical/*"))) == 6


def test_invalid_scopes_do_not_affect_valid_scope(spark, books, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for employer_id in (1, 2, 3, "archive"):
        write_input_workbooks(input_dir, employer_id, "100")
    invalid_row_xlsx = build_xlsx_package(
        {"Data": f'<row r="{"9" * 30}"><c><v>1</v></c></row>'}
    )
    (input_dir / "3/2024-08/census/bad.xlsx").write_bytes(invalid_row_xlsx)
    payroll_dir = input_dir / "2/2024-08/payroll"
    header = list(DATA_COLUMNS["payroll_deductions"])
    row = ["0001", ssn(1), "MED02"]
    for copy_index in range(53):
        save(payroll_dir / f"{copy_index}.xlsx", {"Data": [header, row, row]})

    report_df = runs.medical_reconciliation_run(
        spark, books.write(tmp_path), str(input_dir), str(output_dir)
    )
    assert collect_rows(
        report_df, "employer_id", "status", "audit_rows"
    ) == to_multiset([(1, "done", 1), (2, "rejected", None), (3, "rejected", None)])
    status_df = read_table(spark, f"{output_dir}/runs/medical/status")
    assert collect_rows(status_df, "employer_id", "reason") == to_multiset(
        [(1, None), (2, "too_many_copies"), (3, "invalid_file")]
    )
    stray_files = read_table(spark, f"{output_dir}/runs/medical/stray_files").collect()
    assert [(path[:8], problem) for path, problem in stray_files] == [
        ("archive/", "misplaced")
    ] * 4


def test_run_accepts_custom_deduction_code(spark, books, tmp_path):
    write_input_workbooks(tmp_path / "in", 1, "100", code="HMO")
    custom_profiles = DEFAULT_PROFILES.changed(
        medical={"deduction_codes": ["HMO"], "amount_overrides": None}
    )
    run_args = (spark, books.write(tmp_path), str(tmp_path / "in"))
    report_df = runs.medical_reconciliation_run(*run_args, profiles=custom_profiles)
    assert collect_rows(
        report_df, "audit_rows", "audit_issues", "enrollment_rows"
    ) == to_multiset([(1, 0, 1)])


def test_drop_folder_run_reconciles_all_three_benefits(spark, books, tmp_path):
    books.add("life_ledger_codes", life_gl_ee="2500", life_gl_er="0720")
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    headers = ["Subscriber Name", "Product Type"]
    write_input_workbooks(tmp_path / "parts", 1, "100", code="VIS01")
    file_renames = {
        "_employee": "_employees",
        "_medical": "medical bill 8",
        "_payroll": "Pay 8",
    }
    extra_workbooks = {
        "vision_bill": {
            "Membership Details": [
                [],
                [*headers, " Premium Amount"],
                ["DOE, JO", "VIS", "$100"],
            ],
            "Eligibility Changes": [[], [], [], [*headers, "Prem. Adj"]],
        },
        "life_bill": {
            "Bill": [
                ["Current Premium"],
                ["CERT NO.", "NAME", "LTD"],
                [ssn(1), "Jo", "7"],
            ]
        },
        "_Subscriber_Name": {
            "N": [["Subscriber_Name", "Employee_Number"], ["DOE, JO", "0001"]]
        },
    }
    for scope_dir in (input_dir / "1/2024-08", input_dir / "1/2024-09"):
        for name, sheets in extra_workbooks.items():
            save(scope_dir / f"{name}.xlsx", sheets)
        for path in tmp_path.glob("parts/*/*/*/*"):
            (scope_dir / f"{file_renames.get(path.stem, path.stem)}.xlsx").write_bytes(
                path.read_bytes()
            )
    (input_dir / "1/2024-09/medical bill 9.xlsx").write_bytes(b"PK")
    save(
        input_dir / "1/2024-09/_Subscriber_Name.xlsx",
        {"N": extra_workbooks["_Subscriber_Name"]["N"][:1]},
    )
    save(input_dir / "2/2024-08/Medical Bill.xlsx", {"Data": []})
    save(input_dir / "2/2024-08/life_bill.xlsx", extra_workbooks["life_bill"])

    run_dirs = (books.write(tmp_path), str(input_dir), str(output_dir))
    report_df = runs.drop_folder_run(
        spark, *run_dirs, name_patterns={"payroll": "Pay *.xlsx"}
    )
    assert collect_rows(report_df) == to_multiset(
        [
            (1, month(0), "medical", 1, "done", 1, 1, "100.00"),
            (1, month(0), "vision", 1, "done", 1, 0, "100.00"),
            (1, month(0), "life", 1, "done", 1, 1, "7.00"),
            (1, month(1), "medical", 2, "rejected", None, None, None),
            (1, month(1), "vision", 1, "done", 1, 1, "100.00"),
            (1, month(1), "life", 1, "done", 1, 1, "7.00"),
            (2, month(0), "medical", 0, "no_invoice", None, None, None),
            (2, month(0), "vision", 0, "no_invoice", None, None, None),
            (2, month(0), "life", 1, "incomplete", None, None, None),
        ]
    )
    assert len(list(output_dir.glob("employer_id=1/bill_month=2024-08-01/**/*.*"))) == 9
    stray_files_df = read_table(spark, f"{output_dir}/runs/stray_files")
    assert collect_rows(stray_files_df) == to_multiset(
        [("2/2024-08/Medical Bill.xlsx", "unknown_name")]
    )

    # The default patterns match no payroll file, so no scope completes and all outputs are superseded.
    assert runs.drop_folder_run(spark, *run_dirs).filter("status = 'done'").isEmpty()
    assert not list(output_dir.glob("employer_id=*/**/*.*"))


def test_vision_run_requires_only_workbooks_and_two_csv_files(spark, books, tmp_path):
    for table_name in ("employers", "rate_cards"):
        with open(
            tmp_path / f"{table_name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, TABLE_SCHEMAS[table_name], extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(books.tables[table_name])
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    headers = ["Subscriber Name", "Product Type"]
    write_input_workbooks(input_dir, 1, "100", code="VIS01")
    lines = [
        ["DOE, JO", "VIS", "$100.00"],
        ["ROE, AL", "VIS", "$7"],
        ["POE, ED", "VIS", "($7)"],
    ]
    invoice = {
        "Membership Details": [[], [*headers, " Premium Amount"], *lines],
        "Eligibility Changes": [[], [], [], [*headers, "Prem. Adj"]],
    }
    save(input_dir / "1/2024-08/vision/Invoice.xlsx", invoice)
    for file_stem in ("_names", "_names (2)"):
        crosswalk_rows = [["Employee_Number", "Subscriber_Name"], ["0001", "DOE, JO "]]
        save(input_dir / f"1/{file_stem}.xlsx", {"Names": crosswalk_rows})

    report_df = runs.vision_reconciliation_run(
        spark,
        str(tmp_path),
        str(input_dir),
        str(output_dir),
        crosswalk_pattern=f"{input_dir}/*/*.xlsx",
    )
    metrics = collect_rows(
        report_df, "audit_rows", "audit_issues", "debit_total", "unmatched_names"
    )
    assert metrics == to_multiset([(2, 1, "107.00", 1)])
    quarantine_df = read_table(spark, f"{output_dir}/runs/vision/quarantine")
    assert collect_rows(quarantine_df, "source_file", "row_no") == to_multiset(
        [("Invoice.xlsx", 5)]
    )


def test_read_crosswalk_raises_on_missing_headers(spark, tmp_path):
    save(tmp_path / "1/names.xlsx", {"Names": [["Subscriber_Name", "Number"]]})
    with pytest.raises(ValueError, match="1/names.xlsx is not a readable crosswalk"):
        read_crosswalk(spark, f"{tmp_path}/*/*.xlsx")
