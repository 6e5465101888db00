"""Tests for medical, vision and life reconciliation. All names and amounts are synthetic."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from tests.support.books import EMPLOYER, MONTH, Books, ssn
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_reference_query,
    collect_rows,
)
from tieout.plans import audits, loads
from tieout.sinks.versioned import read_table
from tieout.sources.tables import Tables, create_rate_cards

NO_DEDUCTION = "Issue - No Payroll Deduction"

# Member -> (billed, deducted, org codes, termination date). Member 7 is on COBRA, and member 2 also
# gets a retroactive credit.
MEMBERS = {
    1: ("100.00", "100.00", "10-01", None),
    2: ("180.50", "180.49", "10-01", None),
    3: ("220.10", "215.10", "20-02", None),
    4: ("100.00", "180.50", "20-02", None),
    5: ("310.75", None, "10-01", None),
    6: ("100.00", None, "10-01", dt.date(2023, 7, 14)),
    7: ("100.00", None, "20-02", dt.date(2023, 5, 31)),
    8: ("55.55", "55.55", "20-02", None),
}
COMMON_VERDICTS = [
    ("0001", "20.00", "80.00", "Good"),
    ("0002", "-45.25", "-135.25", "Retro - Okay"),
    ("0003", "60.10", "160.00", "Issue - Billed $5.0 MORE than Payroll"),
    ("0004", "20.00", "80.00", "Issue - Bill $-80.5 LESS than Payroll"),
    ("0005", "95.50", "215.25", NO_DEDUCTION),
    ("0006", "20.00", "80.00", "Termed in 07-2023"),
    ("0008", "0.00", "55.55", "Good"),
]
EXPECTED_JOURNAL_TAIL = [
    (4, "01-7100-10-01", "C", "135.25"),
    (5, "01-7100-10-01", "D", "510.50"),
    (6, "01-7100-20-02", "D", "295.55"),
    (7, "01-2000-01-01", "C", "986.40"),
]
VERDICT_COLUMNS = ("employee_number", "ee_cost", "er_cost", "audit")
JOURNAL_ENTRY_COLUMNS = ("line_no", "account", "entry_type", "amount")


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    books = Books().with_employer()
    header = [" Premium Amount", "Subscriber Name", "Product Type", "COBRA End Date"]
    membership = [["Invoice"], header]
    for member, (billed, deducted, org, termination_date) in MEMBERS.items():
        status = "Terminated" if termination_date else "Active"
        books.employee(
            member, org, employment_status=status, termination_date=termination_date
        )
        account = f"{EMPLOYER} COBRA" if member == 7 else EMPLOYER
        books.medical_line(member, billed, account_name_detail=account)
        name = f"MEMBER {member}"
        membership.append(
            [f"${billed}", f" {name} ", "VIS", "2025-01-01" if member == 7 else None]
        )
        books.add(
            "subscriber_crosswalk",
            subscriber_name=name,
            employee_number=f"{member:04d}",
        )
        if deducted:
            books.deduction(member, deducted, "MED02")
            books.deduction(member, deducted, "VIS01")
    books.medical_line(2, "-180.50", activity="Retroactivity")
    books.medical_line(9, "986.40", bill_number="NA")
    changes = [
        ["Subscriber Name", "Product Type", "Prem. Adj", "Reason Code"],
        ["MEMBER 2", "VIS", "-$180.50", "TERM"],
        ["MEMBER 3", "VIS", "$0.00", "NAME"],
        ["MEMBER 4", "VIS", "pending", "ADD"],
    ]
    books.sheet(
        "vision_sheets", "Membership Details", [*membership, ["$986.40", "Total"]]
    )
    books.sheet("vision_sheets", "Eligibility Changes", [["Changes"], [], [], *changes])
    return books.write(tmp_path_factory.mktemp("example"))


def test_medical_audit_has_one_cent_tolerance_and_charges_cobra_to_member(
    spark, example
):
    assert collect_rows(
        audits.medical_bill_audit(spark, example), *VERDICT_COLUMNS
    ) == to_multiset(
        [
            *COMMON_VERDICTS,
            ("0002", "45.25", "135.25", "Good"),
            ("0007", "100.00", "0.00", "COBRA - Emp Termed in 05-2023"),
        ]
    )


def test_vision_audit_requires_exact_match_and_splits_cobra_by_rate_card(
    spark, example
):
    assert collect_rows(
        audits.vision_bill_audit(spark, example), *VERDICT_COLUMNS
    ) == to_multiset(
        [
            *COMMON_VERDICTS,
            ("0002", "45.25", "135.25", "Issue - Billed $0.01 MORE than Payroll"),
            ("0007", "20.00", "80.00", "COBRA - Emp Termed in 05-2023"),
        ]
    )


def test_unparseable_vision_amounts_are_quarantined_with_source_location(
    spark, example, tmp_path
):
    assert (
        loads.vision_invoice_load(spark, example, str(tmp_path)).count()
        == len(MEMBERS) + 1
    )
    quarantine_df = read_table(spark, f"{tmp_path}/quarantine")
    assert collect_rows(
        quarantine_df, "source_file", "sheet", "row_no", "amount"
    ) == to_multiset([("first.xlsx", "Eligibility Changes", 7, "pending")])


def test_rate_card_override_prefers_charges_then_lowest_tier(spark, example):
    rates = [(2, "100", "1"), (1, "100", "2"), (0, "-100", "-3"), (3, "180.50", "4")]
    rate_card_rows = [
        (
            1,
            MONTH,
            "medical",
            tier_no,
            "any",
            Decimal(premium),
            Decimal(ee_cost),
            Decimal(0),
        )
        for tier_no, premium, ee_cost in rates
    ]
    tables = Tables(spark, example, rate_cards=create_rate_cards(spark, rate_card_rows))
    split_df = audits.medical_premium_split(spark, tables).filter(f"ssn <= '{ssn(2)}'")
    assert collect_rows(split_df, "cost", "ee_cost") == to_multiset(
        [("100.00", "2.00"), ("180.50", "4.00"), ("-180.50", "-4.00")]
    )


def test_null_join_keys_never_match_and_duplicate_keys_fan_out(spark, books, tmp_path):
    books.medical_line(1, "100", member_ssn=None)
    books.deduction(1, "100", ssn=None)
    books.medical_line(2, "100")
    books.deduction(2, "60")
    books.deduction(2, "100")
    books.medical_line(3, "100", account_name_detail="Other COBRA")
    books.medical_line(4, "733.14")
    books.deduction(4, "733.12")
    audit_df = audits.medical_bill_audit(spark, books.write(tmp_path))
    placeholder = "Replace this text with Comments on issue"
    assert collect_rows(audit_df, "ssn", "audit", "comments") == to_multiset(
        [
            (None, NO_DEDUCTION, placeholder),
            (ssn(2), "Issue - Billed $40.0 MORE than Payroll", placeholder),
            (ssn(2), "Good", ""),
            (ssn(3), "COBRA - Emp Termed in unknown", ""),
            (ssn(4), "Good", ""),
        ]
    )


@pytest.mark.parametrize("benefit", ["medical", "vision"])
def test_enrollment_audits_number_issues_first(spark, rough_dir, tiny_tasks, benefit):
    audit_df = getattr(audits, f"{benefit}_enrollment_audit")(spark, rough_dir)
    assert_same_rows(
        audit_df.drop("line_no"),
        run_reference_query(f"{benefit}_enrollment_verdicts", rough_dir),
    )
    lines = sorted(
        collect_rows(
            audit_df, "employer_id", "bill_month", "line_no", "audit"
        ).elements()
    )
    for _, group in itertools.groupby(lines, lambda line: line[:2]):
        *_, line_numbers, verdicts = zip(*group)
        assert line_numbers == tuple(range(1, len(line_numbers) + 1))
        assert list(verdicts) == sorted(verdicts, reverse=True)


@pytest.fixture(scope="module")
def life_example(tmp_path_factory) -> str:
    books = Books()
    header = ["NAME", "CERT NO.", "LTD", "LIFE", "V LIFE", "LIFE"]
    report = [
        ["Notice", ssn(1), "9"],
        ["Adjustments"],
        ["Current Premium"],
        header,
        ["ONE", ssn(1).lstrip("0"), "9", "4.0000000000000001", "6", "99"],
        ["Current Premium"],
        header,
        ["TWO", ssn(2), "waived", "4"],
        ["STRANGER", ssn(3), None, "4"],
        ["Adjustments"],
        ["SKIPPED", ssn(1), "5"],
        ["ONE", ssn(1), "-9"],
    ]
    books.sheet("life_sheets", "Bill", report)
    books.sheet(
        "life_sheets", "Bill", [["Current Premiums"], *report[3:5]], source_file="typo"
    )
    for member in (1, 2):
        books.employee(member)
    for code, total in {"LIFL1": "4.01", "LTDL": "8.98", "LIFLS": "3"}.items():
        books.deduction(1, total, code)
    for code in ("LIFL1", "LIFL2"):
        books.deduction(2, "2", code)
    return books.write(tmp_path_factory.mktemp("life"))


def test_life_load_reports_unparseable_cells_and_unmarked_files(
    spark, life_example, tmp_path
):
    report_df = loads.life_report_load(spark, life_example, str(tmp_path))
    adjustments_df = report_df.filter("section = 'adjustment'")
    assert collect_rows(adjustments_df, "name", "coverage", "amount") == to_multiset(
        [("ONE", "LTD", "-9.00")]
    )
    quarantine_df = read_table(spark, f"{tmp_path}/quarantine")
    assert collect_rows(quarantine_df, "row_no", "coverage", "cell") == to_multiset(
        [(8, "LTD", "waived")]
    )
    assert collect_rows(
        read_table(spark, f"{tmp_path}/unmarked_files"), "source_file"
    ) == {("typo",): 1}
