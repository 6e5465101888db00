"""Check variance analysis jobs against hand-computed rows. All people and notes are synthetic."""

import datetime as dt

from tests.support.books import EMPLOYER, RATES, month, ssn
from tests.support.compare import to_multiset, collect_rows
from tests.support.invoices import add_vision_invoice
from tieout.plans import variances

COBRA = {"account_name_detail": f"{EMPLOYER} COBRA"}
RETRO = {"activity": "Retroactivity"}


def test_billed_not_enrolled_reports_nearest_enrollment_months(spark, books, tmp_path):
    for offset in (-3, -1, 2, 4):
        books.election(1, bill_month=month(offset))
    books.election(1, "VIS01")
    books.election(2)
    books.election(5, ssn=None)
    books.employee(1)
    for member, overrides in ((1, {}), (1, {}), (2, {}), (3, COBRA), (4, RETRO)):
        books.medical_line(member, "100", **overrides)
    books.medical_line(5, "100", member_ssn=None)
    result_df = variances.billed_not_enrolled(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "ssn", "last_enrolled", "next_enrolled", "in_master"
    ) == {
        (ssn(1), month(-1), month(2), True): 2,
        (None, None, None, False): 1,
    }


def test_premium_mismatch_is_classified_by_first_matching_rule(spark, books, tmp_path):
    books.rates([RATES[1]], bill_month=month(-1))
    books.rates([("120", "20", "100")], bill_month=month(1))
    for member, cost in enumerate(
        ("100", None, "180.50", "220.10", "99.99", "0", "120")
    ):
        books.medical_line(member, cost)
    books.medical_line(7, "100", bill_month=month(2))
    books.medical_line(8, "50", **RETRO)
    result_df = variances.billed_rate_check(spark, books.write(tmp_path))
    assert collect_rows(result_df, "ssn", "difference", "finding") == to_multiset(
        [
            (ssn(2), "80.50", "old_rate"),
            (ssn(3), "120.10", "other_tier"),
            (ssn(4), "-0.01", "partial"),
            (ssn(5), "-100.00", "off_card"),
            (ssn(6), "20.00", "off_card"),
            (ssn(7), None, "no_rate"),
        ]
    )


def test_cobra_coverage_ends_after_18_months(spark, books, tmp_path):
    books.employee(1, termination_date=month(-30))
    books.employee(1, termination_date=month(-18).replace(day=28), bill_month=month(-5))
    for offset, cost in ((0, "100"), (1, "110"), (1, "110"), (3, None)):
        books.medical_line(1, cost, bill_month=month(offset), **COBRA)
    books.medical_line(1, "-100", bill_month=month(4), **COBRA, **RETRO)
    books.medical_line(2, None, **COBRA)
    books.medical_line(3, "100")
    result_df = variances.cobra_roster(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "ssn", "last_month", "months", "billed", "billed_past_limit"
    ) == to_multiset(
        [(ssn(1), month(3), 3, "320.00", "220.00"), (ssn(2), month(0), 1, "0.00", None)]
    )


def test_deductions_match_only_current_invoice_lines_for_same_benefit(
    spark, books, tmp_path
):
    for member in (1, 2, 2):
        books.deduction(member, "100")
    books.deduction(3, "100", ssn=None)
    books.medical_line(1, "100", **COBRA)
    books.medical_line(2, "100", **RETRO)
    books.medical_line(3, "100", member_ssn=None)
    for member, offset in ((1, 0), (4, 0), (4, 1)):
        books.deduction(member, "7", "VIS01", bill_month=month(offset))
    books.add("subscriber_crosswalk", subscriber_name="DOE, JO", employee_number="0004")
    add_vision_invoice(books, ("DOE, JO", "S", "$7"))
    result_df = variances.deducted_not_billed(spark, books.write(tmp_path))
    assert collect_rows(result_df, "benefit", "employee_number", "invoice_present") == {
        ("medical", "0002", True): 2,
        ("medical", "0003", True): 1,
        ("vision", "0001", True): 1,
        ("vision", "0004", False): 1,
    }


def test_double_coverage_requires_two_employers_and_valid_ssn(spark, books, tmp_path):
    for member in (1, 1, 2, 2, 3, 4, 5):
        books.medical_line(member, "100", employer_id=10)
    books.medical_line(1, "50", employer_id=2, **COBRA)
    books.medical_line(3, "0", employer_id=2)
    books.medical_line(4, "50", employer_id=2, **RETRO)
    books.medical_line(5, "50", employer_id=2, bill_month=month(1))
    for employer_id in (2, 10):
        books.medical_line(6, "100", employer_id=employer_id, member_ssn="XXX-XX-0006")
    result_df = variances.double_coverage(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "ssn", "employer_ids", "billed", "any_cobra"
    ) == to_multiset([(ssn(1), [2, 10], "250.00", True)])


def test_arrears_balance_accumulates_across_gaps_and_refunds(spark, books, tmp_path):
    books.rates(bill_month=month(2))
    for _ in range(2):
        books.medical_line(1, "100")
        books.deduction(1, "50", employee_amount="7.50")
    books.medical_line(1, "-100", bill_month=month(2), **RETRO)
    books.deduction(1, "100", employee_amount="20", bill_month=month(3))
    books.medical_line(2, "100", **COBRA)
    result_df = variances.employee_share_arrears(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "bill_month", "due", "withheld", "balance"
    ) == to_multiset(
        [
            (month(0), "40.00", "15.00", "25.00"),
            (month(2), "-20.00", "0.00", "5.00"),
            (month(3), "0.00", "20.00", "-15.00"),
        ]
    )


def test_issue_streak_ends_on_reconciled_or_missing_month(spark, books, tmp_path):
    for offset, total in {
        0: "90",
        1: "99.98",
        2: "99.99",
        3: "90",
        5: "90",
        6: "130",
    }.items():
        books.medical_line(1, "100", bill_month=month(offset))
        books.deduction(1, total, bill_month=month(offset))
    books.medical_line(1, "100", employer_id=2, bill_month=month(7))
    result_df = variances.issue_streaks(spark, books.write(tmp_path))
    columns = ("first_month", "months", "total_variance", "last_status", "is_open")
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            (month(0), 2, "10.02", "overbilled", False),
            (month(5), 2, "-20.00", "underbilled", True),
        ]
    )


def test_top_ten_variances_report_share_of_total_exposure(spark, books, tmp_path):
    for member in range(1, 13):
        books.medical_line(member, "10")
    books.deduction(12, "80", bill_month=month(1))
    books.medical_line(1, "0", employer_id=2)
    result_df = variances.top_variances(spark, books.write(tmp_path))
    tied_rows = [(member + 1, ssn(member), 1, "10.00", 0.05) for member in range(1, 10)]
    assert collect_rows(
        result_df, "rank_no", "ssn", "issue_months", "exposure", "share"
    ) == to_multiset([(1, ssn(12), 2, "90.00", 0.45), *tied_rows])


def test_review_notes_carry_forward_for_three_months(spark, books, tmp_path):
    for member in (1, 2, 3):
        books.employee(member)
        books.election(member)
        books.deduction(member, "90")
        books.medical_line(member, "100")
    notes = [
        (1, -3, 9, " old "),
        (1, 0, 9, " \t"),
        (2, -4, 9, "too old"),
        (2, 1, 9, "too new"),
    ]
    notes += [
        (3, 0, 9, "tied"),
        (3, 0, 9, "winner"),
        (3, 0, 8, "earlier"),
        (3, -1, 23, "older"),
    ]
    for note_id, (member, offset, hour, text) in enumerate(notes):
        books.add(
            "review_notes",
            note_id=note_id,
            bill_month=month(offset),
            benefit="medical",
            employee_number=f"{member:04d}",
            noted_at=dt.datetime(2024, 9, 1, hour),
            note_text=text,
        )
    result_df = variances.review_note_carry_forward(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "employee_number", "note_id", "comments"
    ) == to_multiset(
        [
            ("0001", 0, " old "),
            ("0002", None, "Replace this text with Comments on issue"),
            ("0003", 5, "winner"),
        ]
    )


def test_post_termination_premium_recovery_is_net_of_credits(spark, books, tmp_path):
    for member in (1, 2, 3):
        books.employee(
            member, employment_status="Terminated", termination_date=month(0)
        )
        for offset in (0, 1, 2):
            books.medical_line(member, "100", bill_month=month(offset))
    books.employee(2, bill_month=month(1))
    books.employee(3, employment_status=None)
    books.medical_line(
        1, "-100", bill_month=month(3), coverage_month="09/2024", **RETRO
    )
    books.medical_line(1, "100", bill_month=month(3), coverage_month=None)
    books.medical_line(1, "100", bill_month=month(4), **COBRA)
    result_df = variances.terminated_premium_recovery(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "ssn", "months", "charged", "credited", "unrecovered"
    ) == to_multiset([(ssn(1), 2, "200.00", "100.00", "100.00")])
