"""Tests for attributing variances to root causes."""

from decimal import Decimal

from tests.support.books import RATES, month, read_rows, ssn
from tests.support.compare import assert_same_rows, run_reference_query
from tieout.plans.variances import variance_root_causes
from tieout.plans.variances.causes import CAUSES

# Member -> (enrolled tier, billed lines, deductions, expected amounts by cause). The first two
# tiers cost 90.00 and 170.00 in the previous month, and 100.00 and 180.50 in the current month.
CASES = {
    1: (1, ["100"], ["180.50"], {"tier_change": "-80.50"}),
    2: (0, ["100"], ["90"], {"stale_rate": "10"}),
    3: (0, ["170"], ["100"], {"tier_change": "80.50", "stale_rate": "-10.50"}),
    4: (0, ["40"], ["50", "50"], {"proration": "-60"}),
    5: (0, ["100"], ["100", "100"], {"doubled_deduction": "-100"}),
    6: (0, ["100", "100"], ["90"], {"doubled_bill": "100", "stale_rate": "10"}),
    7: (0, [], ["100"], {"late_enrollment": "-100"}),
    8: (0, ["100"], [], {"missed_deduction": "100"}),
    9: (None, ["100"], [], {"late_termination": "100"}),
    20: (0, ["123.45"], ["100"], {"unexplained": "23.45"}),
    40: (
        0,
        ["100"],
        ["99.98", "99.98"],
        {"doubled_deduction": "-99.98", "rounding": "0.02"},
    ),
    50: (0, ["100"], ["-100"], {"missed_deduction": "200"}),
    10: (None, ["100"], [], {"not_enrolled": "100"}),
    62: (0, ["100"], [], {"mistaken_identity": "100"}),
    73: (0, ["100"], [], {"mistaken_identity": "100"}),
    31: (0, [], ["100"], {"mistaken_identity": "-100"}),
}


def test_attributes_expected_amount_to_each_cause(spark, books, tmp_path):
    books.rates(
        [("90", "0", "90"), ("170", "0", "170"), *RATES[2:]], bill_month=month(-1)
    )
    for member, (tier, lines, deductions, _) in CASES.items():
        if tier is not None:
            books.election(member, tier=tier)
        for cost in lines:
            books.medical_line(member, cost)
        for total in deductions:
            books.deduction(member, total)
    mistyped_ssn = "000031013"
    books.medical_line(0, "100", member_ssn=mistyped_ssn)
    expected = {ssn(member): amounts for member, (*_, amounts) in CASES.items()}
    expected[mistyped_ssn] = {"mistaken_identity": "100"}
    books.employee(9, employment_status="Terminated", bill_month=month(-1))
    books.employee(10)
    books.employee(73)
    for member, payroll_ssn in ((62, "000-06-2062"), (73, "999999999")):
        books.deduction(member, "100", ssn=payroll_ssn)
        expected[payroll_ssn] = {"mistaken_identity": "-100"}

    rows = variance_root_causes(spark, books.write(tmp_path)).collect()
    assert {
        row.ssn: {cause: row[cause] for cause in CAUSES if row[cause]} for row in rows
    } == {
        member_ssn: {cause: Decimal(amount) for cause, amount in amounts.items()}
        for member_ssn, amounts in expected.items()
    }
    assert all(row.main_cause == next(iter(expected[row.ssn])) for row in rows)


def test_cause_amounts_sum_to_variance(spark, rough_dir):
    causes_df = variance_root_causes(spark, rough_dir)
    totals_df = causes_df.selectExpr(
        "* EXCEPT (variance)", f"{' + '.join(CAUSES)} AS variance"
    )
    columns = ["employer_id", "bill_month", "ssn", "status", "variance"]
    expected_issues = run_reference_query("member_variance", rough_dir).filter(
        "status != 'good'"
    )
    assert_same_rows(totals_df.select(*columns), expected_issues.select(*columns))


def test_main_causes_mostly_match_review_note_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    employees = run_reference_query("employee_master_load", data_dir)
    employees = employees.select(
        "employer_id, bill_month, employee_number, ssn"
    ).fetchall()
    ssn_by_employee = {row[:3]: row[3] for row in employees}
    main_causes = {
        row[:3]: row.main_cause
        for row in variance_root_causes(spark, data_dir).collect()
    }
    matches = []
    for note in read_rows(data_dir, "review_notes"):
        employer_month = note["employer_id"], note["bill_month"]
        member_key = (
            *employer_month,
            ssn_by_employee.get((*employer_month, note["employee_number"])),
        )
        if note["benefit"] == "medical" and note["cause"] and member_key in main_causes:
            matches.append(main_causes[member_key] == note["cause"])
    assert len(matches) > 500 and sum(matches) / len(matches) >= 0.75
