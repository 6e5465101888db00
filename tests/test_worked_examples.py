"""Test follow-up and ledger jobs against hand-calculated results. All data is synthetic."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tests.support.books import EMPLOYER, month, ssn
from tests.support.compare import to_multiset, collect_rows
from tests.support.invoices import life_report, add_vision_invoice
from tieout.plans import finance, ledger, quality, variances
from tieout.profiles import DEFAULT_PROFILES, MEDICAL, TIERS, Profiles
from tieout.sinks.versioned import read_table

TERMINATED = {
    "employment_status": "Terminated",
    "termination_date": dt.date(2024, 7, 31),
}
RETRO = {"activity": "Retroactivity"}


def test_terminated_status_carries_forward_when_employee_is_missing(
    spark, books, tmp_path
):
    for member in (1, 2, 5):
        books.employee(member, bill_month=month(-1), **TERMINATED)
    books.employee(2)
    books.employee(3, **TERMINATED | {"termination_date": month(0)})
    books.employee(4, bill_month=month(1), **TERMINATED)
    for member in (1, 1, 2, 3, 4):
        books.medical_line(member, "100")
    books.medical_line(5, "100", account_name_detail=f"{EMPLOYER} COBRA")
    books.add("subscriber_crosswalk", subscriber_name="DOE, JO", employee_number="0001")
    add_vision_invoice(books, ("DOE, JO", "S", "$7"))
    life_report(books, [(1, "2", "1")])
    result_df = variances.leavers_still_billed(spark, books.write(tmp_path))
    assert collect_rows(result_df, "ssn", "medical", "vision", "life") == to_multiset(
        [(ssn(1), "200.00", "7.00", "3.00")]
    )


def test_off_card_premiums_exempts_only_exact_cobra_account(spark, books, tmp_path):
    books.tables["employers"][0]["employer_name"] = "COBRA Works"
    employer_account = {"account_name_detail": "COBRA Works"}
    for cost in ("50", "50", "100", "-100", "0", None):
        books.medical_line(1, cost, **employer_account)
    books.medical_line(2, "60", account_name_detail="COBRA Works COBRA")
    books.medical_line(3, "70", contract_type=None, **employer_account)
    result_df = quality.off_card_premiums(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "tier", "bill_lines", "billed", "employee_share"
    ) == to_multiset([(TIERS[0], 2, "100.00", "20.00"), (None, 1, "70.00", None)])


def test_deduction_audit_flags_enrollment_mismatches_and_missing_extracts(
    spark, books, tmp_path
):
    deductions = {1: ["60", "40.01"], 2: ["100.02"], 3: [], 4: [None]}
    for member, amounts in deductions.items():
        books.election(member)
        for amount in amounts:
            books.deduction(member, amount)
    books.deduction(5, "100")
    books.election(6, benefit_option=None)
    books.deduction(6, "100")
    books.election(7, bill_month=month(1))
    books.deduction(8, "100", bill_month=month(2))
    result_df = variances.deduction_enrollment_audit(spark, books.write(tmp_path))
    assert {int(row.employee_number): row.finding for row in result_df.collect()} == {
        2: "wrong_amount",
        3: "not_deducted",
        4: "wrong_amount",
        5: "not_enrolled",
        6: "no_rate",
        7: "no_payroll",
        8: "no_census",
    }


def test_life_refund_is_flagged_only_with_sufficient_history(spark, books, tmp_path):
    premiums = [(member, "5", None) for member in (1, 2, 3, 4)]
    refunds = {
        2: [(1, "-15", None)],
        3: [(2, "-15", "-1"), (3, "-15.01", None), (4, "2", None)],
    }
    for offset in range(4):
        life_report(books, premiums, refunds.get(offset, ()), bill_month=month(offset))
    result_df = variances.life_adjustment_audit(spark, books.write(tmp_path))
    assert collect_rows(result_df, "ssn", "coverage", "finding") == to_multiset(
        [
            (ssn(1), "LIFE", "no_history"),
            (ssn(2), "LIFE", "whole_months"),
            (ssn(2), "V LIFE", "never_billed"),
            (ssn(3), "LIFE", "exceeds_billed"),
            (ssn(4), "LIFE", "other_amount"),
        ]
    )


def test_rounding_override_requires_one_cent_variance_in_multiple_months(
    spark, books, tmp_path
):
    deductions = {
        1: ["99.99"] * 2,
        2: ["100.01", "100"],
        3: ["99.98"] * 2,
        4: [None, "99.99"],
    }
    for member, amounts in deductions.items():
        for offset, amount in enumerate(amounts):
            books.medical_line(member, "100", bill_month=month(offset))
            for _ in range(2):
                books.deduction(member, amount, bill_month=month(offset))
    result_df = variances.rounding_override_candidates(spark, books.write(tmp_path))
    assert collect_rows(result_df) == to_multiset(
        [(1, "medical", "99.99", "100.00", 3, 2, month(1))]
    )


@pytest.fixture
def doubled(books, tmp_path) -> str:
    """Input data with two payroll rows for member 1 and a 50.00 rate whose shares sum to 49.00."""
    books.add(
        "rate_cards",
        benefit="medical",
        tier_no=9,
        tier="",
        premium="50",
        ee_cost="9",
        er_cost="40",
    )
    books.employee(1)
    for total in ("100", "100.02"):
        books.deduction(1, total)
    books.medical_line(1, "100")
    books.medical_line(1, "-100", **RETRO)
    books.medical_line(2, "50")
    books.medical_line(3, None)
    add_vision_invoice(books, ("DOE, JO", "S", None))
    return books.write(tmp_path)


def test_verdict_rollup_counts_verdicts_at_every_grouping_level(spark, doubled):
    rollup_df = variances.verdict_rollup(spark, doubled)
    counts = collect_rows(
        rollup_df, "benefit", "audit_rows", "retro", "good", "underbilled", "issue_rate"
    )
    expected = [
        ("medical", 5, 1, 1, 1, 0.6),
        ("vision", 1, 0, 0, 0, 1),
        (None, 6, 1, 1, 1, 4 / 6),
    ]
    assert counts == to_multiset(expected * 4)


def test_invoice_bridge_reconciles_consecutive_months(spark, books, tmp_path):
    lines_by_month = {
        0: [(1, "100"), (2, "50"), (4, None)],
        1: [(1, "100"), (1, "100"), (3, "30"), (4, "4")],
    }
    for offset, lines in lines_by_month.items():
        for member, cost in lines:
            books.medical_line(member, cost, bill_month=month(offset))
        books.medical_line(
            0, str(7 + offset), member_ssn=None, bill_month=month(offset)
        )
    books.medical_line(2, "-50", bill_month=month(1), **RETRO)
    books.medical_line(1, "100", bill_month=month(3))
    assert collect_rows(
        finance.invoice_bridge(spark, books.write(tmp_path))
    ) == to_multiset(
        [(1, month(1), "157.00", "30.00", "-50.00", "105.00", "-50.00", "192.00", 1, 1)]
    )


def test_trial_balance_carries_forward_through_months_without_activity(
    spark, books, tmp_path
):
    books.medical_line(1, "100")
    books.medical_line(1, "-30", bill_month=month(2), **RETRO)
    balances_df = ledger.ledger_trial_balance(spark, books.write(tmp_path)).orderBy(
        "bill_month"
    )
    by_account = {}
    for row in balances_df.collect():
        by_account.setdefault(row.account, []).append(
            (row.opening_balance, row.closing_balance)
        )
    assert by_account == {
        "01-2400-01-01": [(0, 20), (20, 20), (20, 20)],
        "01-7100-0-0": [(0, 80), (80, 80), (80, 50)],
        "01-2000-01-01": [(0, -100), (-100, -100), (-100, -70)],
    }


def test_retro_credits_match_charges_one_to_one(spark, books, tmp_path):
    retro_fields = {"coverage_month": "08/2024", **RETRO}
    for offset, cost in ((0, "100"), (1, "100"), (2, "-100"), (3, "-100"), (3, "-100")):
        books.medical_line(1, cost, bill_month=month(offset), **retro_fields)
    for cost in ("7", "-7"):
        books.medical_line(0, cost, member_ssn=None, **retro_fields)
    result_df = variances.retro_credit_matching(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "ssn", "credit_no", "charge_month", "months_waited"
    ) == to_multiset(
        [
            (ssn(1), 1, month(0), 2),
            (ssn(1), 2, month(1), 2),
            (ssn(1), 3, None, None),
            (None, 1, None, None),
        ]
    )


def test_life_journal_posts_each_premium_once(spark, books, tmp_path):
    books.with_employer(2).add(
        "life_ledger_codes", life_gl_ee="2500", life_gl_er="0720"
    )
    hire_dates = {
        "05-01": None,
        "30-01": month(-1),
        "20-02": month(-1),
        "10-01": month(-9),
    }
    for org, hire_date in hire_dates.items():
        books.employee(1, org, last_hire_date=hire_date)
    life_report(books, [(1, "5", "2"), (1, "5", "2"), (2, "3", "0")], [(1, "-4", None)])
    life_report(books, [(1, "6", None)], employer_id=2)
    journal_df = ledger.life_journal(spark, books.write(tmp_path), f"{tmp_path}/out")
    assert collect_rows(
        journal_df, "line_no", "account", "entry_type", "amount"
    ) == to_multiset(
        [
            (1, "01-0720-0-0", "D", "3.00"),
            (2, "01-0720-20-02", "C", "4.00"),
            (3, "01-0720-20-02", "D", "10.00"),
            (4, "01-2500-01-01", "D", "4.00"),
            (5, "01-2000-01-01", "C", "13.00"),
        ]
    )
    (csv_path,) = tmp_path.glob("out/*/*/life/Longlife_GL_08-2024.csv")
    assert csv_path.read_text().endswith(
        "01-2000-01-01,11/5/2024,C,13.00,JE,Longlife 08-2024\n"
    )
    unposted_df = read_table(spark, f"{tmp_path}/out/unposted_scopes")
    assert collect_rows(unposted_df) == to_multiset([(2, month(0), "6.00")])


def test_invoice_received_after_month_end_is_accrued_and_reversed(
    spark, books, tmp_path
):
    books.medical_line(1, "100", received_at=dt.datetime(2024, 9, 1))
    add_vision_invoice(books, received_at=dt.datetime(2024, 8, 31, 23, 59))
    books.employee(1)
    for member, tier in ((1, 3), (1, 1), (1, 1), (2, 0)):
        books.election(member, tier=tier)
    books.election(1, "VIS01")
    books.election(3, benefit_option="Waived")
    books.election(4, employee_number=None)
    accruals_df = ledger.missing_invoice_accrual(
        spark, books.write(tmp_path), f"{tmp_path}/out"
    )
    entries = [
        ("01-2400-01-01", "D", "65.25"),
        ("01-7100-10-01", "D", "135.25"),
        ("01-7100-0-0", "D", "80.00"),
        ("01-2000-01-01", "C", "280.50"),
    ]
    assert collect_rows(accruals_df) == to_multiset(
        (1, month(0), "medical", *entry, month(1)) for entry in entries
    )
    reversals_df = read_table(spark, f"{tmp_path}/out/reversals")
    assert collect_rows(reversals_df, "account", "entry_type", "amount") == to_multiset(
        (account, "C" if entry_type == "D" else "D", amount)
        for account, entry_type, amount in entries
    )
    unpriced_df = read_table(spark, f"{tmp_path}/out/unpriced_employees")
    assert collect_rows(unpriced_df, "employee_number") == to_multiset([("0003",)])


def test_profile_file_adds_replaces_and_removes_entries(tmp_path):
    overrides = {
        "tier_codes": {"Family": None, "EE Only": TIERS[1], "ALL": TIERS[3]},
        "amount_overrides": {
            "payroll_total": {"733.12": None},
            "employee_amount": {"1.10": 0},
        },
        "tolerance": 0.05,
    }
    (tmp_path / "own.json").write_text(json.dumps({"medical": overrides}))
    medical = Profiles.read(str(tmp_path / "own.json")).medical
    assert [medical.tier_codes.get(code) for code in overrides["tier_codes"]] == [
        None,
        *TIERS[1::2],
    ]
    assert medical.amount_overrides == {
        "employer_amount": MEDICAL.amount_overrides["employer_amount"],
        "employee_amount": {Decimal("1.10"): 0},
    }
    assert medical.tolerance == Decimal("0.05") and "Family" in MEDICAL.tier_codes
    with pytest.raises(ValueError, match="one benefit only: VIS01"):
        DEFAULT_PROFILES.changed(medical={"deduction_codes": "VIS01"})
