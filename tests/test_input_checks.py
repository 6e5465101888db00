"""Tests for input data quality checks against hand-computed results. All data is synthetic."""

import datetime as dt

from tests.support.books import EMPLOYER, month, ssn
from tests.support.compare import to_multiset, collect_rows
from tieout.plans import loads, quality
from tieout.profiles import TIERS


def test_census_load_deduplicates_resent_rows_and_multiplies_in_file_duplicates(
    spark, books, tmp_path
):
    for source_file, copies in (("first.xlsx", 2), ("again.xlsx", 3)):
        books.election(1, source_file=source_file)
        for _ in range(copies):
            books.election(2, "VIS01", source_file=source_file)
    books.election(1, tier=1, source_file="again.xlsx")
    books.election(3, "med02")
    books.election(4, ssn="Missing")
    census_df = loads.census_load(spark, books.write(tmp_path))
    assert collect_rows(
        census_df, "benefit", "employee_number", "ssn", "benefit_option"
    ) == {
        ("medical", "0001", ssn(1), TIERS[0]): 1,
        ("medical", "0001", ssn(1), TIERS[1]): 1,
        ("vision", "0002", ssn(2), TIERS[0]): 6,
        ("medical", "0004", None, TIERS[0]): 1,
    }


def test_reports_accounts_with_conflicting_cobra_signals(spark, books, tmp_path):
    for account in (
        EMPLOYER,
        f"{EMPLOYER} COBRA",
        "Other COBRA",
        "Other COBRA",
        f"{EMPLOYER} ",
    ):
        books.medical_line(1, "100", account_name_detail=account)
    books.medical_line(2, None, account_name_detail=None)
    books.medical_line(3, "100", account_name_detail="Unknown", employer_id=9)
    result_df = quality.cobra_signal_conflicts(spark, books.write(tmp_path))
    signal_columns = ("routed_cobra", "split_cobra", "audited_cobra")
    assert collect_rows(
        result_df, "account_name_detail", *signal_columns, "bill_lines", "billed"
    ) == to_multiset(
        [
            ("Other COBRA", True, False, True, 2, "200.00"),
            (f"{EMPLOYER} ", True, False, False, 1, "100.00"),
            (None, True, False, False, 1, "0.00"),
        ]
    )


def test_column_profile_distinguishes_nulls_missing_tokens_and_padding(
    spark, books, tmp_path
):
    for plan in (None, "NA", "", " NA", "Gold", "Gold", "gold", "😀😀😀😀 "):
        books.election(1, deduction_benefit_long=plan, benefit_option=None)
    profile_df = quality.extract_column_profile(spark, books.write(tmp_path))
    count_columns = [
        f"{kind}_count" for kind in ("row", "null", "token", "padded", "distinct")
    ]
    stats_by_column = {
        name: stats
        for name, *stats in collect_rows(
            profile_df, "column_name", *count_columns, "max_length"
        )
    }
    assert len(stats_by_column) == 5
    assert stats_by_column["deduction_benefit_long"] == [8, 1, 2, 2, 4, 5]
    assert stats_by_column["benefit_option"] == [8, 8, 0, 0, 0, None]


def test_retro_lines_fan_out_only_on_employee_master_rows(spark, books, tmp_path):
    for total in ("30", "30", "40"):
        books.deduction(1, total)
    for member in (1, 1, 2):
        books.employee(member)
    for member, cost in ((1, "100"), (1, None), (2, "100"), (2, "100")):
        books.medical_line(member, cost)
    books.medical_line(1, "-20", activity="Retroactivity")
    result_df = quality.journal_inflation_report(spark, books.write(tmp_path))
    count_columns = (
        "bill_lines",
        "payroll_rows",
        "census_rows",
        "master_rows",
        "audit_rows",
    )
    assert collect_rows(result_df, "ssn", *count_columns, "overstated") == to_multiset(
        [(ssn(1), 3, 3, 0, 2, 14, "480.00")]
    )


def test_missing_input_report_ignores_inputs_never_delivered(spark, books, tmp_path):
    books.election(1)
    books.election(2)
    books.deduction(1, "100", bill_month=month(2))
    books.employee(1, employer_id=2)
    result_df = quality.missing_input_report(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "table_name", "bill_month", "last_delivered", "last_row_count"
    ) == to_multiset(
        [
            *(("benefit_census", month(offset), month(0), 2) for offset in (1, 2)),
            *(("payroll_deductions", month(offset), None, None) for offset in (0, 1)),
        ]
    )


def test_rate_card_check_flags_share_mismatches_and_shadowed_tiers(
    spark, books, tmp_path
):
    rates = [
        ("100", "20", "80"),
        ("100", "25", "75"),
        ("100", "20", "80"),
        ("200", "50", "149.99"),
    ]
    books.rates(rates, bill_month=month(1))
    result_df = quality.rate_card_check(spark, books.write(tmp_path))
    violations = [
        (1, "0.00", 0, "-5.00"),
        (2, "0.00", 0, "0.00"),
        (3, "0.01", None, None),
    ]
    assert collect_rows(
        result_df, "benefit", "tier_no", "share_gap", "shadowed_by", "ee_shift"
    ) == to_multiset(
        (benefit, *violation)
        for benefit in ("medical", "vision")
        for violation in violations
    )


def test_resent_payroll_diff_compares_first_and_last_versions(spark, books, tmp_path):
    versions = {
        ("z.xlsx", 1): [(1, "60"), (1, "40"), (2, "100"), (3, None)],
        ("a.xlsx", 2): [(1, "100"), (2, "90")],
        ("b.xlsx", 2): [(1, "95"), (2, "100"), (3, "5"), (4, "7")],
    }
    for (file_name, day), rows in versions.items():
        for member, total in rows:
            books.deduction(
                member,
                total,
                source_file=file_name,
                received_at=dt.datetime(2024, 8, day),
            )
    result_df = quality.resent_payroll_diff(spark, books.write(tmp_path))
    columns = ("employee_number", "versions", "first_file", "last_file", "difference")
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            ("0001", 3, "z.xlsx", "b.xlsx", "-5.00"),
            ("0003", 2, "z.xlsx", "b.xlsx", "5.00"),
        ]
    )


def test_unmapped_code_report_suggests_likely_values(spark, books, tmp_path):
    for code in ("MED02", "NA", None, " med02", "DENT1"):
        books.deduction(1, "100", code)
    books.deduction(1, "100", " med02", employer_id=2, bill_month=month(2))
    books.election(1, benefit_option=TIERS[3].upper())
    books.medical_line(1, "100", contract_type="family\t")
    result_df = quality.unmapped_code_report(spark, books.write(tmp_path))
    columns = ("raw_value", "row_count", "employer_count", "last_month", "likely_value")
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            (" med02", 2, 2, month(2), "MED02"),
            ("DENT1", 1, 1, month(0), None),
            (TIERS[3].upper(), 1, 1, month(0), TIERS[3]),
            ("family\t", 1, 1, month(0), "Family"),
        ]
    )
