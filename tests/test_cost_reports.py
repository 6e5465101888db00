"""Tests for cost and history reports against hand-computed results. All data is synthetic."""

from tests.support.books import RATES, month
from tests.support.compare import to_multiset, collect_rows
from tests.support.invoices import life_report, add_vision_invoice
from tieout.plans import audits, finance, history, identity, models
from tieout.profiles import TIERS

RETRO = {"activity": "Retroactivity"}


def test_vision_premiums_are_split_by_amount_not_tier(spark, books, tmp_path):
    add_vision_invoice(
        books,
        ("A", "FAM", "$100.00"),
        ("B", "S", "-$180.50"),
        ("C", "S", "$7.10"),
        ("D", "S", "$100.00", "2025-01-31"),
    )
    split_df = audits.vision_premium_split(spark, books.write(tmp_path))
    assert collect_rows(
        split_df, "subscriber_name", "ee_cost", "er_cost", "gl_ee", "gl_er"
    ) == to_multiset(
        [
            ("A", "20.00", "80.00", "2400", "7100"),
            ("B", "-45.25", "-135.25", "2400", "7100"),
            ("C", "0.00", "7.10", "2400", "7100"),
            ("D", "20.00", "80.00", "2400", "1400"),
        ]
    )


def test_annual_statement_sums_contributions_by_calendar_year(spark, books, tmp_path):
    for bill_month in (month(3), month(3), month(4)):
        books.deduction(
            1, "1", employee_amount="20", employer_amount="80", bill_month=bill_month
        )
    books.deduction(1, "1", "LTDL", employer_amount="4")
    books.deduction(1, "1", "VIS01", employee_amount="-2", bill_month=month(5))
    books.deduction(1, "1", "DENT1", employee_amount="9")
    books.deduction(2, "1", employee_amount="9", employee_number=None)
    result_df = finance.annual_benefit_statement(spark, books.write(tmp_path))
    columns = (
        "statement_year",
        "medical_ee",
        "vision_ee",
        "life_er",
        "total",
        "medical_months",
    )
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            (2024, "60.00", "0.00", "4.00", "304.00", 2),
            (2025, "0.00", "-2.00", "0.00", "-2.00", 0),
        ]
    )


def test_life_amount_due_includes_adjustments(spark, books, tmp_path):
    current_premiums = [(1, "5", None), (1, "5", None), (2, "0", None)]
    life_report(books, current_premiums, [(3, "2", "-4"), (4, "-1", None)])
    result_df = finance.life_amount_due(spark, books.write(tmp_path))
    columns = (
        "coverage",
        "members",
        "current_total",
        "back_charges",
        "refunds",
        "amount_due",
    )
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            ("LIFE", 2, "10.00", "2.00", "-1.00", "11.00"),
            ("V LIFE", 0, "0.00", "0.00", "-4.00", "-4.00"),
        ]
    )


def test_costs_roll_up_from_org_units_to_employer(spark, books, tmp_path):
    for member, org in ((1, "10-01"), (2, "10-02")):
        books.employee(member, org)
        books.medical_line(member, "100")
    add_vision_invoice(books, ("NOBODY, KNOWN", "S", "$40"))
    result_df = finance.org_cost_rollup(spark, books.write(tmp_path))
    columns = (
        "org_level_1_code",
        "org_level_2_code",
        "depth",
        "medical_er",
        "vision_er",
        "share",
    )
    assert collect_rows(result_df, *columns) == to_multiset(
        [
            ("10", "01", 2, "80.00", "0.00", 0.4),
            ("10", "02", 2, "80.00", "0.00", 0.4),
            ("0", "0", 2, "0.00", "40.00", 0.2),
            ("10", None, 1, "160.00", "0.00", 0.8),
            ("0", None, 1, "0.00", "40.00", 0.2),
            (None, None, 0, "160.00", "40.00", 1.0),
        ]
    )


def test_lag_triangle_accumulates_premiums_for_coverage_month(spark, books, tmp_path):
    august = {"coverage_month": "08/2024"}
    for offset, cost in ((-1, "30"), (0, "100"), (0, "100"), (1, None)):
        books.medical_line(1, cost, bill_month=month(offset), **august)
    books.medical_line(1, "-100", bill_month=month(6), **august, **RETRO)
    books.medical_line(2, "100", coverage_month="13/2024")
    books.medical_line(3, "100", employer_id=9)
    result_df = finance.premium_lag_triangle(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "lag_months", "bill_lines", "amount", "cumulative"
    ) == to_multiset(
        [
            (-1, 1, "30.00", "30.00"),
            (0, 2, "200.00", "230.00"),
            (1, 1, "0.00", "230.00"),
            (6, 1, "-100.00", "130.00"),
        ]
    )


def test_renewal_impact_uses_renewal_month_enrollment(spark, books, tmp_path):
    books.rates(
        [("100", "25", "75"), ("190.50", "45.25", "145.25"), RATES[2]],
        bill_month=month(1),
    )
    books.rates(bill_month=month(3))
    for member in (1, 1, 2):
        books.election(member, bill_month=month(1))
    books.election(3, employee_number=None, bill_month=month(1))
    books.election(4, tier=1)
    result_df = finance.rate_renewal_impact(spark, books.write(tmp_path)).filter(
        "benefit = 'medical'"
    )
    assert collect_rows(
        result_df, "bill_month", "tier", "enrolled", "ee_impact", "er_impact"
    ) == to_multiset(
        [
            (month(1), TIERS[0], 2, "10.00", "-10.00"),
            (month(1), TIERS[1], 0, "0.00", "0.00"),
        ]
    )


def test_billing_lag_includes_only_new_enrollments(spark, books, tmp_path):
    books.election(1)
    for member in (1, 2, 2, 3, 4, 5):
        books.election(member, bill_month=month(1))
    for member, offset in ((1, 1), (2, 1), (2, 2), (3, 0), (3, 3)):
        books.medical_line(member, "100", bill_month=month(offset))
    books.medical_line(4, "100", bill_month=month(2), **RETRO)
    result_df = history.enrollment_billing_lag(spark, books.write(tmp_path))
    assert collect_rows(result_df, "lag_months", "enrollments", "share") == to_multiset(
        [(0, 1, 0.25), (2, 1, 0.25), (None, 2, 0.5)]
    )


def test_enrollment_spans_split_on_gaps_and_can_overlap_across_options(
    spark, books, tmp_path
):
    for offset, tier in ((3, 0), (4, 0), (4, 0), (5, 0), (5, 1), (7, 1)):
        books.election(1, tier=tier, bill_month=month(offset))
    books.election(2, benefit_option=None)
    result_df = history.enrollment_spans(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "benefit_option", "first_month", "months", "is_open"
    ) == to_multiset(
        [
            (TIERS[0], month(3), 3, False),
            (TIERS[1], month(5), 1, False),
            (TIERS[1], month(7), 1, True),
        ]
    )


def test_names_are_suggested_within_edit_distance_two(spark, books, tmp_path):
    for member, name in enumerate(
        ("Muñoz, José", "Baker, Anne", "Baker, Anna", "--"), start=1
    ):
        books.employee(member, employee_name=name, bill_month=month(-2))
    expected = [
        ("MUNOZ JOSE", "0001", 0, 1),
        ("XUNOZ, JOS", "0001", 2, 1),
        ("XUNOZ, JO", None, None, 0),
        ("BAKER, ANN", "0002", 1, 2),
        ("??", None, None, 0),
    ]
    add_vision_invoice(books, *((name, "S", "$7") for name, *_ in expected))
    result_df = identity.subscriber_name_suggestions(spark, books.write(tmp_path))
    columns = ("subscriber_name", "employee_number", "distance", "candidates")
    assert collect_rows(result_df, *columns) == to_multiset(expected)


def test_life_rate_is_fitted_without_intercept(spark, books, tmp_path):
    for member, hours in enumerate(
        (40.0, 40.0, 40.0, 0.0, None, float("nan"), float("inf"))
    ):
        books.employee(member, hourly_pay_rate="25", scheduled_work_hours=hours)
    premiums = ("3.90", "3.90", "7.80", "9", "9", "9", "9")
    life_report(
        books, [(member, premium, "1") for member, premium in enumerate(premiums)]
    )
    result_df = models.life_rate_fit(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "coverage", "points", "rate", "outliers"
    ) == to_multiset([("LIFE", 3, 0.1, 1)])
