"""Tests for comparing two profile sets, which share shuffles but keep their codes separate."""

from tests.support.stages import rows_shuffled
from tieout.plans import audits

MEMBERS = 400


def test_profile_comparison_shuffles_payroll_once(spark, books, tmp_path):
    books.medical_line(0, "100")
    for member in range(MEMBERS):
        books.deduction(member, "100")
        books.deduction(member, "5", "LIFL1")
    data_dir = books.write(tmp_path)
    shuffled_row_count = rows_shuffled(
        spark, lambda: audits.profile_change_impact(spark, data_dir).collect()
    )
    assert 2 * MEMBERS <= shuffled_row_count < 3 * MEMBERS
