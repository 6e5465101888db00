"""Rate cards grow with the number of employers and months, so they must not be broadcast."""

from tests.support.compare import to_multiset, collect_rows
from tieout.plans import quality


def test_rate_cards_are_never_broadcast(spark, books, tmp_path, capsys):
    books.medical_line(1, "100")
    books.medical_line(2, "50")
    result_df = quality.off_card_premiums(spark, books.write(tmp_path))
    assert collect_rows(
        result_df, "cost", "bill_lines", "employee_share"
    ) == to_multiset([("50.00", 1, "10.00")])

    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.splitlines()
    rate_joins = [line for line in plan if "Join" in line and "benefit#" in line]
    assert rate_joins and not any("Broadcast" in line for line in rate_joins)
