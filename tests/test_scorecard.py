"""Check that the scorecard merges, aggregates and joins each extract with a single shuffle."""

from tests.support.stages import rows_shuffled
from tieout.plans import variances

MEMBERS = 400


def test_each_deduction_and_election_is_shuffled_once(spark, books, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    books.medical_line(0, "100")
    for member in range(MEMBERS):
        books.election(member)
        books.deduction(member, "100")
        books.deduction(member, "5", "LIFL1")
    data_dir, rows = books.write(tmp_path), []
    shuffled_row_count = rows_shuffled(
        spark, lambda: rows.extend(variances.verdict_rollup(spark, data_dir).collect())
    )
    assert 3 * MEMBERS <= shuffled_row_count < 4 * MEMBERS
    assert max((row.audit_rows, row.good, row.unmatched) for row in rows) == (
        401,
        1,
        400,
    )
