"""Check that the resent payroll diff scales by adding tasks, keeping rows per task bounded."""

import pytest

from tests.support.compare import to_multiset, collect_rows
from tests.support.stages import collect_stage_metrics
from tieout.plans import quality
from tieout.session import ROWS_PER_PARTITION, ROWS_PER_TASK


@pytest.mark.parametrize("members, copies", [(500, 1), (1, 500)])
def test_average_rows_per_task_stays_within_limit(
    spark, books, tmp_path, settings, members, copies
):
    settings({ROWS_PER_PARTITION: "50", ROWS_PER_TASK: "50"})
    for member in list(range(members)) * copies:
        books.deduction(member, "10")
        books.deduction(member, "11", source_file="second.xlsx")
    diff_df = quality.resent_payroll_diff(spark, books.write(tmp_path))
    stages = collect_stage_metrics(spark, diff_df.collect)
    assert max(stage.rows_received / stage.tasks for stage in stages) <= 50
    assert max(stage.rows_shuffled for stage in stages) == 2 * members
    assert collect_rows(diff_df, "versions", "difference") == to_multiset(
        [(2, f"{copies}.00")] * members
    )
