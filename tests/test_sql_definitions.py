"""Check that every job with a reference SQL query matches it exactly on dirty input data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support.books import Books
from tests.support.compare import assert_same_rows, run_reference_query
from tieout.catalog import discover_jobs
from tieout.sql_definitions import defined_names

JOBS_WITH_REFERENCE_SQL = sorted(discover_jobs().keys() & defined_names())
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def checks(spark, rough_dir, request):
    """Validate the selected jobs concurrently, since one small job leaves most cores idle."""

    def validate_job(name: str) -> DataFrame:
        result_df = discover_jobs()[name](spark.newSession(), rough_dir)
        assert_same_rows(result_df, run_reference_query(name, rough_dir))
        return result_df

    selected_tests = (
        test for test in request.session.items if "checks" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(validate_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(checks, name, capsys):
    result_df = checks[name].result()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_variances",
        "census_schema_drift_merge",
        "employee_history_merge",
        "member_identity_clusters",
        "month_end_close",
        "premium_forecast",
        "stream_journal_posting",
        "subscriber_match_model",
        "vision_reconciliation_run",
    ],
)
def test_iterative_and_ml_jobs_handle_empty_tables(spark, tmp_path, name):
    assert discover_jobs()[name](spark, Books().write(tmp_path)).collect() == []
