"""Tests for jobs that persist state between runs: month-end close and employee history."""

import datetime as dt

from tests.support.books import month
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_reference_query,
    collect_rows,
)
from tieout.plans import history, ledger
from tieout.sinks.versioned import read_table
from tieout.sources.tables import Tables


def test_close_skips_completed_months_and_reprocesses_partial_writes(
    spark, books, tmp_path
):
    for offset in range(3):
        books.medical_line(1, "100", bill_month=month(offset))
    data_dir = books.write(tmp_path)
    ledger_dir = tmp_path / "ledger"
    first_date = dt.date(2025, 1, 1)
    second_date = dt.date(2025, 2, 2)

    partial_df = ledger.month_end_close(
        spark, data_dir, str(ledger_dir), first_date, 2, resume=False
    )
    assert collect_rows(partial_df, "bill_month") == to_multiset(
        [(month(0),), (month(1),)]
    )
    next(ledger_dir.glob(f"*{month(1)}/_SUCCESS")).unlink()

    for _ in range(2):
        totals_df = ledger.month_end_close(
            spark, data_dir, str(ledger_dir), second_date
        )
        assert_same_rows(totals_df, run_reference_query("month_end_close", data_dir))
    posted_df = (
        read_table(spark, str(ledger_dir))
        .select("bill_month", "posting_date")
        .distinct()
    )
    assert collect_rows(posted_df) == to_multiset(
        zip(map(month, range(3)), ["1/1/2025", "2/2/2025", "2/2/2025"])
    )


def test_close_backfills_filtered_out_employers_and_late_files(spark, books, tmp_path):
    for employer_id in (1, 2, 3):
        books.medical_line(1, "100", employer_id=employer_id)
    books.with_employer(2).with_employer(3)
    data_dir = books.write(tmp_path / "a")
    ledger_dir = str(tmp_path / "ledger")
    filtered_df = ledger.month_end_close(
        spark, Tables(spark, data_dir).only(employers=[1]), ledger_dir
    )
    assert collect_rows(filtered_df, "employer_id") == to_multiset([(1,)])
    full_df = ledger.month_end_close(spark, data_dir, ledger_dir)
    assert_same_rows(full_df, run_reference_query("month_end_close", data_dir))

    books.tables["medical_invoice"].pop()
    books.medical_line(1, "0", employer_id=3, received_at=dt.datetime(2025, 1, 1))
    books.medical_line(2, "180.50", employer_id=2, source_file="late.xlsx")
    updated_df = ledger.month_end_close(spark, books.write(tmp_path / "b"), ledger_dir)
    assert collect_rows(updated_df, "employer_id", "debits") == to_multiset(
        [(1, "100.00"), (2, "280.50")]
    )


def test_employee_history_merges_new_months_idempotently(spark, books, tmp_path):
    org_by_offset = {0: "10-01", 1: "10-01", 2: "20-02", 4: "20-02", 5: "10-01"}
    for offset, org in org_by_offset.items():
        books.employee(1, org, bill_month=month(offset))
        if offset == 1:
            history.employee_history_merge(
                spark, books.write(tmp_path / "a"), f"{tmp_path}/out"
            )
    books.employee(2, bill_month=month(5), employment_status=None)
    data_dir = books.write(tmp_path / "b")
    for _ in range(2):
        history_df = history.employee_history_merge(spark, data_dir, f"{tmp_path}/out")
        assert collect_rows(
            history_df, "employee_number", "version_no", "valid_from", "valid_to"
        ) == to_multiset(
            [
                ("0001", 1, month(0), month(2)),
                ("0001", 2, month(2), month(5)),
                ("0001", 3, month(5), None),
                ("0002", 1, month(5), None),
            ]
        )
    # Three writes: the backfill, the first run's latest month and the new months. The rerun is a no-op.
    assert len(list(tmp_path.glob("out/0*"))) == 3


def test_employee_history_with_late_and_resent_files_matches_full_rebuild(
    spark, books, tmp_path
):
    for offset, org in enumerate(["10-01", "20-02", "10-01"]):
        books.employee(1, org, bill_month=month(offset))
    books.employee(2, source_file="site.xlsx")
    history.employee_history_merge(
        spark, books.write(tmp_path / "a"), f"{tmp_path}/out"
    )

    late_arrival = {"received_at": dt.datetime(2025, 1, 1)}
    books.tables["employee_master"].pop()
    books.employee(3, source_file="site.xlsx", **late_arrival)
    books.employee(
        1, "10-01", bill_month=month(1), source_file="resent.xlsx", **late_arrival
    )
    books.employee(1, employer_id=2, **late_arrival)
    data_dir = books.write(tmp_path / "b")
    for source in (Tables(spark, data_dir).only(months=[month(1)]), data_dir):
        history_df = history.employee_history_merge(spark, source, f"{tmp_path}/out")
    assert collect_rows(
        history_df, "employer_id", "employee_number", "version_no", "valid_to"
    ) == to_multiset([(1, "0001", 1, None), (1, "0003", 1, None), (2, "0001", 1, None)])
    assert_same_rows(
        history_df, run_reference_query("employee_history_merge", data_dir)
    )
