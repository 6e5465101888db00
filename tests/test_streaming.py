"""Check that streams match batch results regardless of arrival order, batch size or failures."""

import os
import random
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest

from tests.support.books import read_rows, write_table
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_reference_query,
    collect_rows,
)
from tests.support.xlsx import read_workbook
from tieout import streaming
from tieout.schemas import MEDICAL_INPUTS, SCOPE_KEYS, TABLE_SCHEMAS

SECONDS_PER_YEAR = 365 * 24 * 3600
STREAMED_TABLES = {
    "stream_bill_payroll_match": ["medical_invoice", "payroll_deductions"],
    "stream_close_readiness": MEDICAL_INPUTS,
    "stream_employee_upsert": ["employee_master"],
    "stream_invoice_totals": ["medical_invoice"],
    "stream_journal_posting": ["medical_invoice"],
    "stream_late_arrivals": ["payroll_deductions"],
}


def run_with_injected_failure(
    spark, job, source_dir: str, streamed_tables: list[str], work_dir: Path
):
    """Run the job on randomly ordered rows in three files, each a year older than the previous one.

    Simulates the first micro-batch failing after its writes but before its checkpoint commit.
    """
    data_dir = work_dir / "data"
    output_dir = work_dir / "out"
    randomized_tables = {}
    for table_name in TABLE_SCHEMAS:
        rows = read_rows(source_dir, table_name)
        if table_name in streamed_tables:
            randomized_tables[table_name] = random.Random(9).sample(rows, len(rows))
        else:
            write_table(table_name, rows, data_dir / f"{table_name}.parquet")

    def write_part_files(*parts: int) -> None:
        for table_name, rows in randomized_tables.items():
            for part in parts:
                path = data_dir / f"{table_name}.parquet/{part}.parquet"
                mtime = (50 - part) * SECONDS_PER_YEAR
                write_table(table_name, rows[part::3], path)
                os.utime(path, (mtime, mtime))

    write_part_files(0)
    job(spark, str(data_dir), str(output_dir))
    for commit_file in (output_dir / "checkpoint/commits").iterdir():
        commit_file.unlink()
    write_part_files(1, 2)
    return job(spark, str(data_dir), str(output_dir), files_per_batch=1)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_reference_sql_after_failure_recovery(
    spark, rough_dir, tmp_path, name
):
    job = getattr(streaming, name)
    result_df = run_with_injected_failure(
        spark, job, rough_dir, STREAMED_TABLES[name], tmp_path
    )
    assert_same_rows(result_df, run_reference_query(name, rough_dir))


def test_each_workbook_is_ingested_exactly_once(spark, rough_dir, tmp_path):
    expected = {}
    for file in read_rows(rough_dir, "inbox_workbooks"):
        workbook = read_workbook(file["xlsx"])
        rows = [
            cells for sheet in (workbook or {}).values() for cells in sheet.values()
        ]
        non_null_count = sum(cell is not None for cells in rows for cell in cells)
        counts = expected.setdefault(
            itemgetter(*SCOPE_KEYS, "file_kind")(file), Counter()
        )
        counts.update(
            files=1,
            unreadable=int(workbook is None),
            rows=len(rows),
            cells=non_null_count,
        )
    job = streaming.stream_workbook_intake
    result_df = run_with_injected_failure(
        spark, job, rough_dir, ["inbox_workbooks"], tmp_path
    )
    assert collect_rows(result_df) == to_multiset(
        (*key, *counts.values()) for key, counts in expected.items()
    )


def test_reposting_drops_stale_accounts_and_preserves_other_invoices(
    spark, books, tmp_path
):
    books.with_employer(2)
    for employer_id in (1, 2):
        books.medical_line(1, "55", employer_id=employer_id)
    books.medical_line(1, "-55", activity="Retroactivity")
    *charges, refund = books.tables.pop("medical_invoice")
    data_dir = books.write(tmp_path)
    for batch_index, rows in enumerate([charges, [refund]]):
        write_table(
            "medical_invoice",
            rows,
            Path(data_dir, f"medical_invoice.parquet/{batch_index}"),
        )
        journal_df = streaming.stream_journal_posting(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert collect_rows(
        journal_df, "employer_id", "account", "entry_type"
    ) == to_multiset(
        [
            (1, "01-7100-0-0", "C"),
            (1, "01-7100-0-0", "D"),
            (2, "01-7100-0-0", "D"),
            (2, "01-2000-01-01", "C"),
        ]
    )
    last_write_df = spark.read.parquet(str(max((tmp_path / "out/ledger").iterdir())))
    assert set(collect_rows(last_write_df, "employer_id")) == {(1,)}
